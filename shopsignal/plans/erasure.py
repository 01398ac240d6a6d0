"""Permanently erase customer data from warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shopsignal import tables
from shopsignal.customers.suppression import suppress, without_erased
from shopsignal.plans.refresh import update_silver_and_gold
from shopsignal.session import scale_shuffle_partitions
from shopsignal.sources.warehouse import Warehouse

CUSTOMER_TABLES = (
    tables.BRONZE_EVENTS,
    tables.SILVER_EVENTS,
    tables.GOLD_INTEREST,
    tables.BRONZE_PROFILES,
    tables.REPLY_LOG,
)

_REPORT_SCHEMA = "table_name string, rows_before long, rows_erased long, left_to_remove array<string>"


def _erase_from_table(
    warehouse: Warehouse, table_name: str
) -> tuple[str, int, int, list[str]]:
    table_df = warehouse.read(table_name)
    retained_df = without_erased(warehouse, table_df)
    rows_before = table_df.count()
    with scale_shuffle_partitions(table_df):
        if rows_erased := rows_before - retained_df.count():
            warehouse.rewrite(table_name, retained_df)
    return table_name, rows_before, rows_erased, warehouse.expire(table_name)


def erase_customers(
    warehouse: Warehouse,
    customers: DataFrame,
    table_names: Sequence[str] = CUSTOMER_TABLES,
) -> DataFrame:
    """Delete all rows for each ``customer_id`` in ``customers`` and return one report row per table.

    The ids are added to the suppression list first, so later refreshes and loads exclude them and a rerun
    completes an interrupted erasure. Each affected table is rewritten immediately, preserving its streaming
    progress, so prefer batching requests. Unaffected tables are not rewritten, and missing tables are skipped.

    Superseded files are also deleted if this ``warehouse`` instance wrote them. Those from earlier runs are no longer
    read and are listed in ``left_to_remove``. The erasure is complete only once your retention job has deleted them.
    """
    suppress(warehouse, customers)
    if warehouse.exists(tables.BRONZE_EVENTS) and warehouse.exists(
        tables.BRONZE_PRODUCTS
    ):
        # Silver streams from the bronze files, so it must process them before they are expired.
        update_silver_and_gold(warehouse, warehouse.read(tables.BRONZE_PRODUCTS)).run()
    report = [
        _erase_from_table(warehouse, name)
        for name in table_names
        if warehouse.exists(name)
    ]
    return warehouse.spark.createDataFrame(report, _REPORT_SCHEMA)
