"""The end-to-end scheduled job: refresh the interest tables, then set up search."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopsignal import tables
from shopsignal.plans.refresh import refresh_interest
from shopsignal.plans.search_setup import set_up_search
from shopsignal.search.embedders import Embedder, TokenCountEmbedder
from shopsignal.sources.inspection import row_count, log_sample_rows
from shopsignal.sources.warehouse import Warehouse

# Table name -> (number of the task that writes it, entity id column).
JOB_TABLES = {
    tables.BRONZE_EVENTS: (1, "event_id"),
    tables.BRONZE_PRODUCTS: (1, "product_id"),
    tables.SILVER_EVENTS: (1, "event_id"),
    tables.GOLD_INTEREST: (1, "customer_id"),
    tables.BRONZE_PROFILES: (2, "customer_id"),
    tables.GOLD_CATALOG: (2, "product_id"),
    tables.PRODUCT_INDEX: (2, "product_id"),
}


def build_table_report(warehouse: Warehouse) -> DataFrame:
    """Return the row count and distinct id count for each of the job's tables."""
    table_counts = (
        row_count(warehouse.read(name), key).select(
            lit(name).alias("table_name"), lit(task).alias("task"), "*"
        )
        for name, (task, key) in JOB_TABLES.items()
    )
    return reduce(DataFrame.union, table_counts)


def run_scheduled_job(
    warehouse: Warehouse,
    landing_dir: str,
    full_refresh: bool = False,
    embedder: Embedder = TokenCountEmbedder(),
    multiline: bool = False,
) -> DataFrame:
    """Refresh the interest tables, set up search if that succeeds, and return the table report. Safe to rerun."""
    refresh_interest(warehouse, landing_dir, full_refresh, multiline)
    log_sample_rows(
        "test search",
        set_up_search(warehouse, landing_dir, embedder, multiline=multiline),
    )
    return build_table_report(warehouse)
