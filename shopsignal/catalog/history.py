"""Snapshot diffs, SCD Type 2 history and change feed for the catalog.

The versions are the base catalog, whose ``uploaded_at`` is treated as null, followed by each full upload.
Windows are partitioned by product, so each partition holds at most one row per upload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from shopsignal import tables
from shopsignal.catalog.uploads import resolve_repeats
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import with_lead
from shopsignal.schemas import PRODUCT_ATTRIBUTES, PRODUCT_COLUMNS
from shopsignal.session import materialize
from shopsignal.sources.warehouse import Warehouse


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str = "product_id"
) -> DataFrame:
    """Return the rows that differ between two snapshots with unique keys, with their ``change_type``.

    An ``insert`` or ``update`` holds the new values and a ``delete`` the old ones. The comparison is null-safe.
    """
    values = struct(*(name for name in new.columns if name != key))
    before, after = col("before"), col("after")
    joined = old.select(key, values.alias("before")).join(
        new.select(key, values.alias("after")), key, "full"
    )
    change_type = (
        when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    changed = joined.filter(~before.eqNullSafe(after)).withColumn(
        "values", coalesce(after, before)
    )
    return changed.select(change_type.alias("change_type"), key, "values.*")


def published_changes(warehouse: Warehouse) -> DataFrame:
    """Diff the gold catalog against its previous version. If there is none, every row is an insert."""
    current = warehouse.read(tables.GOLD_CATALOG)
    previous = warehouse.read_previous(tables.GOLD_CATALOG)
    return diff_snapshots(current.limit(0) if previous is None else previous, current)


def _product_version_window() -> WindowSpec:
    return Window.partitionBy("product_id").orderBy(asc_nulls_first("valid_from"))


def build_catalog_history(products: DataFrame, uploads: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history, merging a product's consecutive unchanged versions into one row.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null bound is open-ended.
    ``version`` numbers a product's rows from 1. A product that is deleted and re-added starts a new row.
    """
    snapshots = products.unionByName(resolve_repeats(uploads), allowMissingColumns=True)
    # Wrap the join key in a struct so the base catalog's null timestamp matches itself.
    upload_key = struct("uploaded_at").alias("upload")
    upload_times = (
        products.select()
        .unionByName(uploads.select("uploaded_at"), allowMissingColumns=True)
        .distinct()
    )
    upload_periods = with_lead(
        upload_times, [], ["uploaded_at"], "uploaded_at", "valid_to"
    ).select(upload_key, "valid_to")
    keyed_snapshots = snapshots.select(
        *PRODUCT_COLUMNS, upload_key, col("uploaded_at").alias("valid_from")
    )
    periods = lookup_join(keyed_snapshots, materialize(upload_periods), "upload")

    window = _product_version_window()
    attributes = struct(*PRODUCT_ATTRIBUTES)
    is_contiguous = lag("valid_to").over(window) == col("valid_from")
    is_unchanged = is_contiguous & (lag(attributes).over(window) == attributes)
    versioned = periods.withColumn(
        "starts_run", ~coalesce(is_unchanged, lit(False))
    ).withColumn("version", count_if("starts_run").over(window).cast("int"))
    period = struct("valid_from", "valid_to")
    return versioned.groupBy(*PRODUCT_COLUMNS, "version").agg(
        F.min(period)["valid_from"].alias("valid_from"),
        F.max(period)["valid_to"].alias("valid_to"),
    )


def is_valid_at(timestamp: Column) -> Column:
    """Return whether a row from ``build_catalog_history`` was valid at ``timestamp``."""
    start = col("valid_from")
    end = col("valid_to")
    return (start.isNull() | (start <= timestamp)) & (end.isNull() | (timestamp < end))


def build_change_feed(history: DataFrame) -> DataFrame:
    """Derive each upload's inserts, updates and deletes from the output of ``build_catalog_history``."""
    window = _product_version_window()
    is_update = lag("valid_to").over(window) == col("valid_from")
    is_current_or_superseded = (
        lead("valid_from").over(window).eqNullSafe(col("valid_to"))
    )
    upsert_record = struct(
        col("valid_from").alias("uploaded_at"),
        when(is_update, "update").otherwise("insert").alias("change_type"),
        when(is_update, lag("price").over(window)).alias("old_price"),
    )
    delete_record = struct(
        when(~is_current_or_superseded, col("valid_to")).alias("uploaded_at"),
        lit("delete").alias("change_type"),
        col("price").alias("old_price"),
    )
    return (
        history.withColumn("changes", array(upsert_record, delete_record))
        .select(*PRODUCT_COLUMNS, inline("changes"))
        .filter(col("uploaded_at").isNotNull())
        .select("uploaded_at", "change_type", *PRODUCT_COLUMNS, "old_price")
    )
