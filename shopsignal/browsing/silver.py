"""Storage layout and backfill for the silver table of enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopsignal import tables
from shopsignal.browsing.enrichment import (
    ENRICHED_COLUMNS,
    PRODUCT_DETAILS,
    enrich_clickstream,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import first_per_key
from shopsignal.session import materialize
from shopsignal.sources.archive import with_event_timestamp
from shopsignal.sources.layouts import Plain, partition_day
from shopsignal.sources.warehouse import Warehouse

EVENT_DATE = "event_date"

# Date filters prune partitions, and a customer lookup reads about one file per partition.
# Sorting by event_id as well lets a high-volume account span multiple files.
SILVER_LAYOUT = Plain(partition_by=[EVENT_DATE], order_by=["customer_id", "event_id"])


def silver_rows(events: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich raw events and add the partition date, which is null for unparseable or out-of-range timestamps."""
    day = partition_day(with_event_timestamp(events), "event_timestamp")
    return enrich_clickstream(events, products).withColumn(EVENT_DATE, day)


def backfill_unknown_products(
    warehouse: Warehouse, products: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Backfill silver events whose product is missing from ``products``, using the earliest upload that contains it.

    ``repaired_at`` is set to the upload time, and backfilled rows are never updated again. The table is replaced
    atomically and keeps its bronze stream offset, so enrichment can resume. The write is skipped if no rows change.
    """
    silver = warehouse.read(tables.SILVER_EVENTS)
    if "repaired_at" not in silver.columns:
        silver = silver.withColumn("repaired_at", lit(None).cast("timestamp"))
    silver = silver.select(*ENRICHED_COLUMNS, "repaired_at", EVENT_DATE)
    new_products = first_per_key(uploads, ["product_id"], prefer=["uploaded_at"]).join(
        products, "product_id", "left_anti"
    )
    details = materialize(
        new_products.select(
            "product_id", *PRODUCT_DETAILS, col("uploaded_at").alias("repaired_at")
        )
    )

    needs_backfill = col("product_id").isNotNull()
    for col_name in details.columns[1:]:
        needs_backfill &= col(col_name).isNull()
    backfilled = materialize(
        lookup_join(
            silver.filter(needs_backfill).drop(*details.columns[1:]),
            details,
            "product_id",
        )
    )
    if backfilled.dropna(subset="repaired_at").isEmpty():
        return silver
    return warehouse.rewrite(
        tables.SILVER_EVENTS, silver.filter(~needs_backfill).unionByName(backfilled)
    )
