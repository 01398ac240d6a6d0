"""Incrementally update the interest table from new event batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from shopsignal.interest.scores import (
    INTEREST_FIELDS,
    interest_totals,
    merge_totals,
    rank_interest,
    totals_to_scores,
)
from shopsignal.sources.warehouse import Warehouse

MERGED_INTEREST_TABLE = "gold_category_interest_merged"


def _merge_scores(existing: DataFrame | None, events: DataFrame) -> DataFrame:
    partial_totals = interest_totals(events).withColumn("rank", lit(None).cast("int"))
    if existing is not None:
        partial_totals = partial_totals.unionByName(
            existing.select(*partial_totals.columns)
        )
    change_type = (
        when(count("rank") == 0, "inserted")
        .when(count("*") > 1, "updated")
        .otherwise("kept")
    )
    totals = merge_totals(
        partial_totals,
        change_type.alias("change"),
        F.max("rank").alias("previous_rank"),
    )
    metadata = ("change", "previous_rank", "points")
    return rank_interest(totals_to_scores(totals, *metadata)).select(
        "customer_id", *INTEREST_FIELDS, "rank", *metadata
    )


def merge_event_batch(
    warehouse: Warehouse,
    events: DataFrame,
    batch_id: str,
    table: str = MERGED_INTEREST_TABLE,
) -> DataFrame:
    """Merge a batch of events into the stored scores and return the ranked table.

    ``change`` and ``previous_rank`` record how the last merge affected each row. ``batch_id`` is committed
    with the new rows, so the merge is idempotent and an interrupted run leaves the existing table intact.
    """
    merged_batch_ids = warehouse.properties(table).get("deliveries", [])
    if batch_id not in merged_batch_ids:
        existing = warehouse.read(table) if merged_batch_ids else None
        warehouse.replace(
            table,
            _merge_scores(existing, events),
            deliveries=[*merged_batch_ids, batch_id],
        )
    return warehouse.read(table).drop("points")
