"""Streaming reminders for wishlist items that have not been added to the cart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, struct, when

from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import shift_timestamp
from shopsignal.operators.ordered import MAX, MIN, as_of_join
from shopsignal.session import materialize
from shopsignal.sources.archive import with_event_timestamp
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming.jobs import (
    StreamJob,
    deduplicate_new_keys,
    for_each_batch,
    make_idempotent_upserter,
    with_key_counts,
    union_matching_stored_rows,
    make_idempotent_writer,
)

REMINDERS = "live_wishlist_reminders"
PENDING_WISHLIST_ITEMS = "open_wishes"
LATEST_CARTS = "latest_carts"

_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_id"]
_WISHLIST_KEY = [*_CUSTOMER_PRODUCT_KEY, "wished_at"]


def _filter_uncarted_items(
    due_items: DataFrame, carts: DataFrame, stored_carts: DataFrame | None
) -> DataFrame:
    """Return wishlist items with no subsequent cart addition among the events landed by ``reminded_at``."""
    joined = as_of_join(
        due_items,
        carts.withColumnRenamed("landed_at", "reminded_at"),
        _CUSTOMER_PRODUCT_KEY,
        "reminded_at",
        MAX,
    )
    uncarted = joined.filter("carted_at IS NULL OR carted_at < wished_at").select(
        *_WISHLIST_KEY, "reminded_at"
    )
    if stored_carts is None:
        return uncarted
    join_condition = (struct(*_CUSTOMER_PRODUCT_KEY) == col("pair")) & (
        col("carted_at") >= col("wished_at")
    )
    return uncarted.join(stored_carts, join_condition, "left_anti")


def _merge_latest_carts(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    return (
        union_matching_stored_rows(new, stored, "pair")
        .groupBy("pair")
        .agg(F.max("carted_at").alias("carted_at"))
    )


def append_wishlist_reminders(
    warehouse: Warehouse,
    events: DataFrame,
    reminder_delay: timedelta = timedelta(hours=24),
) -> StreamJob:
    """Append a reminder for each wishlist item that has not been added to the cart after ``reminder_delay``.

    Raw events must arrive in ``landed_at`` order, because that column drives timeouts: each item is evaluated once,
    at the first ``landed_at`` of any customer's event once the item is due. Between batches the job stores the
    pending items and the latest cart addition time per customer and product.
    """

    def read_if_exists(table: str) -> DataFrame | None:
        return warehouse.read(table) if warehouse.exists(table) else None

    def overwrite_table(
        table: str, df: DataFrame, afresh: bool, **properties: object
    ) -> None:
        warehouse.replace(table, df, **properties)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        event_time = col("event_timestamp")
        due_at = greatest(
            "landed_at", shift_timestamp(col("wish.wished_at"), reminder_delay)
        ).alias("due_at")
        wishlist_items = deduplicate_new_keys(
            batch.dropna(subset="wish"), "wish", ["landed_at"]
        ).select("wish.*", due_at)
        if (pending_items := read_if_exists(PENDING_WISHLIST_ITEMS)) is not None:
            wishlist_items = wishlist_items.union(pending_items)
        arrival_times = (
            batch.select("landed_at", "landed_at")
            .toDF("due_at", "reminded_at")
            .dropna()
        )
        wishlist_items = materialize(
            as_of_join(wishlist_items, arrival_times, [], "due_at", MIN, ahead=True)
        )
        carts = (
            batch.filter(is_event_type("add_to_cart"))
            .select(*_CUSTOMER_PRODUCT_KEY, "landed_at", event_time.alias("carted_at"))
            .dropna()
        )

        # Write each table before the tables it depends on, so an interrupted batch can be safely retried.
        reminders = _filter_uncarted_items(
            wishlist_items.dropna().drop("due_at"), carts, read_if_exists(LATEST_CARTS)
        )
        make_idempotent_writer(warehouse, REMINDERS, warehouse.append)(
            reminders, batch_id
        )
        make_idempotent_writer(warehouse, PENDING_WISHLIST_ITEMS, overwrite_table)(
            wishlist_items.filter("reminded_at IS NULL").drop("reminded_at"), batch_id
        )
        latest_carts = carts.groupBy(struct(*_CUSTOMER_PRODUCT_KEY).alias("pair")).agg(
            F.max("carted_at").alias("carted_at")
        )
        make_idempotent_upserter(
            warehouse, LATEST_CARTS, ["pair"], _merge_latest_carts
        )(latest_carts, batch_id)

    parsed_events = with_event_timestamp(events).select(
        *_CUSTOMER_PRODUCT_KEY, "event_type", "event_timestamp", "landed_at"
    )
    is_wishlist_event = (
        is_event_type("wishlist")
        & concat(*_CUSTOMER_PRODUCT_KEY).isNotNull()
        & col("event_timestamp").isNotNull()
    )
    keyed_events = parsed_events.withColumn(
        "wish",
        when(
            is_wishlist_event,
            struct(*_CUSTOMER_PRODUCT_KEY, col("event_timestamp").alias("wished_at")),
        ),
    )
    tables = [REMINDERS, PENDING_WISHLIST_ITEMS, LATEST_CARTS]
    return for_each_batch(
        warehouse, tables, with_key_counts(keyed_events, "wish"), process_batch
    )
