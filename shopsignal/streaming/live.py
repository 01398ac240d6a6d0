"""Tables updated incrementally from the event stream. Each micro-batch writes only the rows it changed.

The jobs take a stream of raw events. Aggregates are kept in Spark's state store and partially aggregated before
the shuffle. Lists are merged with the stored rows for the keys in the batch; the tables are bucketed by those
keys, so they are never shuffled. Earlier events are never reread.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    lit,
    window,
)

from shopsignal.browsing.activity import filter_recent, get_latest_events
from shopsignal.browsing.visits import (
    SESSION_GAP_SECONDS,
    merge_visits,
    build_partial_visits,
)
from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import seconds_between
from shopsignal.interest.scores import INTEREST_KEY, category_interest
from shopsignal.operators.dense_search import nearest_others
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import first_per_key, collect_by_position
from shopsignal.search.vector_search import select_valid_vectors
from shopsignal.session import materialize, scale_shuffle_partitions
from shopsignal.sources.archive import with_event_timestamp
from shopsignal.sources.layouts import TOMBSTONE_COLUMN
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming.jobs import (
    StreamJob,
    for_each_batch,
    upsert_batches,
    make_idempotent_upserter,
    union_matching_stored_rows,
)

LIVE_INTEREST = "live_category_interest"
LIVE_ACTIVITY = "live_activity"
LIVE_VISITS = "live_visits"
LIVE_TRAFFIC = "live_category_traffic"
LIVE_SUGGESTIONS = "live_session_suggestions"

_VISIT_KEY = ("customer_id", "started_at")
_ACTIVITY_COLUMNS = (
    "event_id",
    "event_type",
    "product_id",
    "category",
    "event_timestamp",
)


def track_interest(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain category scores for each signed-in customer. There is no watermark, so all late events are included."""
    scores = category_interest(
        with_event_timestamp(events).filter(col("customer_id").isNotNull())
    )
    return upsert_batches(warehouse, LIVE_INTEREST, scores, INTEREST_KEY)


def track_activity(
    warehouse: Warehouse, events: DataFrame, as_of: datetime | None = None
) -> StreamJob:
    """Maintain each customer's 20 latest events, filtered for recency at ``as_of`` (default: processing time)."""

    def merge_latest_events(
        recent_events: DataFrame, stored: DataFrame | None
    ) -> DataFrame:
        merged = get_latest_events(
            union_matching_stored_rows(
                materialize(get_latest_events(recent_events)), stored, "customer_id"
            )
        )
        return merged.select("customer_id", "position", *_ACTIVITY_COLUMNS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        recent_events = filter_recent(with_event_timestamp(batch), as_of)
        recent_events = materialize(
            recent_events.select("customer_id", *_ACTIVITY_COLUMNS)
        )
        with scale_shuffle_partitions(recent_events):
            make_idempotent_upserter(
                warehouse, LIVE_ACTIVITY, ["customer_id"], merge_latest_events
            )(recent_events, batch_id)

    return for_each_batch(warehouse, [LIVE_ACTIVITY], events, process_batch)


def track_visits(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Sessionize each customer's events into visits. An arbitrarily late event can extend a visit or merge two.

    Spark's session windows can't do this: they close at the watermark and process all of a customer's events in
    one task. Only stored visits near the time range of a customer's new events are merged and rewritten.
    """

    def merge_with_stored_visits(
        batch: DataFrame, stored: DataFrame | None
    ) -> DataFrame:
        partial_visits = materialize(build_partial_visits(with_event_timestamp(batch)))
        if stored is None:
            return merge_visits(partial_visits).withColumn(TOMBSTONE_COLUMN, lit(False))
        time_ranges = partial_visits.groupBy("customer_id").agg(
            F.min("started_at").alias("first"), F.max("ended_at").alias("last")
        )
        gaps = seconds_between(col("ended_at"), col("first")), seconds_between(
            col("last"), col("started_at")
        )
        affected_visits = stored.join(time_ranges, "customer_id").filter(
            greatest(*gaps) <= SESSION_GAP_SECONDS
        )
        affected_visits = materialize(affected_visits.select(*partial_visits.columns))
        visits = merge_visits(partial_visits.union(affected_visits)).withColumn(
            TOMBSTONE_COLUMN, lit(False)
        )
        # Tombstone a stored visit if no merged visit has the same start time.
        return first_per_key(
            visits.union(affected_visits.withColumn(TOMBSTONE_COLUMN, lit(True))),
            _VISIT_KEY,
            prefer=[TOMBSTONE_COLUMN],
        )

    return upsert_batches(
        warehouse, LIVE_VISITS, events, _VISIT_KEY, merge_with_stored_visits
    )


def track_traffic(
    warehouse: Warehouse, events: DataFrame, max_delay: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Maintain category counts over 1-hour windows sliding every 15 minutes. Expects events in ``landed_at`` order.

    Only events that landed within ``max_delay`` after their event time are counted. This also stops future-dated
    events (clock skew) from advancing the watermark, so state is evicted without dropping any eligible event.
    """
    max_delay_seconds = int(max_delay.total_seconds())
    is_on_time = seconds_between(col("event_timestamp"), col("landed_at")).between(
        0, max_delay_seconds
    )
    counts = (
        with_event_timestamp(events)
        .filter(is_on_time)
        .withWatermark("event_timestamp", f"{max_delay_seconds} seconds")
        .groupBy(window("event_timestamp", "1 hour", "15 minutes"), "category")
        .agg(
            count("*").alias("event_count"),
            count_if(is_event_type("view")).alias("views"),
            count_if(is_event_type("add_to_cart")).alias("cart_adds"),
        )
    )
    window_bounds = (
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
    )
    flattened = counts.select(*window_bounds, *counts.columns[1:])
    return upsert_batches(
        warehouse, LIVE_TRAFFIC, flattened, ["window_start", "category"]
    )


def product_suggestions(vectors: DataFrame, n: int = 5) -> DataFrame:
    """Return ``(anchor_id, suggestions)``: the ``n`` nearest neighbors of each product with a valid vector."""
    items = select_valid_vectors(vectors, "product_id")
    neighbors = (
        nearest_others(items, n).groupBy("query").agg(collect_by_position(col("item")))
    )
    suggestions = (
        items.select("item")
        .toDF("anchor_id")
        .join(neighbors.toDF("anchor_id", "suggestions"), "anchor_id", "left")
    )
    return suggestions.withColumn("suggestions", coalesce("suggestions", array()))


def track_suggestions(
    warehouse: Warehouse, events: DataFrame, suggestions: DataFrame
) -> StreamJob:
    """Maintain the ``product_suggestions`` for each session's most recently browsed product."""

    def get_latest_anchors(anchors: DataFrame) -> DataFrame:
        return first_per_key(anchors, ["session_id"], prefer=[desc("anchor_at")])

    def merge_suggestions(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
        interactions = (
            with_event_timestamp(batch)
            .groupBy("session_id", col("product_id").alias("anchor_id"))
            .agg(F.max("event_timestamp").alias("anchor_at"))
        )
        valid_anchors = lookup_join(
            interactions.dropna(), suggestions, "anchor_id", how="left_semi"
        )
        anchors = get_latest_anchors(
            union_matching_stored_rows(
                materialize(get_latest_anchors(valid_anchors)), stored, "session_id"
            )
        )
        return lookup_join(anchors, suggestions, "anchor_id").select(
            *interactions.columns, "suggestions"
        )

    return upsert_batches(
        warehouse, LIVE_SUGGESTIONS, events, ["session_id"], merge_suggestions
    )
