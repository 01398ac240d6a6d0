"""Sessionize customer events into visits by inactivity gap, ignoring the tracker's session ids.

Events in the same clock-aligned time bucket, sized to the maximum gap, always belong to the same visit. Events
are therefore pre-aggregated per bucket and only the buckets are sorted: a customer has at most 48 half-hour
buckets a day, regardless of event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, struct, when

from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import seconds_between, time_bucket
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import with_running_aggregate
from shopsignal.session import materialize

SESSION_GAP_SECONDS = 1800


def _with_time_bucket(events: DataFrame, max_gap_seconds: int) -> DataFrame:
    valid_events = events.dropna(subset=["customer_id", "event_timestamp"])
    return valid_events.withColumn(
        "slot", time_bucket(col("event_timestamp"), max_gap_seconds)
    )


def build_partial_visits(
    events: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate events into one row per customer and time bucket, using the visit schema."""
    by_bucket = _with_time_bucket(events, max_gap_seconds).groupBy(
        "customer_id", "slot"
    )
    return by_bucket.agg(
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        count("*").alias("event_count"),
        count_if(is_event_type("add_to_cart")).alias("cart_adds"),
    ).drop("slot")


def _numbered(partial_visits: DataFrame, max_gap_seconds: int) -> DataFrame:
    window = Window.partitionBy("customer_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_visits.withColumn(
        "after_silence",
        seconds_between(previous_end, col("started_at")) > max_gap_seconds,
    )
    return flagged.withColumn("session_no", count_if("after_silence").over(window))


def merge_visits(
    partial_visits: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial and existing visits that overlap or are at most ``max_gap_seconds`` apart."""
    visits = _numbered(partial_visits, max_gap_seconds).groupBy(
        "customer_id", "session_no"
    )
    return visits.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        F.sum("cart_adds").alias("cart_adds"),
    ).drop("session_no")


def _with_session_label(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "session_label", format_string("s_%s_%04d", "customer_id", "session_no")
    )


def sessionize_by_inactivity(
    events: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Assign a zero-based, per-customer session number to each event that has a customer id and a timestamp."""
    session_numbers = _numbered(
        build_partial_visits(events, max_gap_seconds), max_gap_seconds
    ).select(
        "customer_id",
        time_bucket(col("started_at"), max_gap_seconds).alias("slot"),
        "session_no",
    )
    sessionized = lookup_join(
        _with_time_bucket(events, max_gap_seconds),
        session_numbers,
        "customer_id",
        "slot",
    )
    return _with_session_label(
        sessionized.select("event_id", "customer_id", "event_timestamp", "session_no")
    )


def sessionize_by_end_event(
    events: DataFrame, is_session_end: Column, order_by: Sequence[str]
) -> DataFrame:
    """Assign a zero-based, per-customer session number that increments after each ``is_session_end`` event.

    A customer's rows with equal ``order_by`` values are duplicates: they share a label and end at most one session.
    """
    key_columns = ["customer_id", *order_by]
    end_flag = F.max(when(is_session_end, 1).otherwise(0))
    deduplicated = materialize(
        events.groupBy(*key_columns).agg(
            end_flag.alias("_ends"), end_flag.alias("_ended")
        )
    )
    event_key = struct(*key_columns).alias("_event")
    session_numbers = with_running_aggregate(
        deduplicated, ["customer_id"], order_by, ["_ended"]
    ).select(event_key, (col("_ended") - col("_ends")).alias("session_no"))
    return _with_session_label(
        lookup_join(events.select("*", event_key), session_numbers, "_event").drop(
            "_event"
        )
    )
