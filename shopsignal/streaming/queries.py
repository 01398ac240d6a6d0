"""Entry points that run the streaming jobs on a replay of an archive directory.

Each function replays the archived rows in several chunks, restarts its job from the checkpoint after
each chunk, and returns the resulting table. Tables are written to temporary storage; call the jobs directly to
consume live sources.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopsignal import tables
from shopsignal.assistant.queries import customer_context
from shopsignal.browsing.silver import EVENT_DATE, backfill_unknown_products
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.search.index import build_index
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive
from shopsignal.sources.replay import LandingFolder, Replay, with_archived_names
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming import live, reminders, serving
from shopsignal.streaming.jobs import append_stream


def _build_event_replay(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(Archive(spark, data_dir).raw_events(), "landed_at")


def live_interest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category interest scores, updated incrementally as events arrive."""
    events = _build_event_replay(spark, data_dir)
    return live.track_interest(Warehouse(spark), events.stream).follow(events)


def live_activity_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each customer's 20 latest events, updated incrementally as events arrive."""
    events = _build_event_replay(spark, data_dir)
    return live.track_activity(Warehouse(spark), events.stream, as_of).follow(events)


def visit_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's visits, sessionized incrementally with a 30-minute inactivity gap."""
    events = _build_event_replay(spark, data_dir)
    return live.track_visits(Warehouse(spark), events.stream).follow(events)


def category_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and cart additions per category over a 1-hour sliding window."""
    events = _build_event_replay(spark, data_dir)
    return live.track_traffic(Warehouse(spark), events.stream).follow(events)


def session_recommendations_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five suggestions per session, by vector similarity to its most recently browsed product."""
    warehouse = Warehouse(spark)
    events = _build_event_replay(spark, data_dir)
    neighbors = live.product_suggestions(Archive(spark, data_dir).product_vectors())
    suggestions = warehouse.replace("product_suggestions", neighbors)
    return live.track_suggestions(warehouse, events.stream, suggestions).follow(events)


def offer_cart_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offered products added to the cart within an hour, matched as replies and events arrive."""
    events = _build_event_replay(spark, data_dir)
    replies = Replay(Archive(spark, data_dir).replies(), "served_at", events.timetable)
    job = serving.match_offers_to_carts(Warehouse(spark), replies.stream, events.stream)
    return job.follow(zip(replies, events))


def wishlist_reminder_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reminders, emitted as events arrive, for wishlist items not added to the cart within a day."""
    events = _build_event_replay(spark, data_dir)
    return reminders.append_wishlist_reminders(Warehouse(spark), events.stream).follow(
        events
    )


def index_sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search index after syncing every catalog upload, with each row's last embedding time."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark)
    build_index(warehouse, with_descriptions(archive.products()))
    uploads = Replay(archive.uploads(), "uploaded_at")
    return (
        serving.sync_index_with_uploads(warehouse, uploads.stream)
        .follow(uploads)
        .drop("embedded_now")
    )


def recommend_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return one response per streamed chat request, using a context table and index built once up front."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark)
    customer_context(spark, data_dir, warehouse.root, as_of)
    build_index(warehouse, with_descriptions(archive.products()))
    requests = Replay(archive.requests(), "requested_at")
    responses = serving.answer_requests(warehouse, requests.stream).follow(requests)
    return responses.select(
        "request_id",
        "customer_id",
        "search_text",
        "retrieved",
        "recommended",
        "role",
        "reply",
    )
