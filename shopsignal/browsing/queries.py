"""Clickstream reports over an archive directory. Tables are written under ``target``, or to a temporary location."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopsignal.browsing import (
    activity,
    enrichment,
    quality,
    sessions,
    sketches,
    visits,
)
from shopsignal.functions.intent import intent_score, is_event_type
from shopsignal.session import scale_shuffle_partitions
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive
from shopsignal.sources.warehouse import Warehouse


def enrich_clickstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all events with product details and an intent score in a single batch."""
    archive = Archive(spark, data_dir)
    enriched = enrichment.enrich_clickstream(archive.raw_events(), archive.products())
    return enriched.withColumn("intent_score", intent_score())


def recent_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each customer's latest 20 events from the last 48 hours, with product details."""
    archive = Archive(spark, data_dir)
    enriched = activity.enrich_recent(
        archive.events(as_of - activity.RECENT_WINDOW), archive.products(), as_of
    )
    return activity.recent_activity(enriched, as_of)


def recent_brands_styles(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the brands and styles from each customer's latest 10 events."""
    return activity.recent_brands_styles(recent_activity(spark, data_dir, as_of))


def session_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events using a 30-minute inactivity timeout."""
    return visits.sessionize_by_inactivity(Archive(spark, data_dir).events())


def number_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events that have a customer id and timestamp, ending a session at each add-to-cart event."""
    events = (
        Archive(spark, data_dir)
        .events()
        .dropna(subset=["customer_id", "event_timestamp"])
    )
    order_by = ["event_timestamp", "event_id", "event_type"]
    return visits.sessionize_by_end_event(
        events.select("customer_id", *order_by), is_event_type("add_to_cart"), order_by
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each tracked session's time range, event and product counts, and intent score."""
    return sessions.summarise_sessions(Archive(spark, data_dir).events())


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session-level view, click and add-to-cart funnel per category."""
    return sessions.category_funnel(Archive(spark, data_dir).events())


def clickstream_validate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid events and count them per landing day and rule."""
    archive = Archive(spark, data_dir)
    with scale_shuffle_partitions(archive.raw_events()):
        invalid_events = quality.find_invalid_events(
            archive.events(), archive.products(), archive.profiles()
        )
        quarantined = Warehouse(spark, target).replace(
            "quarantine_clickstream", invalid_events
        )
    return quality.validation_report(archive.raw_events(), quarantined)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay per day to monitor the freshness of scores and recent activity."""
    return quality.lateness_report(Archive(spark, data_dir).events())


def shopper_reach_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store daily sketches of each brand's shoppers, and estimate daily and overall reach from them."""
    archive = Archive(spark, data_dir)
    daily_sketches = sketches.build_daily_reach_sketches(
        archive.events(), archive.products()
    )
    return sketches.estimate_shopper_reach(
        Warehouse(spark, target).replace("brand_reach_daily", daily_sketches)
    )


def dwell_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate view duration quantiles per category, since long views inflate interest scores."""
    return sketches.dwell_quantiles(Archive(spark, data_dir).raw_events())


def heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts (such as kiosks), sessions and products that make up at least 0.5% of traffic."""
    events = Archive(spark, data_dir).raw_events()
    return sketches.find_heavy_hitters(
        events, ["customer_id", "session_id", "product_id"]
    )
