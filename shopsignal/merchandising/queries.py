"""Merchandising jobs that read from an archive directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopsignal.browsing.activity import RECENT_WINDOW, filter_recent, get_latest_events
from shopsignal.catalog.history import build_catalog_history
from shopsignal.interest.scores import category_interest
from shopsignal.merchandising import cobrowsing, picks, signals
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive


def category_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of a customer's top three categories, return the three most carted products that they haven't carted."""
    archive = Archive(spark, data_dir)
    return picks.category_picks(
        archive.raw_events(), category_interest(archive.events()), archive.products()
    )


def taste_vector_recommendations(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """For each recently active customer, return the ten other products most similar to those they browsed."""
    archive = Archive(spark, data_dir)
    activity = get_latest_events(
        filter_recent(archive.events(as_of - RECENT_WINDOW), as_of)
    )
    return picks.taste_recommendations(
        activity, archive.product_vectors(), archive.products()
    )


def cobrowsed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products most often browsed in the same session."""
    return cobrowsing.cobrowsed_products(Archive(spark, data_dir).raw_events())


def trending_products(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the ten products per category with the largest increase in shoppers in the last 48 hours."""
    archive = Archive(spark, data_dir)
    return signals.trending_products(
        archive.events(as_of - 2 * RECENT_WINDOW), archive.products(), as_of
    )


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for wishlisted or carted products that are cheaper now than when the customer last saved them."""
    archive = Archive(spark, data_dir)
    return signals.price_drop_alerts(
        archive.events(), build_catalog_history(archive.products(), archive.uploads())
    )
