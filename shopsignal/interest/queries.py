"""Interest queries over an archive directory. Tables are written under ``target`` or to a temporary location."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal import tables
from shopsignal.browsing.activity import RECENT_WINDOW
from shopsignal.functions.times import timestamp_literal
from shopsignal.interest import reports, scores
from shopsignal.interest.merge import merge_event_batch
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive
from shopsignal.sources.warehouse import Warehouse


def category_interest_ranked(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the gold table with each customer's categories, ranked by all-time intent score."""
    ranked = scores.rank_interest(
        scores.category_interest(Archive(spark, data_dir).events())
    )
    return Warehouse(spark, target).replace(tables.GOLD_INTEREST, ranked)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five categories by interest score."""
    return scores.top_categories(
        scores.category_interest(Archive(spark, data_dir).events())
    )


def interest_merge_daily(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backfill scores up to one day before ``as_of``, then merge all events ingested since."""
    events = Archive(spark, data_dir).events()
    warehouse = Warehouse(spark)
    cutoff = as_of - timedelta(days=1)
    is_new = col("landed_at") >= timestamp_literal(cutoff)
    merge_event_batch(warehouse, events.filter(~is_new), "history")
    return merge_event_batch(warehouse, events.filter(is_new), "last day")


def decayed_interest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Rank each customer's categories by time-decayed score, with a 48-hour half-life."""
    return scores.decayed_interest(Archive(spark, data_dir).events(), as_of)


def brand_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top five brands, with the mean price of the products browsed."""
    archive = Archive(spark, data_dir)
    return scores.brand_affinity(archive.raw_events(), archive.products())


def interest_at_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's point-in-time interest for each logged reply, as of its serving time."""
    archive = Archive(spark, data_dir)
    return reports.interest_at_serving(archive.replies(), archive.raw_events())


def interest_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Backtest earlier top categories on the last two days' cart additions, against a popularity baseline."""
    return reports.interest_backtest(
        Archive(spark, data_dir).events(), as_of - RECENT_WINDOW, as_of
    )


def interest_shift(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report week-over-week transitions in customers' top categories for the two weeks before ``as_of``."""
    return reports.interest_shift(Archive(spark, data_dir).events(), as_of)


def tier_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report interest by loyalty tier and category, with subtotals."""
    archive = Archive(spark, data_dir)
    return reports.tier_category_report(archive.events(), archive.profiles())
