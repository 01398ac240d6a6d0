"""Readers for the shop's raw data archive, which has one Parquet file or directory per table."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopsignal import schemas
from shopsignal.functions.times import format_event_time, parse_event_time
from shopsignal.sources.files import join_path

# Timestamp of the archive snapshot, and the default as-of time for queries with a lookback window.
SNAPSHOT_TIME = datetime(2024, 1, 31, tzinfo=UTC)

# Models are trained on events before this cutoff, leaving a two-day holdout for evaluation.
TRAINING_CUTOFF = SNAPSHOT_TIME - timedelta(days=2)


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Add ``event_timestamp``, parsed from the device's ``event_time``. Unparseable values become null."""
    return events.withColumn("event_timestamp", parse_event_time(col("event_time")))


def to_event_file_schema(events: DataFrame) -> DataFrame:
    """Convert raw events to the source file schema by dropping ``landed_at`` and restoring the source column names."""
    return events.drop("landed_at").withColumnsRenamed(
        schemas.EVENT_SOURCE_COLUMN_NAMES
    )


class Archive:
    """Reader for the tables in ``folder``, with explicit schemas. Timestamps without a time zone are read as UTC."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            join_path(self.folder, f"{name}.parquet")
        )

    def raw_events(self) -> DataFrame:
        """Read clickstream events as delivered, including duplicates."""
        return self._table("clickstream_events", schemas.LANDED_EVENT)

    def events(self, not_before: datetime | None = None) -> DataFrame:
        """Read the raw events and add ``event_timestamp``.

        ``not_before`` is pushed down as a string filter on ``event_time`` so that the scan can skip older events.
        Rows with unparseable timestamps may still pass the filter.
        """
        events = self.raw_events()
        if not_before is not None:
            events = events.filter(col("event_time") >= format_event_time(not_before))
        return with_event_timestamp(events)

    def products(self) -> DataFrame:
        """Read the base catalog from before any uploads, with one row per product."""
        return self._table("products_catalog", schemas.PRODUCT)

    def uploads(self) -> DataFrame:
        """Read later full catalog snapshots, unvalidated. Rows with the same ``uploaded_at`` form one upload."""
        return self._table("catalog_uploads", schemas.UPLOADED_PRODUCT)

    def profiles(self) -> DataFrame:
        """Read the loyalty program export, which may contain multiple rows per customer."""
        return self._table("customer_profiles", schemas.PROFILE)

    def product_vectors(self) -> DataFrame:
        """Read product embeddings generated by an external model."""
        return self._table("product_vectors", schemas.PRODUCT_VECTOR)

    def searches(self) -> DataFrame:
        """Read pending search queries, each with its text and an embedding from the same model as the products."""
        return self._table("search_queries", schemas.SEARCH)

    def requests(self) -> DataFrame:
        """Read pending chat requests for the assistant. Retries appear as duplicate rows."""
        return self._table("chat_requests", schemas.CHAT_REQUEST)

    def replies(self) -> DataFrame:
        """Read the online assistant's reply log. Calls logged twice appear as duplicate rows."""
        return self._table("served_replies", schemas.SERVED_REPLY)

    def landing_lines(self) -> DataFrame:
        """Read the contents of a landing directory's text files, with one row per line."""
        return self._table("landing_lines", schemas.LANDING_LINE)
