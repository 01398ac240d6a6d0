"""Replay archived data as the landing files that it originally arrived in.

Backfills and dry runs use this to process historical data with the same jobs that handle live deliveries. Rows are
never modified. They are staged once in scratch space, and each delivery is published with a rename.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, least, lit, unix_seconds

from shopsignal.session import default_settings, new_scratch_path, ensure_min_partitions
from shopsignal.sources import csv_files
from shopsignal.sources.archive import to_event_file_schema
from shopsignal.sources.files import (
    FileSystem,
    file_stream_reader,
    join_path,
    percent_decode,
)

NUM_DELIVERIES = 3
_DELIVERY_COLUMN = "delivery"
_MAX_OPEN_FILES = 8
_EVENT_OPTIONS = {**csv_files.WRITE_OPTIONS, "compression": "gzip"}
# Keep row groups small: writers buffer one in memory per open file, and readers can't split one across tasks.
_PARQUET_OPTIONS = {"parquet.block.size": 4 << 20}


class DeliverySchedule(NamedTuple):
    """Equal-length delivery intervals between two Unix times. Rows with the same timestamp share a delivery."""

    first: int
    last: int
    deliveries: int

    @classmethod
    def spanning(
        cls, rows: DataFrame, arrival_col: str, deliveries: int = NUM_DELIVERIES
    ) -> DeliverySchedule:
        """Build a schedule from the earliest to the latest ``arrival_col`` value in ``rows``."""
        first, last = rows.agg(
            unix_seconds(F.min(arrival_col)), unix_seconds(F.max(arrival_col))
        ).first()
        return cls(first or 0, last or 0, deliveries)

    @classmethod
    def split_at(cls, cutoff: datetime) -> DeliverySchedule:
        """Build a two-delivery schedule: rows that arrive before ``cutoff`` (truncated to seconds), then the rest."""
        cutoff_seconds = int(cutoff.timestamp())
        return cls(cutoff_seconds - 1, cutoff_seconds, 2)

    def delivery(self, arrival_col: str) -> Column:
        """Return each row's delivery index, clamping out-of-range timestamps to the first or last delivery."""
        elapsed_fraction = (unix_seconds(arrival_col) - self.first) / (
            self.last - self.first + 1
        )
        return least(
            greatest(floor(elapsed_fraction * self.deliveries), lit(0)),
            lit(self.deliveries - 1),
        )


class LandingFolder:
    """A new landing folder at ``path`` in scratch space. The ``deliver_*`` iterators publish one delivery per step."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.path = new_scratch_path(spark, "landing")
        self._files = FileSystem(spark, self.path)

    def put_products(self, products_df: DataFrame) -> None:
        """Write the product file, overwriting any previous one."""
        self._put(products_df, csv_files.PRODUCT_FILES)

    def put_profiles(self, profiles_df: DataFrame) -> None:
        """Write the profile file, overwriting any previous one."""
        self._put(profiles_df, csv_files.PROFILE_FILES)

    def put_events(self, events_df: DataFrame) -> None:
        """Write raw events as compressed CSV in a single delivery."""
        self._put(
            to_event_file_schema(ensure_min_partitions(events_df)),
            csv_files.EVENT_FILES,
            _EVENT_OPTIONS,
        )

    def deliver_events(
        self, events_df: DataFrame, schedule: DeliverySchedule | None = None
    ) -> Iterator[int]:
        """Deliver raw events as compressed CSV, batched in ``landed_at`` order."""
        schedule = schedule or DeliverySchedule.spanning(events_df, "landed_at")
        scheduled_df = to_event_file_schema(
            ensure_min_partitions(events_df).withColumn(
                _DELIVERY_COLUMN, schedule.delivery("landed_at")
            )
        )
        staging_dir = self._stage(
            scheduled_df.write.format("csv").options(**_EVENT_OPTIONS)
        )
        return self._hand_over(staging_dir, csv_files.EVENT_FILES, schedule.deliveries)

    def deliver_rows(
        self, rows: DataFrame, arrival_col: str, schedule: DeliverySchedule
    ) -> Iterator[int]:
        """Deliver rows of any schema as Parquet, batched in order of the ``arrival_col`` timestamp."""
        scheduled_df = ensure_min_partitions(rows).withColumn(
            _DELIVERY_COLUMN, schedule.delivery(arrival_col)
        )
        staging_dir = self._stage(
            scheduled_df.write.format("parquet").options(**_PARQUET_OPTIONS)
        )
        return self._hand_over(staging_dir, "rows*", schedule.deliveries)

    def deliver_text_files(
        self, lines_df: DataFrame, deliveries: int = NUM_DELIVERIES
    ) -> Iterator[int]:
        """Restore text files from ``(file_name, line_no, line_text)`` rows, assigned round-robin to deliveries.

        Each file is written by a single task, which streams its sorted lines and spills to disk if needed. Hadoop
        paths can't contain colons, so they are percent-encoded in file names; ``with_archived_names`` decodes them.
        """
        staging_dir = new_scratch_path(self._spark, "staging")
        sorted_df = (
            lines_df.repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .drop("line_no")
        )
        sorted_df.write.partitionBy("file_name").option("maxRecordsPerFile", 0).text(
            staging_dir
        )
        part_files = list(
            self._files.glob(join_path(staging_dir, "file_name=*", "part-*"))
        )
        for delivery_index in range(deliveries):
            for part_file in part_files[delivery_index::deliveries]:
                file_name = unquote(
                    posixpath.basename(posixpath.dirname(part_file)).removeprefix(
                        "file_name="
                    )
                )
                self._files.move(
                    part_file,
                    join_path(
                        self.path, file_name.replace("%", "%25").replace(":", "%3A")
                    ),
                )
            yield delivery_index

    def _stage(self, writer: DataFrameWriter) -> str:
        """Write to a staging folder partitioned by delivery, using concurrent output writers to avoid a sort."""
        staging_dir = new_scratch_path(self._spark, "staging")
        with default_settings(
            self._spark, {"spark.sql.maxConcurrentOutputFileWriters": _MAX_OPEN_FILES}
        ):
            writer.partitionBy(_DELIVERY_COLUMN).save(staging_dir)
        return staging_dir

    def _put(
        self,
        rows: DataFrame,
        pattern: str,
        options: Mapping[str, object] = csv_files.WRITE_OPTIONS,
    ) -> None:
        writer = rows.write.mode("overwrite").options(**options)
        writer.csv(join_path(self.path, pattern.replace("*", "")))

    def _hand_over(
        self, staging_dir: str, pattern: str, deliveries: int
    ) -> Iterator[int]:
        for delivery_index in range(deliveries):
            partition_dir = join_path(
                staging_dir, f"{_DELIVERY_COLUMN}={delivery_index}"
            )
            if self._files.exists(partition_dir):
                self._files.move(
                    partition_dir,
                    join_path(
                        self.path, pattern.replace("*", f"_{delivery_index:04d}")
                    ),
                )
            yield delivery_index


def with_archived_names(rows: DataFrame) -> DataFrame:
    """Decode the ``source_file`` names escaped by ``deliver_text_files`` back to their names in the archive."""
    return rows.withColumn("source_file", percent_decode(col("source_file")))


class Replay:
    """Replay ``rows`` as the streaming DataFrame ``stream``. Each iteration step publishes one delivery.

    Pass the same ``schedule`` to two replays to advance them in lockstep.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        schedule: DeliverySchedule | None = None,
    ) -> None:
        self.timetable = schedule or DeliverySchedule.spanning(rows, arrival_col)
        landing = LandingFolder(rows.sparkSession)
        self.stream = (
            file_stream_reader(rows.sparkSession)
            .schema(rows.schema)
            .parquet(join_path(landing.path, "*"))
        )
        self._steps = landing.deliver_rows(rows, arrival_col, self.timetable)

    def __iter__(self) -> Iterator[int]:
        return self._steps
