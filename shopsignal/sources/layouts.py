"""Physical table layouts: sorted for data skipping, backed by a streaming sink, or bucketed for joins."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from shopsignal.functions.times import utc_day
from shopsignal.sources.files import join_path

# In a keyed table, a row with this column set to true marks all rows with its key as deleted.
TOMBSTONE_COLUMN = "_removed"

# Table comment that identifies the catalog entries that are safe to replace.
TABLE_COMMENT = "Maintained by shopsignal"

_MULTI_PATH_READ_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}
_SPARSE_DAY_RATIO = 500


def partition_day(df: DataFrame, timestamp_col: str) -> Column:
    """Return the UTC date of ``timestamp_col`` as a partition value, or null for days with very few rows in ``df``.

    Incorrect clocks spread a few rows over hundreds of days, which would each produce tiny files. Date filters
    must therefore include the null partition. Only one count per calendar day is collected to the driver.
    """
    day = utc_day(col(timestamp_col))
    daily_counts = dict(df.groupBy(day).count().dropna().collect())
    min_count = max(daily_counts.values(), default=0) / _SPARSE_DAY_RATIO
    return when(
        day.isin([date for date, count in daily_counts.items() if count >= min_count]),
        day,
    )


@dataclass(frozen=True)
class Plain:
    """Parquet layout partitioned by ``partition_by``, with files range-partitioned and sorted by ``order_by``."""

    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()

    def write(self, df: DataFrame, table: str, path: str) -> None:
        if sort_cols := [*self.partition_by, *self.order_by]:
            df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        df.write.partitionBy(*self.partition_by).parquet(path)

    def read(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> DataFrame:
        return (
            spark.read.options(**_MULTI_PATH_READ_OPTIONS)
            .schema(schema)
            .parquet(location)
        )

    def register(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> None:
        if _check_reusable_or_drop(spark, table, "EXTERNAL", schema):
            spark.sql(
                "ALTER TABLE IDENTIFIER({name}) SET LOCATION {path}",
                name=table,
                path=location,
            )
        else:
            spark.catalog.createTable(
                table,
                location,
                "parquet",
                schema,
                TABLE_COMMENT,
                **_MULTI_PATH_READ_OPTIONS,
            )


@dataclass(frozen=True)
class StreamingLayout(Plain):
    """Layout in which Spark's file sink appends to the ``sink`` folder, so that downstream streams can read it.

    Files are never removed from the sink's metadata log. After a table rewrite, the new folder therefore supersedes
    the sink files modified up to ``settled`` (Unix milliseconds), and scans prune those files without opening them.
    """

    sink: str = ""
    settled: int | None = None

    def read(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> DataFrame:
        df = super().read(spark, table, location, schema)
        if self.settled is None:
            return df
        return df.union(
            super()
            .read(spark, table, self._sink_beside(location), schema)
            .filter(self._is_later())
        )

    def register(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> None:
        if self.settled is None:
            super().register(spark, table, location, schema)
            return
        super().register(spark, f"{table}_settled", location, schema)
        super().register(spark, f"{table}_sink", self._sink_beside(location), schema)
        query = f"SELECT * FROM {table}_settled UNION ALL SELECT * FROM {table}_sink WHERE {self._is_later()}"
        if _check_reusable_or_drop(spark, table, "VIEW", schema):
            spark.sql(f"ALTER VIEW {table} AS {query}")
        else:
            spark.sql(f"CREATE VIEW {table} COMMENT '{TABLE_COMMENT}' AS {query}")

    def _sink_beside(self, location: str) -> str:
        return join_path(posixpath.dirname(location), self.sink)

    def _is_later(self) -> str:
        return f"_metadata.file_modification_time > timestamp_millis({self.settled})"


@dataclass(frozen=True)
class KeyedLayout:
    """Merge-on-read layout in which rows in a newer folder replace older rows with the same ``keys``.

    All folders are bucketed identically by the first key, so reading the table or joining on that key needs no
    shuffle, and a filter on the key is pruned to one bucket.
    """

    keys: Sequence[str]
    buckets: int

    def write(self, df: DataFrame, table: str, path: str) -> None:
        writer = (
            df.repartition(self.buckets, self.keys[0])
            .write.format("parquet")
            .option("path", path)
        )
        with _temporary_catalog_table(df.sparkSession, table) as temp_table:
            writer.bucketBy(self.buckets, self.keys[0]).sortBy(*self.keys).saveAsTable(
                temp_table
            )

    def read(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> DataFrame:
        with _temporary_catalog_table(spark, table) as temp_table:
            self._create(spark, temp_table, location, schema)
            return spark.sql(self._newest_rows(temp_table))

    def register(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> None:
        bucketed_table = f"{table}_in_{self.buckets}_buckets"
        if _check_reusable_or_drop(spark, bucketed_table, "EXTERNAL", schema):
            spark.sql(
                "ALTER TABLE IDENTIFIER({name}) SET LOCATION {path}",
                name=bucketed_table,
                path=location,
            )
        else:
            self._create(spark, bucketed_table, location, schema)
        query = self._newest_rows(bucketed_table)
        view_schema = StructType(
            [field for field in schema if field.name != TOMBSTONE_COLUMN]
        )
        if TOMBSTONE_COLUMN in schema.names:
            query = f"SELECT * EXCEPT ({TOMBSTONE_COLUMN}) FROM ({query}) WHERE NOT {TOMBSTONE_COLUMN}"
        if not _check_reusable_or_drop(spark, table, "VIEW", view_schema):
            spark.sql(f"CREATE VIEW {table} COMMENT '{TABLE_COMMENT}' AS {query}")

    def _create(
        self, spark: SparkSession, table: str, location: str, schema: StructType
    ) -> None:
        bucket_clause = f"CLUSTERED BY ({self.keys[0]}) INTO {self.buckets} BUCKETS"
        definition = f"{table} ({schema.toDDL()}) USING parquet {bucket_clause} COMMENT '{TABLE_COMMENT}'"
        spark.sql(f"CREATE TABLE {definition} LOCATION {{path}}", path=location)

    def _newest_rows(self, table: str) -> str:
        versioned_query = f"SELECT *, split_part(_metadata.file_path, '/', -2) AS _folder FROM {table}"
        rank_expr = (
            f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY _folder DESC)"
        )
        return f"SELECT * EXCEPT (_folder, _age) FROM (SELECT *, {rank_expr} AS _age FROM ({versioned_query})) WHERE _age = 1"


@contextmanager
def _temporary_catalog_table(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit. Spark tracks bucketing only in its catalog."""
    temp_table = f"{table}_{uuid.uuid4().hex}"
    try:
        yield temp_table
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _check_reusable_or_drop(
    spark: SparkSession, table: str, table_type: str, schema: StructType
) -> bool:
    """Return whether ``table`` exists with this type and schema. On a mismatch, drop it but keep its data files."""
    if not spark.catalog.tableExists(table):
        return False
    catalog_entry = spark.catalog.getTable(table)
    if (
        catalog_entry.description != TABLE_COMMENT
        or catalog_entry.tableType == "MANAGED"
    ):
        raise ValueError(
            f"The name {table} is taken by a table that this warehouse did not create."
        )
    if (
        catalog_entry.tableType == table_type
        and spark.table(table).schema.simpleString() == schema.simpleString()
    ):
        return True
    spark.sql(
        f"DROP {'VIEW' if catalog_entry.tableType == 'VIEW' else 'TABLE'} {table}"
    )
    return False
