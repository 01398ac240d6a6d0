"""Read and write CSV with a header row: quotes are escaped by doubling, backslashes and whitespace are preserved."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import arrow_udf, col, from_csv, struct, trim, when, xxhash64
from pyspark.sql.types import StringType, StructType
from pyspark.sql.streaming import DataStreamReader

from shopsignal import schemas
from shopsignal.functions.parsing import parse_field
from shopsignal.sources.exports import replace_export
from shopsignal.sources.files import (
    FileSystem,
    escape_glob,
    file_stream_reader,
    join_path,
    source_file_name,
)

# Glob patterns for the landing folder. A match may be a single file or a folder of Spark part files.
EVENT_FILES = "clickstream_events*.csv"
PRODUCT_FILES = "products_catalog*.csv"
PROFILE_FILES = "customer_profiles*.csv"

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "header": True,
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
}

# The parser fails on a line with more than ``maxColumns`` fields, so set it high to tolerate malformed lines.
_PARSE_OPTIONS = {**_DIALECT, "maxColumns": 1 << 18}
_MULTILINE = {"multiLine": True, "lineSep": "\n"}


def _is_first_line() -> Column:
    """Flag the first row of each file after upstream filters. Only a numeric file ID is sent to the Python UDF."""

    def flag_file_starts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_ids = np.zeros(1, np.int64)
        for batch in batches:
            file_ids = np.append(file_ids[-1], batch)
            yield pa.array((file_ids[1:] != 0) & (file_ids[1:] != file_ids[:-1]))

    file_id = when(
        col("_metadata.file_block_start") == 0, xxhash64("_metadata.file_path")
    ).otherwise(0)
    return arrow_udf(flag_file_starts, "boolean").asNondeterministic()(file_id)


def _read_records(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    schema: StructType,
    multiline: bool,
    *metadata_cols: Column,
) -> DataFrame:
    """Parse CSV records into typed columns, skipping each file's header, and append ``metadata_cols``.

    Spark's CSV source skips tab-only lines as blank, so single-line mode reads the files as text and then parses them.
    """
    string_schema = schemas.make_struct(**dict.fromkeys(schema.names, StringType()))
    if multiline:
        raw_df = reader.options(header=True, **_PARSE_OPTIONS, **_MULTILINE).csv(
            paths, string_schema
        )
        fields = struct("*")
    else:
        raw_df = (
            reader.text(paths).filter(trim("value") != "").filter(~_is_first_line())
        )
        fields = from_csv("value", string_schema.toDDL(), _PARSE_OPTIONS)
    typed_cols = (
        parse_field(col("_fields")[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return (
        raw_df.select(fields.alias("_fields"), *metadata_cols)
        .select(*typed_cols, "*")
        .drop("_fields")
    )


def require_files(spark: SparkSession, landing_dir: str, pattern: str) -> None:
    """Raise if no file in ``landing_dir`` matches ``pattern``, so that a missed delivery can't empty a table."""
    if not any(
        FileSystem(spark, str(landing_dir)).glob(join_path(landing_dir, pattern))
    ):
        raise FileNotFoundError(f"There is no {pattern} in {landing_dir}.")


def read_csv(
    spark: SparkSession,
    pattern: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the CSV files matching ``pattern``, inferring the schema unless ``schema`` is given.

    Fields map to columns by position, and unparseable values become null. If a schema is given and no file matches,
    the result is empty. ``multiline`` allows line breaks in quoted fields, but makes files non-splittable.
    """
    paths = [escape_glob(path) for path in FileSystem(spark, pattern).glob(pattern)]
    if schema is None:
        reader = spark.read.options(
            header=True, **_PARSE_OPTIONS, **(_MULTILINE if multiline else {})
        )
        schema = reader.csv(paths or pattern, inferSchema=True).schema
    if not paths or not schema:
        return spark.createDataFrame([], schema)
    return _read_records(spark.read, paths, schema, multiline)


def load_products(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the product files from a landing folder."""
    return read_csv(spark, join_path(landing_dir, PRODUCT_FILES), schema, multiline)


def load_profiles(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read the loyalty profile files from a landing folder."""
    return read_csv(spark, join_path(landing_dir, PROFILE_FILES), schema, multiline)


def stream_clickstream_csv(
    spark: SparkSession,
    landing_dir: str,
    pattern: str = EVENT_FILES,
    multiline: bool = False,
) -> DataFrame:
    """Stream the event files in a landing folder as one row per record, with a ``source_file`` column."""
    source_file = source_file_name().alias("source_file")
    return _read_records(
        file_stream_reader(spark),
        join_path(landing_dir, pattern),
        schemas.EVENT,
        multiline,
        source_file,
    )


def export_csv(
    rows: DataFrame, folder: str, columns: Sequence[str] | None = None
) -> str:
    """Replace the export in ``folder`` with the ``columns`` of ``rows`` as CSV. Empty input writes no data files."""

    def write_csv(path: str) -> None:
        if not rows.isEmpty():
            rows.select(*(columns or rows.columns)).write.options(**WRITE_OPTIONS).csv(
                path
            )

    return replace_export(rows.sparkSession, folder, write_csv)
