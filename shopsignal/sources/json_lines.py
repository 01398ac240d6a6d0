"""Read and write events as JSON Lines (one object per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, size, trim, try_variant_get
from pyspark.sql.types import StructField

from shopsignal import schemas
from shopsignal.functions.parsing import json_type, with_json_object
from shopsignal.sources.exports import replace_export
from shopsignal.sources.files import file_stream_reader, join_path, source_file_name

EVENT_FILES = "clickstream_events*.jsonl"


def _key(field: StructField) -> str:
    return schemas.EVENT_SOURCE_COLUMN_NAMES.get(field.name, field.name)


def stream_event_lines(
    spark: SparkSession, landing_dir: str, pattern: str = EVENT_FILES
) -> DataFrame:
    """Stream the non-blank lines of a landing folder's event files as ``(line_text, source_file)`` rows."""
    raw_df = file_stream_reader(spark).text(join_path(landing_dir, pattern))
    lines_df = raw_df.select(
        col("value").alias("line_text"), source_file_name().alias("source_file")
    )
    return lines_df.filter(trim("line_text") != "")


def parse_event_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into the event columns and add an ``is_valid`` flag.

    A line is valid if it is a single JSON object whose duration is missing, null or a 32-bit integer. Keys are
    case-sensitive. Missing keys become null, unknown keys are ignored, and duplicate keys take the last value.
    """
    document = col("_document")
    fields = {
        field.name: try_variant_get(
            document, f"$.{_key(field)}", field.dataType.simpleString()
        )
        for field in schemas.EVENT
    }
    duration_type = json_type(document, "$.duration_seconds")
    has_integer_duration = (duration_type == "BIGINT") & fields[
        "duration_seconds"
    ].isNotNull()
    is_valid = document.isNotNull() & ((duration_type == "VOID") | has_integer_duration)
    parsed_df = with_json_object(lines_df, "line_text", "_document")
    return parsed_df.withColumns({**fields, "is_valid": is_valid}).drop("_document")


def export_jsonl(rows: DataFrame, folder: str) -> str:
    """Replace the export in ``folder`` with ``rows`` as JSON Lines. Nulls are kept so every object has every key."""
    return replace_export(
        rows.sparkSession,
        folder,
        lambda path: rows.write.json(path, ignoreNullFields=False),
    )


def read_exported_events(spark: SparkSession, path: str) -> DataFrame:
    """Read exported events and add ``key_count``, the number of keys in each JSON object."""
    parsed_df = spark.read.text(path).select(
        from_json("value", "map<string, string>").alias("fields")
    )
    fields = (
        col("fields")[_key(field)].cast(field.dataType).alias(field.name)
        for field in schemas.EVENT
    )
    return parsed_df.select(*fields, size("fields").alias("key_count"))
