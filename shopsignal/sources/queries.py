"""Load and export jobs that run on an archive folder. Output goes under ``target``, or to scratch space by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopsignal import schemas, tables
from shopsignal.session import new_scratch_path, ensure_min_partitions
from shopsignal.sources import csv_files, json_lines
from shopsignal.sources.archive import Archive, to_event_file_schema
from shopsignal.sources.inspection import log_row_count
from shopsignal.sources.replay import LandingFolder
from shopsignal.sources.warehouse import Warehouse

EXPORTED_PROFILE_COLUMNS = (
    "customer_id",
    "last_name",
    "first_name",
    "loyalty_tier",
    "ltv",
    "total_purchases",
    "signup_date",
    "last_purchase_date",
)


def _restore_landing_folder(spark: SparkSession, data_dir: str, pattern: str) -> str:
    """Restore archived files with the prefix of ``pattern`` to a new landing folder; no other files can match it."""
    landing = LandingFolder(spark)
    lines_df = Archive(spark, data_dir).landing_lines()
    matching_df = lines_df.filter(
        lines_df["file_name"].startswith(pattern.partition("*")[0])
    )
    next(landing.deliver_text_files(matching_df, deliveries=1))
    return landing.path


def products_load(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    schema: StructType | None = schemas.PRODUCT,
) -> DataFrame:
    """Replace the bronze product table with the landed product files. Without a schema, types are inferred."""
    products_df = csv_files.load_products(
        spark, _restore_landing_folder(spark, data_dir, csv_files.PRODUCT_FILES), schema
    )
    return Warehouse(spark, target).replace(tables.BRONZE_PRODUCTS, products_df)


def profiles_export_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the profiles as CSV without the email column, and read the exported files back."""
    folder = target or new_scratch_path(spark, "export")
    path = csv_files.export_csv(
        Archive(spark, data_dir).profiles(), folder, EXPORTED_PROFILE_COLUMNS
    )
    schema = StructType([schemas.PROFILE[name] for name in EXPORTED_PROFILE_COLUMNS])
    return csv_files.read_csv(spark, path, schema, multiline=True)


def clickstream_export_jsonl(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the clickstream as JSON Lines, and read the exported files back."""
    folder = target or new_scratch_path(spark, "export")
    path = json_lines.export_jsonl(
        to_event_file_schema(
            ensure_min_partitions(Archive(spark, data_dir).raw_events())
        ),
        folder,
    )
    return json_lines.read_exported_events(spark, path)
