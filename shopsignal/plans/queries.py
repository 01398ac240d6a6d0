"""Run the scheduled jobs against archived data.

Each function writes the archived tables as files to a new landing folder and runs its job with temporary
output storage. Archived text may contain line breaks, so CSV files are read in multiline mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsignal import tables
from shopsignal.assistant.context import ShopperTables, get_context_for_customer
from shopsignal.browsing.silver import EVENT_DATE
from shopsignal.plans.erasure import CUSTOMER_TABLES, erase_customers
from shopsignal.plans.scheduled import run_scheduled_job
from shopsignal.plans.search_setup import set_up_search
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive
from shopsignal.sources.inspection import row_count
from shopsignal.sources.replay import LandingFolder, Replay, DeliverySchedule
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming.jobs import append_stream

SAMPLE_CUSTOMERS = tuple(f"c_{number:05d}" for number in (*range(1, 11), 42, 99_999))


def _land_all_files(archive: Archive) -> LandingFolder:
    landing = LandingFolder(archive.spark)
    landing.put_products(archive.products())
    landing.put_events(archive.raw_events())
    return landing


def search_setup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Set up search under ``target`` from the archived products and profiles, and return the test query's hits."""
    archive = Archive(spark, data_dir)
    landing = LandingFolder(spark)
    warehouse = Warehouse(spark, target)
    landing.put_profiles(archive.profiles())
    warehouse.replace(tables.BRONZE_PRODUCTS, archive.products())
    return set_up_search(warehouse, landing.path, multiline=True)


def refresh_then_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full scheduled job and return the row count and distinct id count for each of its seven tables."""
    archive = Archive(spark, data_dir)
    landing = _land_all_files(archive)
    landing.put_profiles(archive.profiles())
    return run_scheduled_job(Warehouse(spark), landing.path, multiline=True)
