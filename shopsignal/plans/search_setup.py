"""Prepare the assistant's non-browsing inputs: profiles, the catalog with descriptions, and its search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shopsignal import schemas, tables
from shopsignal.catalog.descriptions import publish_catalog
from shopsignal.customers.suppression import load_table
from shopsignal.search.embedders import Embedder, TokenCountEmbedder
from shopsignal.search.index import build_index, sync_index
from shopsignal.search.text_search import search_products
from shopsignal.sources import csv_files
from shopsignal.sources.inspection import log_row_count
from shopsignal.sources.warehouse import Warehouse

TEST_SEARCH = "casual denim jeans"


def set_up_search(
    warehouse: Warehouse,
    landing_dir: str,
    embedder: Embedder = TokenCountEmbedder(),
    test_search: str = TEST_SEARCH,
    multiline: bool = False,
) -> DataFrame:
    """Load profiles from ``landing_dir``, publish and index the stored products, and return the top five test hits.

    An existing index is reused and synced with the catalog. Earlier catalog versions are retained, so
    ``catalog.history.published_changes`` can identify the rows that a run changed.
    """
    spark = warehouse.spark
    csv_files.require_files(spark, landing_dir, csv_files.PROFILE_FILES)
    profiles = csv_files.load_profiles(spark, landing_dir, schemas.PROFILE, multiline)
    log_row_count(
        tables.BRONZE_PROFILES, load_table(warehouse, tables.BRONZE_PROFILES, profiles)
    )

    catalog = publish_catalog(warehouse, warehouse.read(tables.BRONZE_PRODUCTS))
    build_or_sync_index = (
        sync_index if warehouse.exists(tables.PRODUCT_INDEX) else build_index
    )
    index = build_or_sync_index(warehouse, catalog, embedder)
    query_df = spark.range(1).select(lit(test_search).alias("text"))
    return search_products(query_df, "text", index, k=5).drop("text")
