"""Search jobs that read an archive directory and write tables under ``target``, or to scratch space by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.search import cell_index, coverage, vector_search
from shopsignal.search.embedders import (
    TOKEN_TRIGRAM_MODEL,
    TRIGRAM_MODEL,
    Embedder,
    TokenCountEmbedder,
)
from shopsignal.search.index import (
    TRACKING_COLUMNS,
    build_index,
    switch_embedder,
    sync_index,
    build_transient_index,
)
from shopsignal.search.text_search import compare_indexes, search_products
from shopsignal.sources.archive import Archive
from shopsignal.sources.warehouse import Warehouse
from shopsignal.tables import PRODUCT_INDEX


def product_index_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    embedder: Embedder = TokenCountEmbedder(),
) -> DataFrame:
    """Embed every product description and persist the search index, unless one already exists in ``target``."""
    catalog = with_descriptions(Archive(spark, data_dir).products())
    return build_index(Warehouse(spark, target), catalog, embedder).rows.drop(
        *TRACKING_COLUMNS
    )


def product_search(
    spark: SparkSession, data_dir: str, embedder: Embedder = TokenCountEmbedder()
) -> DataFrame:
    """Return the 10 products whose descriptions best match the text of each pending query."""
    archive = Archive(spark, data_dir)
    index = build_transient_index(with_descriptions(archive.products()), embedder)
    searches = archive.searches().select("query_id", "query_text")
    return search_products(searches, "query_text", index).drop("query_text")


def semantic_product_search(
    spark: SparkSession, data_dir: str, model: Embedder = TRIGRAM_MODEL
) -> DataFrame:
    """Return the 10 nearest products for each query, embedding descriptions and queries with ``model``.

    Pass a ``ModelEmbedder`` that wraps your language model. The default only compares character trigrams.
    """
    return product_search(spark, data_dir, model)


def embedding_model_switch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    model: Embedder = TOKEN_TRIGRAM_MODEL,
) -> DataFrame:
    """Migrate the persisted index to ``model`` and compare each query's hits with the token-count baseline."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, target)
    catalog = with_descriptions(archive.products())
    baseline_index = (
        build_transient_index(catalog)
        if warehouse.exists(PRODUCT_INDEX)
        else build_index(warehouse, catalog)
    )
    searches = archive.searches().select("query_id", "query_text")
    return compare_indexes(
        searches, "query_text", baseline_index, switch_embedder(warehouse, model)
    ).drop("query_text")


def vector_topk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the exact 10 nearest products for each query vector. Set ``target`` to persist the index for reuse."""
    archive = Archive(spark, data_dir)
    if target is None:
        return vector_search.nearest_products(
            archive.searches(), archive.product_vectors()
        )
    cells = cell_index.get_or_build_cell_index(
        Warehouse(spark, target), archive.product_vectors()
    )
    return cell_index.search_exact(cells, archive.searches())


def vector_topk_approx(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the approximate 10 nearest products per query, building the persisted index if missing or stale."""
    archive = Archive(spark, data_dir)
    cells = cell_index.get_or_build_cell_index(
        Warehouse(spark, target), archive.product_vectors()
    )
    return cell_index.search_approximate(cells, archive.searches())


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar products in the same category for each product."""
    archive = Archive(spark, data_dir)
    return vector_search.similar_products(archive.product_vectors(), archive.products())


def duplicate_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate product listings so that search results can be deduplicated."""
    return vector_search.group_duplicate_listings(
        Archive(spark, data_dir).product_vectors()
    )


def distinct_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest distinct products for each query vector, deduplicating relisted products."""
    archive = Archive(spark, data_dir)
    listing_groups = duplicate_listing_groups(spark, data_dir)
    return vector_search.nearest_distinct_products(
        archive.searches(), archive.product_vectors(), listing_groups
    )


def product_vector_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group products into 16 style clusters, persist the centroids and return the cluster assignments."""
    assignments, centroids = vector_search.cluster_by_style(
        Archive(spark, data_dir).product_vectors()
    )
    Warehouse(spark, target).replace("product_style_centres", centroids)
    return assignments


def search_vocabulary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return query tokens that appear in no product description, to show where descriptions need improving."""
    archive = Archive(spark, data_dir)
    return coverage.find_vocabulary_gaps(
        archive.searches(), with_descriptions(archive.products())
    )


def product_embedding_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that need re-embedding and orphaned vectors that should be removed."""
    archive = Archive(spark, data_dir)
    return coverage.find_embedding_gaps(archive.products(), archive.product_vectors())
