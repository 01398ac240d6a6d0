"""Search, deduplicate and cluster products using embeddings from an external model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopsignal.functions.vectors import is_nonzero_vector, is_embedding, unit
from shopsignal.operators.components import label_groups
from shopsignal.operators.dense_search import (
    nearest_others,
    similarity_links,
    similarity_topk,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.kmeans import Clustering, cluster
from shopsignal.operators.tiles import TilingConfig
from shopsignal.session import materialize

HIT_COLUMNS = ("query_id", "position", "product_id", "score")


def select_valid_vectors(
    df: DataFrame, id_col: str, id_alias: str = "item"
) -> DataFrame:
    """Return rows with a well-formed ``embedding`` as two columns: the ID (named ``id_alias``) and ``vector``."""
    return (
        df.filter(is_embedding(col("embedding")))
        .select(id_col, "embedding")
        .toDF(id_alias, "vector")
    )


def select_nonzero_vectors(
    df: DataFrame, id_col: str, id_alias: str = "item"
) -> DataFrame:
    """Apply ``select_valid_vectors`` and drop zero vectors, which have no direction."""
    return select_valid_vectors(df, id_col, id_alias).filter(
        is_nonzero_vector(col("vector"))
    )


def nearest_products(
    searches: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the exact ``k`` nearest products for each query with a valid embedding."""
    queries = select_valid_vectors(searches, "query_id", "query")
    items = select_valid_vectors(vectors, "product_id")
    return similarity_topk(queries, items, k, tiling=tiling).toDF(*HIT_COLUMNS)


def similar_products(
    vectors: DataFrame,
    products: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return each product's ``k`` nearest neighbors in the same category, excluding the product itself."""
    categories = products.select("product_id", "category").dropna()
    # Materialize the join: the search reads its items up to five times, and each read would repeat the shuffle.
    items = materialize(
        select_valid_vectors(vectors, "product_id").join(
            categories.toDF("item", "category"), "item"
        )
    )
    hits = nearest_others(items, k, within="category", tiling=tiling)
    product_hits = hits.toDF("product_id", "position", "similar_id", "score").join(
        categories, "product_id"
    )
    return product_hits.select(
        "product_id", "position", "similar_id", "category", "score"
    )


def group_duplicate_listings(
    vectors: DataFrame, threshold: float = 0.98, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Assign each product to a near-duplicate group using connected components of the similarity graph."""
    edges = similarity_links(
        select_valid_vectors(vectors, "product_id"), threshold, tiling
    )
    return label_groups(vectors.select("product_id"), edges)


def nearest_distinct_products(
    searches: DataFrame,
    vectors: DataFrame,
    listing_groups: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` nearest groups from ``group_duplicate_listings`` for each query.

    Each group is identified by its minimum product ID and scored by its best-matching listing.
    """
    listing_groups = materialize(listing_groups)
    group_vectors = vectors.join(listing_groups, "product_id").select(
        col("group_id").alias("product_id"), "embedding"
    )
    hits = lookup_join(
        nearest_products(searches, materialize(group_vectors.distinct()), k, tiling),
        listing_groups,
        "product_id",
    )
    return hits.select(*HIT_COLUMNS, col("group_size").alias("listings"))


def cluster_by_style(vectors: DataFrame, num_clusters: int = 16) -> Clustering:
    """Cluster products by running k-means on their L2-normalized embeddings."""
    points = select_nonzero_vectors(vectors, "product_id", "product_id").withColumn(
        "vector", unit(col("vector"))
    )
    clustering = cluster(points, "product_id", num_clusters)
    assignments, centroids = (
        df.withColumnRenamed("cluster", "cluster_id") for df in clustering
    )
    return Clustering(
        assignments.select("product_id", "cluster_id", "distance", "cluster_size"),
        centroids,
    )
