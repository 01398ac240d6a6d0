"""Precomputed product recommendations for each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, explode, lit, sequence

from shopsignal.functions.intent import is_event_type
from shopsignal.functions.vectors import vector_mean
from shopsignal.interest.scores import INTEREST_KEY, top_categories
from shopsignal.operators.dense_search import similarity_topk
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import with_row_number
from shopsignal.operators.tiles import TilingConfig
from shopsignal.operators.topk import top_per_key
from shopsignal.schemas import EMBEDDING_SIZE
from shopsignal.search.vector_search import select_valid_vectors
from shopsignal.session import materialize


def category_picks(
    events: DataFrame,
    interest: DataFrame,
    products: DataFrame,
    num_categories: int = 3,
    n: int = 3,
) -> DataFrame:
    """For each of a customer's top categories, return the ``n`` most carted products that they haven't carted.

    Products are ranked once per category. A customer's best uncarted products are either in the top ``n`` or
    within ``n`` ranks after a product that they carted, so only those ranks are generated as candidates.
    """
    carted = materialize(
        events.filter(is_event_type("add_to_cart"))
        .select("customer_id", "product_id")
        .dropna()
        .distinct()
    )
    demand = carted.groupBy("product_id").agg(count("*").alias("shoppers"))
    catalog_demand = demand.join(
        products.select("product_id", "category").dropna(), "product_id"
    )
    ranked_products = materialize(
        with_row_number(
            catalog_demand, ["category"], [desc("shoppers"), "product_id"], "place"
        )
    )

    top_interests = top_categories(interest, num_categories).select(
        *INTEREST_KEY, col("position").alias("category_position")
    )
    carted_ranks = lookup_join(
        carted, ranked_products, "product_id", how="inner"
    ).select(*INTEREST_KEY, "place")
    start_ranks = lookup_join(
        carted_ranks, top_interests, *INTEREST_KEY, how="inner"
    ).unionByName(top_interests.withColumn("place", lit(0)))
    candidate_ranks = (
        start_ranks.withColumn(
            "place", explode(sequence(col("place") + 1, col("place") + n))
        )
        .distinct()
        .join(carted_ranks, [*INTEREST_KEY, "place"], "left_anti")
    )
    top_ranks = top_per_key(candidate_ranks, INTEREST_KEY, ["place"], n)
    return lookup_join(
        top_ranks, ranked_products, "category", "place", how="inner"
    ).select(
        "customer_id",
        "category_position",
        "category",
        "position",
        "product_id",
        "shoppers",
    )


def taste_recommendations(
    activity: DataFrame,
    vectors: DataFrame,
    products: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``k`` catalog products nearest to the mean embedding of each customer's ``activity``.

    Products already in that customer's activity are excluded.
    """
    items = select_valid_vectors(vectors, "product_id")
    browsed = materialize(
        activity.select("customer_id", "product_id").dropna().toDF("query", "item")
    )
    taste_vectors = (
        lookup_join(browsed, items, "item", how="inner")
        .groupBy("query")
        .agg(vector_mean("vector", EMBEDDING_SIZE).alias("vector"))
    )
    catalog_items = items.join(
        products.select(col("product_id").alias("item")), "item", "left_semi"
    )
    hits = similarity_topk(
        taste_vectors, catalog_items, k, exclude=browsed.distinct(), tiling=tiling
    )
    return hits.toDF("customer_id", "position", "product_id", "score")
