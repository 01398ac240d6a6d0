"""Segment customers by the distribution of categories they browse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from shopsignal.interest.scores import INTEREST_KEY
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.kmeans import assign_clusters, to_sparse_vector
from shopsignal.operators.ordered import with_row_number
from shopsignal.operators.topk import argmax_label
from shopsignal.session import materialize


def _compute_category_shares(events: DataFrame) -> tuple[DataFrame, int]:
    """Return each customer's ``mix``, an array of categories and event shares, and the total number of categories."""
    counts = materialize(
        events.dropna(subset=INTEREST_KEY).groupBy(*INTEREST_KEY).count()
    )
    category_index = materialize(
        with_row_number(
            counts.select("category").distinct(), [], ["category"], "number"
        )
    )
    entry = struct((col("number") - 1).alias("axis"), "category", "count")
    by_customer = lookup_join(counts, category_index, "category").groupBy("customer_id")
    totals = by_customer.agg(
        F.sum("count").alias("event_count"),
        sort_array(collect_list(entry)).alias("mix"),
    )
    shares = transform(
        "mix", lambda item: item.withField("share", item["count"] / col("event_count"))
    )
    return materialize(totals.withColumn("mix", shares)), category_index.count()


def customer_segments(
    events: DataFrame, num_segments: int = 8, max_iterations: int = 100
) -> DataFrame:
    """Return each customer's k-means ``segment``, their ``distance`` to its centroid, and its ``lead_category``.

    Each category is a dimension. Vectors are sparse and centroids are DataFrames, so any number of categories works.
    """
    distributions, num_categories = _compute_category_shares(events)
    vectors = distributions.withColumn(
        "features", to_sparse_vector(num_categories, col("mix.axis"), col("mix.share"))
    )
    assignments = assign_clusters(
        vectors, "customer_id", num_segments, max_iterations
    ).withColumnRenamed("cluster", "segment")
    assignments = materialize(assignments)
    shares = assignments.select("customer_id", "event_count", "segment", inline("mix"))

    # Both broadcasts have one row per segment.
    segment_sizes = broadcast(
        assignments.groupBy("segment").agg(count("*").alias("size"))
    )
    mean = F.sum(col("share") / col("size")).alias("mean")
    centroids = materialize(
        shares.join(segment_sizes, "segment").groupBy("segment", "category").agg(mean)
    )
    centroid_stats = centroids.groupBy("segment").agg(
        F.sum(col("mean") ** 2).alias("squared_length"),
        argmax_label("category", "mean")["category"].alias("lead_category"),
    )
    # Squared distance is the centroid's squared norm plus a correction over the customer's non-zero categories.
    correction = F.sum(col("share") * (col("share") - 2 * col("mean"))).alias(
        "correction"
    )
    by_customer = lookup_join(shares, centroids, "segment", "category").groupBy(
        "customer_id", "event_count", "segment"
    )
    distance = sqrt(
        greatest(F.round(col("squared_length") + col("correction"), 14), lit(0.0))
    )
    enriched = by_customer.agg(correction).join(broadcast(centroid_stats), "segment")
    return enriched.select(
        "customer_id",
        "event_count",
        "segment",
        distance.alias("distance"),
        "lead_category",
    )
