"""Customer audiences for marketing campaigns."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    desc,
    struct,
    unix_date,
    when,
)

from shopsignal.browsing.activity import filter_recent
from shopsignal.customers.profiles import current_profiles
from shopsignal.functions.intent import points_to_score
from shopsignal.functions.times import timestamp_literal, utc_day
from shopsignal.interest.scores import INTEREST_KEY, interest_totals
from shopsignal.operators.joins import lookup_join, with_group_size
from shopsignal.operators.ordered import with_running_aggregate
from shopsignal.operators.topk import argmax_label
from shopsignal.session import materialize


def category_audiences(events: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Return the top ``1 / num_quantiles`` of each category's customers by interest, including ties at the cutoff.

    A single category can contain most customers, so ranking them directly would cause skew. Ranks come from a
    running sum over the category's score histogram, and are joined back only for scores within the cutoff.
    """
    scores = materialize(
        interest_totals(events).select(*INTEREST_KEY, "points").dropna()
    )
    histogram = scores.groupBy("category", "points").agg(
        count("*").alias("tied"), count("*").alias("reached")
    )
    cumulative_counts = with_running_aggregate(
        histogram, ["category"], [desc("points")], ["reached"]
    )
    category_sizes = scores.groupBy("category").agg(count("*").alias("category_size"))
    top_scores = (
        lookup_join(cumulative_counts, category_sizes, "category")
        .withColumn("audience_rank", col("reached") - col("tied") + 1)
        .filter((col("audience_rank") - 1) * num_quantiles < col("category_size"))
    )
    return lookup_join(scores, top_scores, "category", "points", how="inner").select(
        "category",
        "customer_id",
        points_to_score(col("points")).alias("interest_score"),
        "audience_rank",
        "category_size",
    )


def winback_audience(
    profiles: DataFrame, events: DataFrame, as_of: datetime, lapsed_days: int = 180
) -> DataFrame:
    """Return recently active members who last purchased at least ``lapsed_days`` ago, with their top category."""
    days_since_purchase = datediff(
        utc_day(timestamp_literal(as_of)), "last_purchase_date"
    ).alias("days_since_purchase")
    members = current_profiles(profiles).select(
        "customer_id", "loyalty_tier", "ltv", days_since_purchase
    )
    recent_activity = (
        filter_recent(events, as_of)
        .groupBy(*INTEREST_KEY)
        .count()
        .groupBy("customer_id")
        .agg(
            F.sum("count").alias("recent_events"),
            argmax_label("category", "count")["category"].alias("top_category"),
        )
    )
    return members.filter(col("days_since_purchase") >= lapsed_days).join(
        recent_activity, "customer_id"
    )


def compute_rfm_scores(profiles: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Compute each member's exact quantile, from 1 to ``num_quantiles``, for recency, frequency and monetary value.

    Ties share a score, and null or non-finite values get a null score. ``cell_size`` counts the members with the
    same three scores. To avoid sorting all members, scores come from a running sum over each metric's histogram.
    """
    metrics = {
        "recency_score": unix_date("last_purchase_date"),
        "frequency_score": col("total_purchases"),
        "value_score": when(F.abs("ltv") < math.inf, col("ltv")),
    }
    metric_columns = [
        value.cast("double").alias(name) for name, value in metrics.items()
    ]
    unpivoted = materialize(
        current_profiles(profiles).unpivot(
            ["customer_id", "loyalty_tier"], metric_columns, "name", "value"
        )
    )
    non_null = unpivoted.dropna(subset="value")
    histogram = non_null.groupBy("name", "value").agg(
        count("*").alias("tied"), count("*").alias("reached")
    )
    metric_counts = broadcast(non_null.groupBy("name").count())
    cumulative_counts = with_running_aggregate(
        histogram, ["name"], ["value"], ["reached"]
    ).join(metric_counts, "name")
    score_lookup = cumulative_counts.selectExpr(
        "name",
        "value",
        f"int(1 + {num_quantiles:d} * (reached - tied) DIV count) AS score",
    )

    scores = (
        F.max(when(col("name") == name, col("score"))).alias(name) for name in metrics
    )
    by_member = lookup_join(unpivoted, score_lookup, "name", "value").groupBy(
        "customer_id", "loyalty_tier"
    )
    rfm_cells = with_group_size(
        materialize(by_member.agg(struct(*scores).alias("cell"))), "cell", "cell_size"
    )
    return rfm_cells.select("customer_id", "loyalty_tier", "cell.*", "cell_size")
