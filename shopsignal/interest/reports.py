"""Interest score reports: loyalty tier breakdowns, weekly transitions, point-in-time scores and backtests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    grouping_id,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from shopsignal.customers.profiles import current_profiles
from shopsignal.functions.intent import points_to_score, intent_points, is_event_type
from shopsignal.functions.times import in_time_range, timestamp_literal
from shopsignal.interest.scores import INTEREST_KEY, interest_totals
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import as_of_join
from shopsignal.operators.topk import argmax_label, collect_by_position, top_per_key
from shopsignal.session import materialize

_WEEK = timedelta(days=7)

# Aggregation levels of the tier and category cube, indexed by grouping ID.
_GROUPING_LEVELS = ["tier_category", "tier", "category", "all"]


def tier_category_report(events: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate events, customers and interest by loyalty tier and category, with subtotals and a grand total."""
    tiers = current_profiles(profiles).select("customer_id", "loyalty_tier")
    cube = lookup_join(interest_totals(events), tiers, "customer_id").cube(
        "loyalty_tier", "category"
    )
    return cube.agg(
        lit(_GROUPING_LEVELS)[grouping_id().cast("int")].alias("level"),
        F.sum("event_count").alias("event_count"),
        count_distinct("customer_id").alias("customers"),
        points_to_score(F.sum("points")).alias("interest_score"),
    ).select(
        "level",
        "loyalty_tier",
        "category",
        "event_count",
        "customers",
        "interest_score",
    )


def interest_shift(events: DataFrame, as_of: datetime) -> DataFrame:
    """Count customers by week-over-week top category transition for the two weeks before ``as_of``.

    A null category indicates a week with no browsing activity.
    """
    event_time = col("event_timestamp")
    in_first_week = event_time < timestamp_literal(as_of - _WEEK)
    weekly_points = (
        events.dropna(subset=INTEREST_KEY)
        .filter(
            in_time_range(event_time, as_of - 2 * _WEEK, as_of)
            & intent_points().isNotNull()
        )
        .groupBy(*INTEREST_KEY)
        .agg(
            F.sum(when(in_first_week, intent_points())).alias("first_week"),
            F.sum(when(~in_first_week, intent_points())).alias("second_week"),
        )
    )
    top_categories = weekly_points.groupBy("customer_id").agg(
        argmax_label("category", "first_week")["category"].alias("from_category"),
        argmax_label("category", "second_week")["category"].alias("to_category"),
    )
    transitions = top_categories.groupBy("from_category", "to_category").agg(
        count("*").alias("customers")
    )
    from_category_total = F.sum("customers").over(Window.partitionBy("from_category"))
    return transitions.withColumn("share", col("customers") / from_category_total)


def interest_at_serving(replies: DataFrame, events: DataFrame) -> DataFrame:
    """Return the customer's top category for each logged reply, using only events ingested by serving time."""
    served = replies.select(
        "reply_id", "customer_id", col("served_at").alias("time")
    ).distinct()
    ingested_totals = events.groupBy(*INTEREST_KEY, col("landed_at").alias("time")).agg(
        F.sum(intent_points()).alias("points"), count("*").alias("events")
    )
    served_customer_totals = materialize(
        lookup_join(
            ingested_totals,
            served.select("customer_id").distinct(),
            "customer_id",
            how="left_semi",
        )
    )
    reply_categories = lookup_join(
        served, served_customer_totals.select(*INTEREST_KEY).distinct(), "customer_id"
    )
    top_category = argmax_label("category", "points")
    return (
        as_of_join(reply_categories, served_customer_totals, INTEREST_KEY, "time")
        .groupBy("reply_id", "customer_id")
        .agg(
            coalesce(F.sum("events"), lit(0)).alias("known_events"),
            top_category["category"].alias("top_category"),
            points_to_score(top_category["points"]).alias("interest_score"),
        )
    )


def interest_backtest(
    events: DataFrame,
    cutoff: datetime,
    end: datetime,
    k_values: Sequence[int] = (1, 3, 5),
) -> DataFrame:
    """Compute the hit rate of each customer's prior top ``k`` categories on cart additions in ``[cutoff, end)``.

    A global popularity ranking is evaluated the same way, as a baseline for the personalised scores.
    """
    event_time = col("event_timestamp")
    max_k = max(k_values)
    is_history = event_time < timestamp_literal(cutoff)
    customer_categories = materialize(
        events.dropna(subset=INTEREST_KEY)
        .groupBy(*INTEREST_KEY)
        .agg(
            bool_or(is_history).alias("has_history"),
            F.sum(when(is_history, intent_points())).alias("points"),
            bool_or(
                is_event_type("add_to_cart") & in_time_range(event_time, cutoff, end)
            ).alias("carted"),
        )
    )
    history = customer_categories.filter("has_history")
    top_categories = top_per_key(
        history, ["customer_id"], [desc_nulls_last("points"), "category"], max_k
    )
    customer_rankings = top_categories.groupBy("customer_id").agg(
        collect_by_position(col("category")).alias("own")
    )
    most_popular = (
        history.groupBy("category")
        .count()
        .orderBy(desc("count"), "category")
        .take(max_k)
    )
    baseline = lit([row.category for row in most_popular]).cast("array<string>")

    category = col("category")
    rank_cols = {
        "personal": array_position("own", category),
        "common": array_position(baseline, category),
    }
    targets = (
        customer_categories.filter("carted")
        .join(customer_rankings, "customer_id")
        .withColumns(rank_cols)
    )
    metrics_at_k = (
        struct(
            lit(k).alias("k"),
            count("*").alias("targets"),
            count_if(col("personal").between(1, k)).alias("personal_hits"),
            count_if(col("common").between(1, k)).alias("common_hits"),
        )
        for k in k_values
    )
    return (
        targets.agg(array(*metrics_at_k).alias("rows"))
        .select(inline("rows"))
        .withColumn("personal_rate", try_divide("personal_hits", "targets"))
        .withColumn("common_rate", try_divide("common_hits", "targets"))
    )
