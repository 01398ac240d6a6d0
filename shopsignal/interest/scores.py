"""Score and rank the categories and brands each customer browses.

Each calculation starts with a partial aggregation before the shuffle. Once aggregated, even the most active
customer has one row per category or brand, so the per-customer window partitions are small.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    rank,
    try_divide,
    when,
)

from shopsignal.functions.intent import points_to_score, intent_points, intent_score
from shopsignal.functions.text import has_text
from shopsignal.functions.times import decay_weight
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import top_per_key

INTEREST_KEY = ("customer_id", "category")
INTEREST_FIELDS = ("category", "interest_score", "event_count", "last_interaction")


def interest_totals(events: DataFrame) -> DataFrame:
    """Aggregate exact ``points``, ``event_count`` and ``last_interaction`` per customer and category.

    Null keys form their own groups, and totals from separate batches can be merged losslessly.
    """
    return events.groupBy(*INTEREST_KEY).agg(
        F.sum(intent_points()).alias("points"),
        count("*").alias("event_count"),
        F.max("event_timestamp").alias("last_interaction"),
    )


def merge_totals(partial_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Re-aggregate a union of ``interest_totals`` results. Unlike a join, this treats null keys as equal."""
    return partial_totals.groupBy(*INTEREST_KEY).agg(
        F.sum("points").alias("points"),
        F.sum("event_count").alias("event_count"),
        F.max("last_interaction").alias("last_interaction"),
        *extra_aggs,
    )


def totals_to_scores(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert the ``points`` in an ``interest_totals`` result to ``interest_score``."""
    scored = totals.withColumn("interest_score", points_to_score(col("points")))
    return scored.select("customer_id", *INTEREST_FIELDS, *extra_cols)


def category_interest(events: DataFrame) -> DataFrame:
    """Compute the total intent score per customer and category, without time decay."""
    return totals_to_scores(interest_totals(events))


def _rank_by(score: Column) -> Column:
    return rank().over(
        Window.partitionBy("customer_id").orderBy(score.desc_nulls_last())
    )


def rank_interest(interest: DataFrame) -> DataFrame:
    """Add each category's ``rank`` per customer. Ties share a rank and leave a gap in the sequence."""
    return interest.withColumn("rank", _rank_by(col("interest_score")))


def top_categories(interest: DataFrame, n: int = 5) -> DataFrame:
    """Return at most ``n`` top categories per signed-in customer, breaking ties by category name."""
    order_by = [desc_nulls_last("interest_score"), asc_nulls_last("category")]
    top_n = top_per_key(
        interest.filter(col("customer_id").isNotNull()), ["customer_id"], order_by, n
    )
    return top_n.select("customer_id", "position", *INTEREST_FIELDS)


def decayed_interest(
    events: DataFrame, as_of: datetime, half_life_hours: float = 48
) -> DataFrame:
    """Rank categories by time-decayed score. Weights halve every ``half_life_hours`` to favour recent intent."""
    seconds = col("duration_seconds")
    weight = intent_score(duration_seconds=when(seconds < 0, 0).otherwise(seconds))
    valid_events = events.withColumn("weight", weight).dropna(
        subset=[*INTEREST_KEY, "weight", "event_timestamp"]
    )
    decayed_score = col("weight") * decay_weight(
        col("event_timestamp"), as_of, half_life_hours
    )
    totals = valid_events.groupBy(*INTEREST_KEY).agg(
        F.sum(decayed_score).alias("decayed_score"), count("*").alias("event_count")
    )
    # Round so that floating-point summation order does not break ties.
    return totals.withColumn("rank", _rank_by(F.round("decayed_score", 6)))


def brand_affinity(events: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Return each customer's top ``n`` brands by total intent, with the event-weighted mean product price."""
    branded_products = products.select("product_id", "brand", "price").filter(
        has_text(col("brand"))
    )
    product_totals = (
        events.filter(col("customer_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.sum(intent_points()).alias("points"), count("*").alias("events"))
    )
    price = col("price")
    event_count = col("events")
    affinities = (
        lookup_join(product_totals, branded_products, "product_id", how="inner")
        .groupBy("customer_id", "brand")
        .agg(
            points_to_score(F.sum("points")).alias("affinity"),
            F.sum(event_count).alias("event_count"),
            count("*").alias("products"),
            try_divide(
                F.sum(price * event_count), F.sum(when(price.isNotNull(), event_count))
            ).alias("mean_price"),
        )
    )
    top_n = top_per_key(
        affinities, ["customer_id"], [desc_nulls_last("affinity"), "brand"], n
    )
    return top_n.select("customer_id", "position", *affinities.columns[1:])
