"""Approximate traffic statistics from fixed-size sketches, computed in a single pass with bounded memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import utc_day
from shopsignal.operators.joins import lookup_join

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error of 0.8%.
_REACH_PRECISION = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Counters per field in the frequent-items sketch. This keeps the count error below 0.03% of the rows.
_MAX_TRACKED_VALUES = 10_000
_MERGE_GROUPS = 512


def build_daily_reach_sketches(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count signed-in events and build a mergeable HyperLogLog ``sketch`` of customer ids per brand and day."""
    brands = products.select("product_id", "brand").dropna()
    day = utc_day(col("event_timestamp")).alias("event_day")
    event_counts = events.groupBy("product_id", "customer_id", day).count().dropna()
    # Ids are hashed first because the sketch would skip an empty string.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _REACH_PRECISION)
    by_brand_day = lookup_join(event_counts, brands, "product_id", how="inner").groupBy(
        "brand", "event_day"
    )
    return by_brand_day.agg(F.sum("count").alias("event_count"), sketch.alias("sketch"))


def estimate_shopper_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct shoppers per brand and day, and per brand overall (with a null ``event_day``)."""
    brand_totals = daily_sketches.groupBy("brand").agg(
        F.sum("event_count").alias("event_count"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return daily_sketches.unionByName(brand_totals, allowMissingColumns=True).select(
        "brand",
        "event_day",
        "event_count",
        hll_sketch_estimate("sketch").alias("shoppers"),
    )


def dwell_quantiles(events: DataFrame) -> DataFrame:
    """Compute view duration statistics per category: exact count, min and max, and approximate p50, p90 and p99."""
    duration = col("duration_seconds")
    quantiles = percentile_approx(
        duration, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    views = events.filter(is_event_type("view") & duration.isNotNull())
    return views.groupBy("category").agg(
        count("*").alias("views"),
        F.min(duration).alias("min_seconds"),
        F.max(duration).alias("max_seconds"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(
    df: DataFrame, fields: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Find the values of each string column in ``fields`` that make up at least ``min_share`` of its non-null rows.

    The threshold is lowered by the sketch's error bound, which prevents false negatives but allows false positives
    just below ``min_share``.
    """
    threshold = min_share - 3 / _MAX_TRACKED_VALUES
    if threshold < min_share / 2:
        raise ValueError(
            f"A share of {min_share} is too small to tell from the sketch's error."
        )
    values = df.unpivot([], list(fields), "field", "value").filter(
        col("value").isNotNull()
    )
    # Merge in two stages so that no single task receives a sketch from every input partition.
    partial_sketches = values.groupBy(
        "field", pmod(spark_partition_id(), lit(_MERGE_GROUPS))
    ).agg(
        expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_VALUES})").alias("sketch"),
        count("*").alias("rows"),
    )
    top_k = partial_sketches.groupBy("field").agg(
        expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_VALUES}), {int(2 / threshold)})"
        ).alias("top"),
        F.sum("rows").alias("total_rows"),
    )
    candidates = top_k.select(
        "field", inline("top").alias("value", "estimated_rows"), "total_rows"
    )
    return candidates.filter(col("estimated_rows") >= threshold * col("total_rows"))
