"""Joins that handle key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when, xxhash64

_ROUTE = "_route"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    Spark broadcasts ``lookup_df`` if it is under the broadcast threshold. Otherwise, adaptive query execution
    splits skewed partitions across tasks, but only if neither of the join's shuffles is shared with an
    aggregation on the same keys directly before or after it. Adding a hash of the keys as an extra join key
    prevents that sharing, so skew join optimization is always available. Key types must match on both sides.
    """
    key_hash = xxhash64(*keys)
    joined = df.withColumn(_ROUTE, key_hash).join(
        lookup_df.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how
    )
    return joined.select(*(name for name in joined.columns if name != _ROUTE))


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the row count per ``key`` without shuffling each group into one partition, as a window would."""
    return lookup_join(df, df.groupBy(key).agg(count("*").alias(output_col)), key)


def count_shared_elements(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return exact set intersection sizes as ``(left, right, shared)``, omitting disjoint pairs.

    ``memberships`` holds distinct ``(owner, element)`` rows and ``pairs`` holds distinct ``(left, right)`` owners.
    Each pair scans its smaller set and probes the larger, which avoids collecting or scanning the larger set.
    """
    sizes = memberships.groupBy("owner").count()
    pair_sizes = lookup_join(
        pairs.select("left", "right"),
        sizes.toDF("left", "left_size"),
        "left",
        how="inner",
    )
    pair_sizes = lookup_join(
        pair_sizes, sizes.toDF("right", "right_size"), "right", how="inner"
    )
    left_is_smaller = col("left_size") <= col("right_size")
    oriented_pairs = pair_sizes.select(
        "left",
        "right",
        when(left_is_smaller, col("left")).otherwise(col("right")).alias("owner"),
        when(left_is_smaller, col("right")).otherwise(col("left")).alias("larger"),
    )
    probes = lookup_join(oriented_pairs, memberships, "owner", how="inner").select(
        "left", "right", col("larger").alias("owner"), "element"
    )
    matches = lookup_join(probes, memberships, "owner", "element", how="left_semi")
    return matches.groupBy("left", "right").agg(count("*").alias("shared"))
