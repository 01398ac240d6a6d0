"""Test the physical plan properties that keep jobs fast on large, skewed data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shopsignal import cli
from shopsignal.operators.joins import lookup_join
from tests.helpers import get_final_plan, settings

QUERIES = cli.discover_queries()

# Disable automatic broadcasts and lower the AQE thresholds so a few thousand rows trigger skew handling.
TINY_CLUSTER = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    df = spark.range(0, 60_000, numPartitions=8).withColumn(
        "key", expr("IF(id % 3 = 0, 0, id % 5000)")
    )
    key_counts = df.groupBy("key").count()
    with settings(spark, TINY_CLUSTER):
        baseline_plan, lookup_plan = (
            get_final_plan(joined.groupBy("key").agg(F.sum(col("id") * col("count"))))
            for joined in (
                df.join(key_counts, "key", "left"),
                lookup_join(df, key_counts, "key"),
            )
        )
    assert "skew=true" in lookup_plan and "skew=true" not in baseline_plan


@pytest.mark.parametrize(
    "name", ["recent_activity", "top_categories", "profile_lookup", "trending_products"]
)
def test_window_group_limit_applies_before_shuffle(spark, odd_dir, name):
    plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


@pytest.mark.parametrize(
    "name", ["recent_activity", "winback_audience", "trending_products"]
)
def test_scan_uses_time_predicate_pushdown_and_column_pruning(spark, odd_dir, name):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 5000}):
        plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert "GreaterThanOrEqual(event_time,2024-01-2" in plan
    assert "session_id:string" not in plan


@pytest.mark.parametrize(
    "name",
    ["expanded_queries", "category_texts", "reply_rule_audit", "session_numbering"],
)
def test_text_and_time_queries_avoid_python_udfs_and_cross_joins(spark, odd_dir, name):
    plan = get_final_plan(QUERIES[name](spark, odd_dir))
    assert not any(
        node in plan
        for node in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )
