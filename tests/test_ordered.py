"""Test that range-partitioned operators match window functions when a hot key spans many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lead, row_number

from shopsignal.operators import ordered
from tests.helpers import assert_same_rows, settings


@pytest.fixture(autouse=True)
def many_slices(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        },
    ):
        yield


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    values = [
        (rng.choice(keys), n, None if n < 120 else rng.choice([None, -4, 1, n]))
        for n in range(400)
    ]
    return spark.createDataFrame(
        [*values, ("single", 0, 5)], "key string, time int, value long"
    )


def test_hot_key_is_split_across_partitions(rows):
    partition_sizes = (
        ordered._range_partition(rows, ["key"], ["time"])
        .filter("key = 'hot'")
        .groupBy("_slice")
        .count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 50


@pytest.mark.parametrize("how", [ordered.SUM, ordered.MAX], ids=["sum", "max"])
@pytest.mark.parametrize("direction", [asc, desc])
def test_with_running_aggregate_matches_window(rows, how, direction):
    window = Window.partitionBy("key").orderBy(direction("time"))
    expected = rows.withColumn("value", how.aggregate("value").over(window))
    assert_same_rows(
        ordered.with_running_aggregate(
            rows, ["key"], [direction("time")], ["value"], how
        ),
        expected,
    )


def test_with_row_number_matches_window(rows):
    expected = rows.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(ordered.with_row_number(rows, ["key"], ["time"], "n"), expected)


def test_with_lead_matches_window(rows):
    expected = rows.withColumn(
        "next", lead("value").over(Window.partitionBy("key").orderBy("time"))
    )
    assert_same_rows(
        ordered.with_lead(rows, ["key"], ["time"], "value", "next"), expected
    )


@pytest.mark.parametrize(
    ("how", "fold"), [(ordered.SUM, sum), (ordered.MAX, max)], ids=["sum", "max"]
)
def test_as_of_join_includes_facts_with_equal_timestamps(spark, rows, how, fold):
    facts = rows.withColumn("time", (col("time") / 10).cast("int"))
    probes = [
        (n, key, n % 45 - 2) for n in range(90) for key in ("hot", "a", None, "absent")
    ]
    non_null_facts = facts.filter("value IS NOT NULL").collect()

    def compute_expected(key, time):
        values = [
            fact.value
            for fact in non_null_facts
            if fact.key == key and fact.time <= time
        ]
        return fold(values) if values else None

    probes_df = spark.createDataFrame(probes, "n int, key string, time int")
    joined = ordered.as_of_join(probes_df, facts, ["key"], "time", how)
    assert_same_rows(
        joined, [(n, key, time, compute_expected(key, time)) for n, key, time in probes]
    )
