"""Tests for shuffle volume and partition sizing in event validation."""

from __future__ import annotations

from pyspark.sql.functions import col

from shopsignal import session
from shopsignal.browsing.quality import find_invalid_events
from shopsignal.session import materialize
from tests.helpers import make_event, settings, timed_events
from tests.usage import SMALL_BROADCASTS, collect_stage_metrics


def test_profile_join_does_not_shuffle_events(spark):
    events = timed_events(spark, [make_event(0)]).crossJoin(spark.range(50_000))
    events = materialize(events.withColumn("event_id", col("id").cast("string")))
    products = materialize(
        spark.sql("SELECT 'p_00001' AS product_id, 'denim' AS category")
    )
    profiles = materialize(
        spark.range(5000).selectExpr("printf('c_%05d', id) AS customer_id")
    )
    with settings(spark, SMALL_BROADCASTS):
        stages = collect_stage_metrics(
            spark, lambda: find_invalid_events(events, products, profiles).collect()
        )
    assert sum(stage.rows_shuffled for stage in stages) < 2 * 50_000


def test_shuffle_partitions_scale_with_input_size_only_within_context(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    df = spark.range(1200)
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
    ):
        with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b"}):
            with session.scale_shuffle_partitions(df):
                assert df.repartition("id").rdd.getNumPartitions() == 12
            assert df.repartition("id").rdd.getNumPartitions() == 4
