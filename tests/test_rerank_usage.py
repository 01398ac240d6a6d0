"""Resource usage tests for computing offer reranking features."""

from __future__ import annotations

from pyspark.sql.functions import lit

from shopsignal.learning.reranking import _COUNT_FEATURE_KEYS, _with_features
from shopsignal.session import materialize
from tests.helpers import collect_sorted_rows, settings
from tests.usage import NO_BROADCASTS, collect_stage_metrics


def test_events_of_customers_without_offers_are_not_shuffled_for_every_feature(spark):
    columns = (
        "string(id DIV 10) AS customer_id",
        "string(id % 2) AS product_id",
        "string(NULL) AS category",
    )
    events = spark.range(5000).selectExpr(
        *columns, "timestamp_seconds(id) AS landed_at"
    )
    offer = events.filter("landed_at = timestamp_seconds(14)").withColumnRenamed(
        "landed_at", "served_at"
    )
    impressions = materialize(
        offer.withColumns({"reply_id": lit(1), "position": lit(1)})
    )
    actual = []
    with settings(spark, NO_BROADCASTS):
        stages = collect_stage_metrics(
            spark,
            lambda: actual.extend(
                collect_sorted_rows(
                    _with_features(impressions, events).select(*_COUNT_FEATURE_KEYS)
                )
            ),
        )
    assert actual == [(5, 8, 3, 5)]
    assert sum(stage.rows_shuffled for stage in stages) < 3 * 5000
