"""Resource usage tests for staging replay data."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.parquet as pq

from shopsignal.sources.replay import LandingFolder, DeliverySchedule
from tests.usage import collect_stage_metrics


def test_rows_are_partitioned_into_deliveries_without_buffering(spark):
    landing = LandingFolder(spark)
    df = spark.range(900).selectExpr("timestamp_seconds(id % 9) AS landed_at")
    stages = collect_stage_metrics(
        spark,
        lambda: list(landing.deliver_rows(df, "landed_at", DeliverySchedule(0, 8, 3))),
    )
    assert max(stage.memory for stage in stages) == 0
    assert [
        spark.read.parquet(f"{landing.path}/rows_{i:04d}").count() for i in range(3)
    ] == [300] * 3


def test_large_delivery_is_written_in_small_row_groups(spark):
    landing = LandingFolder(spark)
    df = spark.range(800_000).selectExpr(
        "timestamp_seconds(0) AS landed_at", "sha2(string(id), 256) AS event_id"
    )
    list(landing.deliver_rows(df, "landed_at", DeliverySchedule(0, 0, 1)))
    footers = [
        pq.read_metadata(urlparse(uri).path)
        for uri in spark.read.parquet(f"{landing.path}/*").inputFiles()
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert sum(group.num_rows for group in row_groups) == 800_000
    assert max(group.total_byte_size for group in row_groups) < 6 << 20
