"""Tests for streaming task parallelism on large micro-batches."""

from __future__ import annotations

from pyspark.sql.functions import broadcast

from shopsignal.sources.replay import Replay, DeliverySchedule
from shopsignal.streaming import live
from tests.helpers import make_event, raw_events, collect_sorted_rows
from tests.usage import collect_stage_metrics


def test_large_micro_batch_is_read_by_more_tasks_than_cores(spark, warehouse):
    event_ids = spark.range(1_000_000).selectExpr("sha2(string(id), 256) AS event_id")
    events = event_ids.crossJoin(
        broadcast(raw_events(spark, [make_event(1)]).drop("event_id"))
    )
    replay = Replay(events, "landed_at", DeliverySchedule(0, 0, 1))
    stages = collect_stage_metrics(
        spark, lambda: live.track_interest(warehouse, replay.stream).follow(replay)
    )
    assert max(stage.tasks for stage in stages) >= 8
    assert collect_sorted_rows(
        warehouse.read(live.LIVE_INTEREST).select("event_count")
    ) == [(1_000_000,)]
