"""Resource usage tests for tracking each customer's latest events."""

from __future__ import annotations

from shopsignal import session
from shopsignal.sources.replay import Replay, DeliverySchedule
from shopsignal.streaming import live
from tests.helpers import at, make_event, raw_events, settings
from tests.usage import collect_stage_metrics

SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
}


def test_sort_partition_count_scales_with_recent_event_count(
    spark, warehouse, monkeypatch
):
    recent_events = [make_event(i, customer_id=f"c_{i:05d}") for i in range(400)]
    old_events = [make_event(i, "20 12:00") for i in range(400, 800)]
    replay = Replay(
        raw_events(spark, recent_events + old_events),
        "landed_at",
        DeliverySchedule(0, 0, 1),
    )
    monkeypatch.setattr(session, "ROWS_PER_TASK", 20)
    with settings(spark, SMALL_PARTITIONS):
        stages = collect_stage_metrics(
            spark,
            lambda: live.track_activity(
                warehouse, replay.stream, at("31 00:00")
            ).follow(replay),
        )
    assert max(stage.tasks for stage in stages) == 20
    assert warehouse.read(live.LIVE_ACTIVITY).count() == 400
