"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds

from shopsignal import schemas
from shopsignal.search.index import ProductIndex
from shopsignal.sources.archive import Archive
from shopsignal.sources.replay import Replay, DeliverySchedule
from shopsignal.streaming import live, queries, serving, sql
from shopsignal.streaming.jobs import union_matching_stored_rows
from tests.helpers import (
    assert_same_rows,
    at,
    make_event,
    get_final_plan,
    raw_events,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.mark.parametrize(
    ("track", "expected"),
    [
        (live.track_interest, sql.SIGNED_IN_INTEREST),
        (live.track_visits, sql.VISITS),
        (
            lambda warehouse, events: live.track_activity(
                warehouse, events, at("31 00:00")
            ),
            sql.LATEST_RAW_EVENTS,
        ),
    ],
    ids=["interest", "visits", "activity"],
)
def test_results_are_independent_of_arrival_order(
    spark, odd_dir, warehouse, track, expected
):
    reordered_events = (
        Archive(spark, odd_dir)
        .raw_events()
        .withColumn("landed_at", timestamp_seconds(F.hash("event_id")))
    )
    replay = Replay(
        reordered_events,
        "landed_at",
        DeliverySchedule.spanning(reordered_events, "landed_at", deliveries=5),
    )
    assert_same_rows(
        track(warehouse, replay.stream).follow(replay), run_sql(odd_dir, expected)
    )


def test_running_query_merges_visits_bridged_by_late_event(spark, warehouse, tmp_path):
    source_dir = str(tmp_path / "inbox")
    raw_events(
        spark, [make_event(1, "20 10:00"), make_event(2, "20 11:00")]
    ).write.parquet(source_dir)
    query = live.track_visits(
        warehouse, spark.readStream.schema(schemas.LANDED_EVENT).parquet(source_dir)
    ).start()
    try:
        query.processAllAvailable()
        assert warehouse.read(live.LIVE_VISITS).count() == 2
        late_event = make_event(
            3, "20 10:30", event_type="add_to_cart", landed_at=at("30 00:00")
        )
        raw_events(spark, [late_event]).write.mode("append").parquet(source_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(warehouse.read(live.LIVE_VISITS)) == [
        ("c_00001", at("20 10:00"), at("20 11:00"), 3, 1)
    ]


def test_micro_batch_writes_only_affected_visits(spark, warehouse):
    events = [
        make_event(day, f"{day} 10:00", landed_at=at("25 00:00"))
        for day in range(20, 25)
    ]
    replay = Replay(
        raw_events(
            spark, [*events, make_event(9, "22 09:45", landed_at=at("30 00:00"))]
        ),
        "landed_at",
    )
    assert live.track_visits(warehouse, replay.stream).follow(replay).count() == 5
    changes_df = spark.read.parquet(
        f"{warehouse.root}/{warehouse.version(live.LIVE_VISITS)}"
    ).drop("customer_id")
    assert collect_sorted_rows(changes_df) == [
        (at("22 09:45"), at("22 10:00"), 2, 0, False),
        (*[at("22 10:00")] * 2, 1, 0, True),
    ]
    assert spark.table(f"{warehouse.namespace}.{live.LIVE_VISITS}").count() == 5


def test_merge_with_keyed_table_shuffles_only_incoming_batch(spark, warehouse):
    for start in (0, 500):
        warehouse.upsert("numbers", spark.range(start, start + 1000), ["id"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merged_df = union_matching_stored_rows(
            spark.range(498, 502), warehouse.read("numbers"), "id"
        )
        assert get_final_plan(merged_df).count("Exchange hashpartitioning") == 1
    assert merged_df.count() == 8


def test_offer_matches_cart_event_once_despite_late_or_duplicate_records(
    spark, warehouse
):
    def make_cart_event(event_number, event_time, landed_at):
        return make_event(
            event_number, event_time, event_type="add_to_cart", landed_at=at(landed_at)
        )

    cart_events = [
        make_cart_event(1, "21 00:30", "17 00:00"),
        make_cart_event(2, "19 00:30", "24 00:00"),
        make_cart_event(2, "19 00:30", "31 00:00"),
    ]
    served_replies = [
        (1, "20 23:45", "24 00:00"),
        (1, "20 23:45", "31 00:00"),
        (2, "18 23:30", "17 00:00"),
    ]
    reply_rows = [
        (reply_id, at(served_at), "c_00001", [None, "p_00001"], None, at(logged_at))
        for reply_id, served_at, logged_at in served_replies
    ]
    events = Replay(raw_events(spark, cart_events), "landed_at")
    reply_log = spark.createDataFrame(
        reply_rows, f"{schemas.SERVED_REPLY.toDDL()}, logged_at timestamp"
    )
    replies = Replay(reply_log, "logged_at", events.timetable)
    matches = serving.match_offers_to_carts(
        warehouse, replies.stream, events.stream
    ).follow(zip(replies, events))
    assert collect_sorted_rows(matches.select("reply_id", "event_id", "position")) == [
        (1, "e_000001", 2),
        (2, "e_000002", 2),
    ]


def test_recommend_stream_prepares_index_once(spark, odd_dir, monkeypatch):
    original_prepare = ProductIndex._prepare
    recorded_depths = []
    monkeypatch.setattr(
        ProductIndex,
        "_prepare",
        lambda *args: recorded_depths.append(args[1]) or original_prepare(*args),
    )
    assert (
        len(
            {
                file.split("/")[-2]
                for file in queries.recommend_stream(spark, odd_dir).inputFiles()
            }
        )
        == 3
    )
    assert recorded_depths == [10]
