"""Resource usage tests for the assistant's retrieval backtest."""

from __future__ import annotations

from shopsignal import schemas
from shopsignal.assistant.backtest import retrieval_backtest
from shopsignal.assistant.context import Depths
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.search.index import build_transient_index
from tests.helpers import at, make_event, collect_sorted_rows, settings, timed_events
from tests.usage import NO_BROADCASTS, collect_stage_metrics


def test_hits_are_shuffled_once_for_ranking_and_once_for_cart_join(spark):
    products_df = spark.createDataFrame(
        [{"product_id": f"p_{i:05d}"} for i in range(30)], schemas.PRODUCT
    )
    cart_events = [
        make_event(i, event_type="add_to_cart", customer_id=f"c_{i:05d}")
        for i in range(50)
    ]
    events_df = timed_events(spark, cart_events)
    index = build_transient_index(with_descriptions(products_df))
    report_rows = []

    def run_backtest():
        report_rows.extend(
            collect_sorted_rows(
                retrieval_backtest(
                    events_df,
                    index,
                    at("29 00:00"),
                    at("31 00:00"),
                    [Depths(5, 48, 20)],
                )
            )
        )

    with settings(spark, NO_BROADCASTS):
        stages = collect_stage_metrics(spark, run_backtest)
    assert report_rows == [(5, 48, 20, 50, 50, 50, 20, 1.0)]
    assert sum(stage.rows_shuffled >= 50 * 20 for stage in stages) == 2
