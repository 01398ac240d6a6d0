"""Resource usage tests for building request context."""

from __future__ import annotations

from shopsignal.assistant.context import ShopperTables, get_context_for_requests
from shopsignal.interest.scores import category_interest
from shopsignal.session import materialize
from tests.helpers import make_event, collect_sorted_rows, timed_events


def test_high_volume_customer_is_aggregated_before_request_join(spark):
    events_df = materialize(timed_events(spark, [make_event(i) for i in range(2000)]))
    requests_df = materialize(
        spark.range(0, 3, 1, 1).selectExpr(
            "id AS request_id", "'c_00001' AS customer_id"
        )
    )
    context_df = get_context_for_requests(
        requests_df, ShopperTables(interest=category_interest(events_df))
    )
    plan = context_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Join") < plan.index("sum(")
    assert collect_sorted_rows(
        context_df.select("customer_id", "categories.event_count")
    ) == [("c_00001", (2000,))]
