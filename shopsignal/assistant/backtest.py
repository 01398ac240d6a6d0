"""Backtest the assistant's retrieval on historical browsing events to tune its context and search limits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    try_divide,
)

from shopsignal.assistant.context import (
    Depths,
    ShopperTables,
    build_customer_context,
    with_search_text,
)
from shopsignal.browsing.activity import enrich_recent
from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import in_time_range, timestamp_literal
from shopsignal.interest.scores import category_interest
from shopsignal.operators.joins import lookup_join
from shopsignal.search.index import ProductIndex
from shopsignal.search.text_search import attach_hits
from shopsignal.session import materialize


def _build_search_texts(
    max_context: DataFrame, cutoff: datetime, limits: Depths
) -> DataFrame:
    """Build search texts by truncating ``max_context``, since smaller limits yield prefixes of both its arrays."""
    start = timestamp_literal(cutoff - limits.period)
    requests = max_context.select(
        "customer_id",
        lit(limits.top_n).alias("top_n"),
        lit(limits.hours).alias("hours"),
        col("customer_id").alias("message"),
        F.slice("categories", 1, limits.top_n).alias("categories"),
        F.filter("activity", lambda event: event["event_timestamp"] >= start).alias(
            "activity"
        ),
    )
    return with_search_text(requests).drop("message", "categories", "activity")


def retrieval_backtest(
    events: DataFrame,
    index: ProductIndex,
    cutoff: datetime,
    end: datetime,
    settings: Sequence[Depths],
) -> DataFrame:
    """Compute retrieval recall for each of ``settings`` on products added to cart from ``cutoff`` to ``end``.

    Each customer who added an indexed product gets one simulated request at ``cutoff``, containing only their id.
    Context is built once and each distinct text is searched once, both using the maximum limits.
    """
    event_time = col("event_timestamp")
    keys = ["customer_id", "product_id"]
    cart_adds = (
        events.filter(
            is_event_type("add_to_cart") & in_time_range(event_time, cutoff, end)
        )
        .select(*keys)
        .dropna()
        .distinct()
    )
    targets = materialize(
        lookup_join(cart_adds, index.rows, "product_id", how="left_semi")
    )
    request_count, target_count = targets.agg(
        count_distinct("customer_id"), count("*")
    ).first()

    max_limits = Depths(*map(max, zip(*map(astuple, settings))))
    history = events.filter(event_time < timestamp_literal(cutoff))
    recent = enrich_recent(history, index.rows, cutoff, max_limits.period)
    sources = ShopperTables(
        interest=category_interest(history), enriched=recent, as_of=cutoff
    )
    max_context = materialize(
        build_customer_context(
            targets.select("customer_id").distinct(), sources, max_limits
        )
    )
    distinct_limits = {
        replace(limits, num_results=max_limits.num_results) for limits in settings
    }
    texts = materialize(
        reduce(
            DataFrame.union,
            (
                _build_search_texts(max_context, cutoff, limits)
                for limits in distinct_limits
            ),
        )
    )
    results = attach_hits(
        texts, "search_text", index, max_limits.num_results, ["product_id"]
    )
    results = materialize(
        results.select(
            "customer_id", "top_n", "hours", col("hits.product_id").alias("ids")
        )
    )

    grid = events.sparkSession.createDataFrame(
        map(astuple, set(settings)), "top_n int, hours int, num_results int"
    )

    def count_in_top_k(ranked: DataFrame, output_col: str) -> DataFrame:
        retrieved = ranked.join(broadcast(grid), ["top_n", "hours"]).filter(
            "place < num_results"
        )
        return retrieved.groupBy(*grid.columns).agg(count("*").alias(output_col))

    ranked = results.select(
        "customer_id", "top_n", "hours", posexplode("ids").alias("place", "product_id")
    )
    best_ranks = ranked.groupBy("top_n", "hours", "product_id").agg(
        F.min("place").alias("place")
    )
    hits = count_in_top_k(ranked.join(targets, keys), "hits")
    products = count_in_top_k(best_ranks, "products")
    totals = {
        "requests": lit(request_count).cast("long"),
        "targets": lit(target_count).cast("long"),
    }
    report = (
        grid.withColumns(totals)
        .join(hits, grid.columns, "left")
        .join(products, grid.columns, "left")
        .fillna(0)
    )
    return report.withColumn("recall", try_divide("hits", "targets"))
