"""Session-level reports based on the tracker-assigned ``session_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide, when

from shopsignal.functions.intent import is_event_type, total_intent
from shopsignal.operators.joins import lookup_join


def distinct_session_products(events: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(session_id, product_id)`` pairs."""
    return events.select("session_id", "product_id").dropna().distinct()


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Aggregate each session's time range, counts and total intent. Shared sessions use the minimum ``customer_id``."""
    by_session = events.filter(col("session_id").isNotNull()).groupBy("session_id")
    return by_session.agg(
        F.min("customer_id").alias("customer_id"),
        F.min("event_timestamp").alias("started_at"),
        F.max("event_timestamp").alias("ended_at"),
        count("*").alias("event_count"),
        count_distinct("product_id").alias("products"),
        count_if(is_event_type("add_to_cart")).alias("cart_adds"),
        total_intent().alias("intent_score"),
    )


def category_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions per category that reach each funnel step: view, then click, then add to cart.

    Progress depends on three timestamps: the first view, the first click at or after it, and the last add-to-cart.
    All three are aggregates, which avoids sorting events within a session.
    """
    keys = ("session_id", "category")
    event_time = col("event_timestamp")
    keyed_events = events.dropna(subset=keys)
    viewed_sessions = (
        keyed_events.filter(is_event_type("view", "add_to_cart"))
        .groupBy(*keys)
        .agg(
            F.min(when(is_event_type("view"), event_time)).alias("first_view"),
            F.max(when(is_event_type("add_to_cart"), event_time)).alias("last_cart"),
        )
        .filter(col("first_view").isNotNull())
    )
    clicks = keyed_events.filter(is_event_type("click")).select(*keys, event_time)
    session_funnels = (
        lookup_join(clicks, viewed_sessions, *keys, how="inner")
        .filter(event_time >= col("first_view"))
        .unionByName(viewed_sessions, allowMissingColumns=True)
        .groupBy(*keys, "last_cart")
        .agg(F.min(event_time).alias("first_click"))
    )
    counts = session_funnels.groupBy("category").agg(
        count("*").alias("viewed"),
        count("first_click").alias("clicked"),
        count_if(col("last_cart") >= col("first_click")).alias("carted"),
    )
    return counts.withColumns(
        {
            "click_rate": try_divide("clicked", "viewed"),
            "cart_rate": try_divide("carted", "clicked"),
        }
    )
