"""Merchandising signals: trending products and price drops on saved products."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, when

from shopsignal.browsing.activity import RECENT_WINDOW
from shopsignal.catalog.history import is_valid_at
from shopsignal.functions.intent import is_event_type
from shopsignal.functions.times import in_time_range, timestamp_literal
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import top_per_key


def trending_products(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime,
    period: timedelta = RECENT_WINDOW,
    n: int = 10,
) -> DataFrame:
    """Return the top ``n`` products per category by increase in distinct shoppers versus the previous ``period``."""
    event_time = col("event_timestamp")
    interactions = events.filter(
        in_time_range(event_time, as_of - 2 * period, as_of)
    ).select(
        "product_id",
        "customer_id",
        (event_time >= timestamp_literal(as_of - period)).alias("is_recent"),
    )
    gains = (
        interactions.dropna(subset=["product_id", "customer_id"])
        .distinct()
        .groupBy("product_id")
        .agg(
            count_if("is_recent").alias("recent_shoppers"),
            count_if(~col("is_recent")).alias("earlier_shoppers"),
        )
        .withColumn("gain", col("recent_shoppers") - col("earlier_shoppers"))
    )
    trending = gains.filter("gain > 0").join(
        products.select("product_id", "category"), "product_id"
    )
    top_products = top_per_key(trending, ["category"], [desc("gain"), "product_id"], n)
    return top_products.select("category", "position", *gains.columns)


def price_drop_alerts(events: DataFrame, history: DataFrame) -> DataFrame:
    """Return alerts for wishlisted or carted products that are cheaper now than when the customer last saved them.

    ``history`` is the output of ``build_catalog_history``. Only validity periods with a price above the current
    price are joined, so each saved product matches at most one row per upload.
    """
    current_price = F.max(when(col("valid_to").isNull(), col("price"))).over(
        Window.partitionBy("product_id")
    )
    higher_price_periods = history.select(
        "product_id",
        "valid_from",
        "valid_to",
        col("price").alias("price_then"),
        current_price.alias("price_now"),
    ).filter("price_now < price_then")
    saved_products = (
        events.filter(
            is_event_type("wishlist", "add_to_cart") & col("customer_id").isNotNull()
        )
        .groupBy("customer_id", "product_id")
        .agg(F.max("event_timestamp").alias("saved_at"))
        .dropna(subset="saved_at")
    )
    alerts = lookup_join(
        saved_products, higher_price_periods, "product_id", how="inner"
    ).filter(is_valid_at(col("saved_at")))
    saving = (col("price_then") - col("price_now")).alias("saving")
    return alerts.select(
        "customer_id", "product_id", "saved_at", "price_then", "price_now", saving
    )
