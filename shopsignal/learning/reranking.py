"""Rerank the products in a reply by the predicted probability that the shopper opens them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lit, row_number, struct

from shopsignal.assistant.reply_log import OFFER_KEY, signed_in_offers
from shopsignal.functions.times import timestamp_literal, shift_timestamp
from shopsignal.learning.logistic import fit_logistic, log1p_features
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import MAX, as_of_join
from shopsignal.session import materialize, scale_shuffle_partitions

OPEN_ATTRIBUTION_WINDOW = timedelta(hours=24)

# Join keys per feature. Each feature counts the matching events that had landed when the offer was served.
_COUNT_FEATURE_KEYS = {
    "customer_events": ("customer_id",),
    "product_events": ("product_id",),
    "own_product_events": ("customer_id", "product_id"),
    "own_category_events": ("customer_id", "category"),
}


def _clip_to_offer_period(
    events: DataFrame, offers: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep events up to each key's last offer, clamping times before its first offer to that offer's time."""
    periods = materialize(
        offers.groupBy(*keys).agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
    )
    clamped = lookup_join(events, periods, *keys, how="inner").withColumn(
        "time", greatest("time", "first")
    )
    return clamped.filter(col("time") <= col("last")).drop("first", "last")


def _with_features(impressions: DataFrame, events: DataFrame) -> DataFrame:
    # Wrap the category in a struct to make the join null-safe.
    category = struct("category").alias("category")
    offers = impressions.withColumns({"time": col("served_at"), "category": category})
    landed_events = events.select(*OFFER_KEY, category, col("landed_at").alias("time"))
    customer_events = materialize(
        _clip_to_offer_period(landed_events, offers, ["customer_id"])
    )
    for name, keys in _COUNT_FEATURE_KEYS.items():
        facts = _clip_to_offer_period(
            (customer_events if "customer_id" in keys else landed_events).select(
                *keys, "time"
            ),
            offers,
            keys,
        )
        probes = offers.select("reply_id", "position", *keys, "time")
        counts = as_of_join(probes, facts.withColumn(name, lit(1)), keys, "time")
        impressions = impressions.join(
            counts.select("reply_id", "position", name), ["reply_id", "position"]
        )
    return impressions


def _with_labels(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Add the ``opened`` label: whether the offer has a matching event within the attribution window."""
    window_end = shift_timestamp(col("served_at"), OPEN_ATTRIBUTION_WINDOW)
    event_time = col("event_timestamp")
    distinct_events = events.select(
        *OFFER_KEY, event_time.alias("time"), event_time.alias("last_seen")
    ).distinct()
    facts = lookup_join(
        distinct_events,
        impressions.select(*OFFER_KEY).distinct(),
        *OFFER_KEY,
        how="left_semi",
    )
    joined = as_of_join(
        impressions.withColumn("time", window_end), facts, OFFER_KEY, "time", MAX
    )
    return joined.withColumn(
        "opened", coalesce(col("last_seen") >= col("served_at"), lit(False))
    )


def rerank_offers(
    replies: DataFrame, events: DataFrame, products: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on offers served and events landed before ``cutoff``, then rerank the offers served since.

    To avoid data leakage, features only count events that had landed when the offer was served.
    """
    impressions = lookup_join(
        signed_in_offers(replies),
        products.select("product_id", "category"),
        "product_id",
    )
    is_training = col("served_at") < timestamp_literal(cutoff)
    features = log1p_features("position", *_COUNT_FEATURE_KEYS)
    with scale_shuffle_partitions(events):
        featurized = materialize(_with_features(materialize(impressions), events))
        training = _with_labels(
            featurized.filter(is_training),
            events.filter(col("landed_at") < timestamp_literal(cutoff)),
        )
        model = fit_logistic(training, features, col("opened"))

    scored = featurized.filter(~is_training).select(
        "reply_id",
        "product_id",
        col("position").alias("shown_position"),
        model.probability(features).alias("probability"),
    )
    rank_window = Window.partitionBy("reply_id").orderBy(
        desc("probability"), "shown_position"
    )
    return scored.withColumn("new_position", row_number().over(rank_window))
