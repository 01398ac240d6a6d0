"""Model add-to-cart propensity and estimate how predictive each event type is."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, count, count_if, when

from shopsignal.functions.intent import INTENT_WEIGHTS, is_event_type
from shopsignal.functions.times import (
    HOUR_SECONDS,
    in_time_range,
    timestamp_literal,
    seconds_between,
)
from shopsignal.interest.scores import INTEREST_KEY
from shopsignal.learning.logistic import fit_logistic, log1p_features
from shopsignal.session import materialize

HORIZON_HOURS = 48


def _build_activity_features(hourly: DataFrame, offset_hours: int) -> DataFrame:
    """Build customer features as of ``offset_hours`` before the cutoff, with a label for any later cart addition."""
    age_hours = col("age") - offset_hours
    weight = when(age_hours > 0, F.pow(0.5, age_hours / HORIZON_HOURS))
    history_mask = when(age_hours > 0, 1)
    features = hourly.groupBy("customer_id").agg(
        F.sum(history_mask * col("events")).alias("history_events"),
        F.sum(history_mask * col("carts")).alias("history_carts"),
        F.sum(history_mask * col("wishes")).alias("history_wishes"),
        F.sum(weight * col("events")).alias("fresh_events"),
        F.sum(weight * col("carts")).alias("fresh_carts"),
        count(history_mask).alias("active_hours"),
        F.min(history_mask * age_hours).alias("idle_hours"),
        bool_or((age_hours <= 0) & (col("carts") > 0)).alias("carted"),
    )
    return features.filter("active_hours > 0")


def cart_propensity(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict each customer's ``probability`` of a cart addition in the 48 hours from ``cutoff``.

    Events at or after the cutoff are excluded. The model trains on labels from the preceding 48 hours and
    features from before that window, then scores customers using their features as of the cutoff.
    """
    event_time = col("event_timestamp")
    history = events.filter(
        col("customer_id").isNotNull() & (event_time < timestamp_literal(cutoff))
    )
    age_hours = ceil(
        seconds_between(event_time, timestamp_literal(cutoff)) / HOUR_SECONDS
    )
    hourly = materialize(
        history.groupBy("customer_id", age_hours.alias("age")).agg(
            count("*").alias("events"),
            count_if(is_event_type("add_to_cart")).alias("carts"),
            count_if(is_event_type("wishlist")).alias("wishes"),
        )
    )
    training_df = _build_activity_features(hourly, HORIZON_HOURS)
    scoring_df = _build_activity_features(hourly, 0)
    features = log1p_features(*scoring_df.drop("customer_id", "carted").columns)
    probability = fit_logistic(training_df, features, col("carted")).probability(
        features
    )
    return scoring_df.select(
        "customer_id",
        "history_events",
        "history_carts",
        probability.alias("probability"),
    )


def fit_intent_weights(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate how strongly each event type before ``cutoff`` predicts a cart addition in the same category after it.

    Returns one row for the intercept and one per event type, for comparison with the hard-coded ``INTENT_WEIGHTS``.
    """
    event_time = col("event_timestamp")
    is_history = event_time < timestamp_literal(cutoff)
    is_target = is_event_type("add_to_cart") & in_time_range(
        event_time, cutoff, cutoff + timedelta(hours=HORIZON_HOURS)
    )
    examples = (
        events.dropna(subset=INTEREST_KEY)
        .groupBy(*INTEREST_KEY)
        .agg(
            bool_or(is_history).alias("has_history"),
            count_if(is_target).alias("later_carts"),
            *(
                count_if(is_history & is_event_type(event_type)).alias(event_type)
                for event_type in INTENT_WEIGHTS
            ),
        )
    )
    model = fit_logistic(
        examples.filter("has_history"),
        log1p_features(*INTENT_WEIGHTS),
        col("later_carts") > 0,
    )
    terms = (
        {"intercept": model.intercept, **model.coefficients}
        if model.coefficients
        else {}
    )
    return events.sparkSession.createDataFrame(
        [
            (term, terms.get(term), model.examples, model.positives)
            for term in ("intercept", *INTENT_WEIGHTS)
        ],
        "term string, coefficient double, examples long, positives long",
    )
