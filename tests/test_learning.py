"""Test the models against simple baselines on held-out data and check for data leakage."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from shopsignal.assistant.sql import SIGNED_IN_OFFERS
from shopsignal.functions.times import timestamp_literal
from shopsignal.learning import propensity, queries
from shopsignal.learning.categories import predict_categories
from shopsignal.learning.reranking import rerank_offers
from shopsignal.sources.archive import TRAINING_CUTOFF, Archive
from shopsignal.sources.sql import TIMED_EVENTS
from tests.helpers import (
    assert_same_rows,
    make_event,
    to_pandas,
    collect_sorted_rows,
    run_sql,
    timed_events,
)

CUTOFF = pd.Timestamp("2024-01-29")
END = pd.Timestamp("2024-01-31")


def load_events(data_dir: str) -> pd.DataFrame:
    return to_pandas(run_sql(data_dir, TIMED_EVENTS)).rename(
        columns={"event_timestamp": "time"}
    )


def later_carts(events: pd.DataFrame) -> pd.DataFrame:
    return events[
        (events.event_type == "add_to_cart")
        & events.time.between(CUTOFF, END, inclusive="left")
    ]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_cart_propensity(spark, data_dir):
    events = load_events(data_dir)
    history = events[events.time < CUTOFF]
    actual = to_pandas(queries.cart_propensity(spark, data_dir)).set_index(
        "customer_id"
    )
    carts = (history.event_type == "add_to_cart").groupby(history.customer_id)
    assert actual.history_events.to_dict() == carts.size().to_dict()
    assert actual.history_carts.to_dict() == carts.sum().to_dict()
    assert actual.probability.between(0, 1).all()
    if len(actual) >= 500:
        labels = actual.index.to_series().isin(later_carts(events).customer_id)
        auc_gain = area_under_roc(labels, actual.probability) - area_under_roc(
            labels, actual.history_events
        )
        assert auc_gain > (0 if len(actual) >= 5000 else -0.02)


def test_intent_weights_minimize_regularized_log_loss(spark, data_dir):
    events = load_events(data_dir)
    group_keys = ["customer_id", "category"]
    actual = to_pandas(queries.intent_weights_fit(spark, data_dir)).set_index("term")
    history = events[events.time < CUTOFF]
    event_types = list(actual.index.drop("intercept"))
    counts = (
        history.assign(**{name: history.event_type == name for name in event_types})
        .groupby(group_keys)[event_types]
        .sum()
    )
    labels = counts.index.isin(
        pd.MultiIndex.from_frame(later_carts(events)[group_keys].dropna())
    )

    x = np.column_stack([np.ones(len(counts)), np.log1p(counts)])
    weights = np.zeros(6)
    penalty = np.diag([0] + [0.001] * 5)
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * probability * (1 - probability)) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probability - labels) / len(x) + penalty @ weights
        )
    np.testing.assert_allclose(
        actual.coefficient[["intercept", *event_types]], weights, atol=0.005
    )
    assert set(zip(actual.examples, actual.positives)) == {(len(x), labels.sum())}


def test_models_handle_single_class_labels(spark):
    events = timed_events(
        spark,
        [make_event(1, "20 10:00"), make_event(2, "28 10:00", customer_id="c_00002")],
    )
    weights = propensity.fit_intent_weights(events, TRAINING_CUTOFF)
    assert collect_sorted_rows(weights.drop("term")) == [(None, 2, 0)] * 6
    assert (
        to_pandas(propensity.cart_propensity(events, TRAINING_CUTOFF))
        .probability.between(0, 0.5)
        .sum()
        == 2
    )


def test_category_prediction(spark, data_dir):
    products = to_pandas(
        run_sql(data_dir, "SELECT product_id, subcategory FROM products_catalog")
    )
    actual = to_pandas(queries.product_category_predict(spark, data_dir)).merge(
        products, validate="one_to_one"
    )
    held_out = actual.product_id.str.endswith(("0", "5"))
    assert len(actual) == len(products)
    assert (actual.used_for_training == (~held_out & actual.category.notna())).all()
    training = actual[actual.used_for_training]
    test = actual[held_out & actual.category.notna()]
    assert set(actual.predicted_category) <= set(training.category)
    assert actual.confidence.between(0, 1).all()
    if len(test) >= 80:
        majority_class = training.groupby(
            training.subcategory.fillna("?")
        ).category.agg(lambda labels: labels.mode().min())
        baseline_accuracy = (
            test.subcategory.fillna("?").map(majority_class) == test.category
        ).mean()
        assert (
            test.predicted_category == test.category
        ).mean() >= baseline_accuracy - 0.05


def test_held_out_labels_do_not_affect_predictions(spark, odd_dir):
    products = Archive(spark, odd_dir).products()
    held_out = col("product_id").endswith("5")
    relabelled = products.withColumn(
        "category", when(held_out, "other").otherwise(col("category"))
    )
    before, after = (
        predict_categories(df, held_out).drop("category")
        for df in (products, relabelled)
    )
    assert_same_rows(before, after)


def test_category_prediction_with_zero_or_one_training_class(spark, odd_dir):
    products = Archive(spark, odd_dir).products()
    for held_out, expected in (
        (col("category") != "denim", ("denim", 1.0)),
        (lit(True), (None, None)),
    ):
        predictions = predict_categories(products, held_out).select(
            "predicted_category", "confidence"
        )
        assert set(collect_sorted_rows(predictions)) == {expected}


def test_offer_reranking(spark, data_dir):
    labels_sql = f"""
        SELECT reply_id, product_id, position AS shown_position,
               EXISTS (FROM ({TIMED_EVENTS}) e WHERE e.customer_id = o.customer_id AND e.product_id = o.product_id
                       AND event_timestamp BETWEEN served_at AND served_at + INTERVAL 24 HOUR) AS opened
        FROM ({SIGNED_IN_OFFERS}) o WHERE served_at >= TIMESTAMP '2024-01-29'
    """
    offers = to_pandas(run_sql(data_dir, labels_sql))
    actual = to_pandas(queries.offer_rerank(spark, data_dir))
    joined = actual.merge(offers).sort_values(
        ["probability", "shown_position"], ascending=[False, True]
    )
    assert len(joined) == len(offers) == len(actual)
    assert joined.probability.between(0, 1).all()
    assert (joined.groupby("reply_id").cumcount() + 1 == joined.new_position).all()
    if len(joined) >= 500:
        assert area_under_roc(joined.opened, joined.probability) > area_under_roc(
            joined.opened, -joined.shown_position
        )


def test_reranking_ignores_events_landed_after_serving(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    as_of = timestamp_literal(TRAINING_CUTOFF + timedelta(hours=1))
    replies = archive.replies().where(col("served_at") <= as_of)
    events = archive.events()
    full_result, as_of_result = (
        rerank_offers(replies, input_events, archive.products(), TRAINING_CUTOFF)
        for input_events in (events, events.where(col("landed_at") <= as_of))
    )
    assert not full_result.isEmpty()
    assert_same_rows(full_result, as_of_result)
