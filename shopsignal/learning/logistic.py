"""Logistic regression over named columns, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, exp, lit, log1p

from shopsignal.session import materialize


@dataclass(frozen=True)
class LogisticModel:
    """Fitted coefficients by feature name, or only a smoothed base rate if the training data lacks either class."""

    intercept: float
    coefficients: Mapping[str, float]
    examples: int
    positives: int

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of the positive class."""
        margin = sum(
            (features[name] * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-margin))


def log1p_features(*columns: str) -> dict[str, Column]:
    """Apply ``ln(1 + x)`` to each column, treating null as 0, so outliers such as kiosks don't dominate the fit."""
    return {name: log1p(coalesce(name, lit(0))) for name in columns}


def fit_logistic(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    l2_penalty: float = 0.0005,
) -> LogisticModel:
    """Minimise mean log loss plus ``l2_penalty`` times the sum of squared coefficients, on unscaled features.

    Duplicate examples are first aggregated into one weighted row, reducing the data per iteration for count features.
    """
    examples = df.select(
        array(*features.values()).alias("x"), label.cast("double").alias("label")
    )
    weighted_examples = materialize(examples.groupBy("x", "label").count())
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    negatives = class_counts.get(0.0, 0)
    positives = class_counts.get(1.0, 0)
    if not (negatives and positives):
        return LogisticModel(
            math.log((positives + 1) / (negatives + 1)),
            {},
            negatives + positives,
            positives,
        )
    estimator = LogisticRegression(
        weightCol="count", regParam=2 * l2_penalty, standardization=False, tol=1e-8
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("x"))
    )
    coefficients = dict(zip(features, model.coefficients.toArray().tolist()))
    return LogisticModel(
        model.intercept, coefficients, negatives + positives, positives
    )
