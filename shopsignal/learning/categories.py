"""Predict a product's category from its other attributes, to impute missing values and detect misclassification.

The model is a table of counts per feature and category, applied with joins. Nothing is collected to the driver
or stored as a matrix, so rare features are retained and there is no limit on the number of categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    lit,
    log2,
    transform,
)

from shopsignal.functions.text import join_text, tokenize
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import argmax_label
from shopsignal.session import materialize

# Controls how strongly features specific to one category outweigh less discriminative ones.
_WEIGHT_EXPONENT = 4


def _extract_features() -> Column:
    attribute_features = array(
        join_text("=", "style", col("subcategory")),
        join_text("=", "brand", col("brand")),
        join_text("=", "line", col("brand"), col("subcategory")),
        join_text("=", "price", floor(log2("price")).cast("string")),
        lit("any product"),
    )
    token_features = transform(
        tokenize(col("product_name")), lambda token: join_text("=", "word", token)
    )
    return array_union(attribute_features, token_features)


def _fit(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each feature's ``weight`` and most frequent category (``favourite``), and its ``vote`` per category."""
    counts = materialize(examples.groupBy("clue", "category").count())
    support = F.sum("count")
    purity = F.sum(col("count") ** 2) / (support * (support + 1.0))
    feature_stats = counts.groupBy("clue").agg(
        support.alias("seen"),
        (purity**_WEIGHT_EXPONENT).alias("weight"),
        argmax_label("category", "count")["category"].alias("favourite"),
    )
    vote = (col("weight") * col("count") / col("seen")).alias("vote")
    return feature_stats, lookup_join(counts, feature_stats, "clue").select(
        "clue", "category", vote
    )


def predict_categories(products: DataFrame, held_out: Column) -> DataFrame:
    """Compute each product's ``predicted_category`` and ``confidence`` by weighted voting over its features.

    Each feature's vote follows its category distribution in the training set, weighted by that distribution's
    purity. The candidates are the features' most frequent categories; confidence is the winner's vote share.

    Trains on products that have a category and are not ``held_out``. If there are none, both columns are null.
    """
    dataset = products.withColumn(
        "used_for_training", col("category").isNotNull() & ~held_out
    )
    base_cols = ("product_id", "category", "used_for_training")
    product_features = materialize(
        dataset.select(*base_cols, explode(_extract_features()).alias("clue"))
    )
    feature_stats, votes = _fit(product_features.filter("used_for_training"))
    candidates = (
        lookup_join(product_features, feature_stats, "clue", how="inner")
        .groupBy("product_id")
        .agg(
            collect_list("clue").alias("clues"),
            collect_set("favourite").alias("favourites"),
            F.sum("weight"),
        )
        .withColumn("category", explode("favourites"))
        .select(
            "product_id",
            "category",
            col("sum(weight)").alias("weight"),
            explode("clues").alias("clue"),
        )
    )
    # Round so that floating-point summation order does not break ties.
    share = F.round(F.sum(col("vote") / col("weight")), 9).alias("confidence")
    scores = (
        lookup_join(candidates, votes, "clue", "category", how="inner")
        .groupBy("product_id", "category")
        .agg(share)
    )
    predictions = scores.groupBy("product_id").agg(
        argmax_label("category", "confidence").alias("winner")
    )
    predicted_category = col("winner.category").alias("predicted_category")
    return dataset.join(predictions, "product_id", "left").select(
        *base_cols, predicted_category, "winner.confidence"
    )
