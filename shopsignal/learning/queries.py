"""Model training and scoring queries over an archive directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal.learning import categories, propensity, reranking
from shopsignal.sources.archive import TRAINING_CUTOFF, Archive


def cart_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of a cart addition in the 48 hours from ``cutoff``, for offer timing."""
    return propensity.cart_propensity(Archive(spark, data_dir).events(), cutoff)


def intent_weights_fit(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate how strongly each event type predicts a later cart addition, to validate the hard-coded weights."""
    return propensity.fit_intent_weights(Archive(spark, data_dir).events(), cutoff)


def offer_rerank(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Rerank the offers served since ``cutoff`` based on customer engagement with earlier offers."""
    archive = Archive(spark, data_dir)
    return reranking.rerank_offers(
        archive.replies(), archive.events(), archive.products(), cutoff
    )


def product_category_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category. Products with IDs ending in 0 or 5 are held out for evaluation."""
    product_id = col("product_id")
    held_out = product_id.endswith("0") | product_id.endswith("5")
    return categories.predict_categories(Archive(spark, data_dir).products(), held_out)
