"""Test that large numbers of categories, uploads, features or products per customer are not rejected or truncated."""

from __future__ import annotations

from pyspark.sql.functions import col, explode, lit, sequence

from shopsignal import schemas
from shopsignal.catalog.history import build_catalog_history
from shopsignal.customers.lookalikes import find_lookalike_customers
from shopsignal.customers.segments import customer_segments
from shopsignal.learning.categories import predict_categories
from tests.helpers import assert_same_rows


def to_product_schema(df):
    return df.sparkSession.createDataFrame([], schemas.PRODUCT).unionByName(
        df, allowMissingColumns=True
    )


def test_segments_handle_ten_thousand_categories(spark):
    events = spark.range(10_002).selectExpr(
        "if(id = 0, 'lone', 'busy') AS customer_id", "string(id) AS category"
    )
    actual = customer_segments(events).drop("segment")
    assert_same_rows(actual, [("busy", 10_001, 0.0, "1"), ("lone", 1, 0.0, "0")])


def test_category_prediction_handles_seventy_thousand_rare_subcategories(spark):
    columns = (
        "string(id) AS product_id",
        "string(id DIV 2 % 7) AS category",
        "string(id DIV 2) AS subcategory",
    )
    products = to_product_schema(spark.range(140_000).selectExpr(*columns))
    predictions = predict_categories(
        products, held_out=col("product_id").cast("int") % 2 == 1
    )
    assert predictions.filter("predicted_category = category").count() == 140_000


def test_lookalikes_compare_large_product_sets_without_truncation(spark):
    product_counts = {"kiosk": 6000, "twin": 5400, "small": 480}
    counts_df = spark.createDataFrame(
        product_counts.items(), "customer_id string, size int"
    )
    events = counts_df.select(
        "customer_id", explode(sequence(lit(1), "size")).alias("product_id")
    )
    actual = find_lookalike_customers(
        events.withColumn("product_id", col("product_id").cast("string")), n=1
    )
    expected = [
        ("kiosk", 1, "twin", 5400, 0.9),
        ("twin", 1, "kiosk", 5400, 0.9),
        ("small", 1, "twin", 480, 480 / 5400),
    ]
    assert_same_rows(actual, expected)
