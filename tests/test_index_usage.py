"""Resource usage tests for transient search indexes."""

from __future__ import annotations

from pyspark.sql.functions import col, lit, udf

from shopsignal.search.index import build_transient_index
from shopsignal.search.text_search import search_products
from tests.helpers import collect_sorted_rows


def test_each_description_is_embedded_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    description_udf = udf(
        lambda product_id: udf_calls.add(1) or f"style {product_id}", "string"
    ).asNondeterministic()
    catalog = spark.range(40).select(
        col("id").alias("product_id"), description_udf("id").alias("description")
    )
    query_df = spark.range(1).select(lit("style 7").alias("text"))
    hits = search_products(
        query_df, "text", build_transient_index(catalog), 1, ["product_id"]
    )
    assert collect_sorted_rows(hits) == [("style 7", 1, 7, 1.0)]
    assert udf_calls.value == 40
