"""Resource usage tests for similar-product search."""

from __future__ import annotations

from pyspark.sql.functions import expr

from shopsignal.search.vector_search import similar_products
from shopsignal.session import materialize
from tests.helpers import settings
from tests.usage import NO_BROADCASTS, collect_stage_metrics


def test_vectors_are_shuffled_once_for_catalog_join_and_once_as_queries(spark):
    products = spark.range(3000).selectExpr(
        "string(id) AS product_id", "string(id % 3) AS category"
    )
    embedding = expr(
        "transform(sequence(1, 64), place -> float(hash(product_id, place)))"
    )
    vectors = materialize(products.select("product_id", embedding.alias("embedding")))
    with settings(spark, NO_BROADCASTS):
        stages = collect_stage_metrics(
            spark, lambda: similar_products(vectors, products, k=1).collect()
        )
    assert sum(stage.bytes_shuffled > 3000 * 64 * 3 for stage in stages) == 2
