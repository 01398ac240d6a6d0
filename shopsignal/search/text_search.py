"""Batch text search against a product index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    lit,
    sha2,
    size,
    unhex,
)

from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import collect_ranked
from shopsignal.schemas import PRODUCT_COLUMNS
from shopsignal.search.index import ProductIndex

_TEXT_KEY = "_text_key"


def _with_text_key(queries: DataFrame, text_col: str) -> DataFrame:
    return queries.withColumn(_TEXT_KEY, unhex(sha2(coalesce(text_col, lit("")), 224)))


def _search_distinct_texts(
    keyed_queries: DataFrame,
    text_col: str,
    index: ProductIndex,
    k: int,
    columns: Sequence[str],
) -> DataFrame:
    """Return hits per distinct text, so that repeated queries are embedded and scored only once.

    Only IDs are ranked; any other product columns are joined afterwards.
    """
    texts = keyed_queries.select(
        col(_TEXT_KEY).alias("query"), coalesce(text_col, lit("")).alias("text")
    ).distinct()
    hits = index.nearest(index.embedder.embed_text(texts, "text"), k)
    product_hits = hits.withColumnsRenamed({"query": _TEXT_KEY, "item": "product_id"})
    if set(columns) - {"product_id"}:
        product_hits = lookup_join(product_hits, index.rows, "product_id")
    return product_hits.select(_TEXT_KEY, "position", *columns, "score")


def search_products(
    queries: DataFrame,
    text_col: str,
    index: ProductIndex,
    k: int = 10,
    columns: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Join each row of ``queries`` to the ``k`` products most similar to its ``text_col``, one row per hit.

    Adds ``position``, the product ``columns`` and the cosine similarity ``score``. No score threshold is applied.
    """
    keyed_queries = _with_text_key(queries, text_col)
    return lookup_join(
        keyed_queries,
        _search_distinct_texts(keyed_queries, text_col, index, k, columns),
        _TEXT_KEY,
        how="inner",
    ).drop(_TEXT_KEY)


def attach_hits(
    queries: DataFrame,
    text_col: str,
    index: ProductIndex,
    k: int = 10,
    columns: Sequence[str] = PRODUCT_COLUMNS,
) -> DataFrame:
    """Add a ``hits`` column with each row's ``search_products`` results as a ranked array of structs."""
    keyed_queries = _with_text_key(queries, text_col)
    hits = _search_distinct_texts(keyed_queries, text_col, index, k, columns)
    joined = lookup_join(
        keyed_queries,
        collect_ranked(hits, _TEXT_KEY, [*columns, "score"], "hits"),
        _TEXT_KEY,
    )
    return joined.withColumn("hits", coalesce("hits", array())).drop(_TEXT_KEY)


def compare_indexes(
    queries: DataFrame,
    text_col: str,
    old_index: ProductIndex,
    new_index: ProductIndex,
    k: int = 10,
) -> DataFrame:
    """Search both indexes and add ``old_ids``, ``new_ids``, ``new_scores`` and the overlap count ``shared``."""
    baseline = (
        attach_hits(queries, text_col, old_index, k)
        .withColumn("old_ids", col("hits.product_id"))
        .drop("hits")
    )
    return attach_hits(baseline, text_col, new_index, k).select(
        *queries.columns,
        "old_ids",
        col("hits.product_id").alias("new_ids"),
        col("hits.score").alias("new_scores"),
        size(array_intersect("old_ids", "hits.product_id")).alias("shared"),
    )
