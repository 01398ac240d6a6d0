"""Search coverage checks for out-of-vocabulary query tokens and products without a usable embedding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from shopsignal.functions.text import tokenize
from shopsignal.functions.vectors import is_nonzero_vector, is_embedding


def _count_rows_per_token(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
    tokens = df.select(explode(array_distinct(tokenize(col(text_col)))).alias("token"))
    return tokens.groupBy("token").agg(count("*").alias(count_col))


def find_vocabulary_gaps(searches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return query tokens that appear in no ``catalog`` description, with the number of ``searches`` for each.

    ``named_products`` counts products with the token in their name, which a fuller description would match.
    """
    query_tokens = _count_rows_per_token(searches, "query_text", "searches")
    unmatched_tokens = query_tokens.join(
        _count_rows_per_token(catalog, "description", "products"), "token", "left_anti"
    )
    name_tokens = _count_rows_per_token(catalog, "product_name", "named_products")
    return unmatched_tokens.join(name_tokens, "token", "left").fillna(
        0, ["named_products"]
    )


def find_embedding_gaps(products: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return product IDs that fail the embedding checks, with the reason in ``problem``.

    A ``missing``, ``malformed`` or ``zero`` vector makes a product unsearchable. An ``orphan`` vector lets
    search return a product that is not in the catalog.
    """
    embedding = col("embedding")
    state = (
        when(~is_embedding(embedding), "malformed")
        .when(~is_nonzero_vector(embedding), "zero")
        .otherwise("usable")
    )
    catalog = products.select("product_id", "category", lit(True).alias("is_listed"))
    joined = catalog.join(
        vectors.select("product_id", state.alias("state")), "product_id", "full"
    )
    problem = when(col("is_listed").isNull(), "orphan").otherwise(
        coalesce("state", lit("missing"))
    )
    return joined.select("product_id", "category", problem.alias("problem")).filter(
        "problem <> 'usable'"
    )
