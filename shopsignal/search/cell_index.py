"""Vector search over a persisted two-level inverted file (IVF) index (Jégou, Douze and Schmid, 2011).

Probing is adaptive per query. The nearest products found so far define an angular bound, and the query probes
the spherical caps within that bound, with each cap's radius scaled by ``slack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from shopsignal.functions.vectors import is_nonzero_vector
from shopsignal.operators.cells import place
from shopsignal.operators.dense_search import DenseSearch
from shopsignal.operators.tiles import TilingConfig
from shopsignal.search.vector_search import (
    HIT_COLUMNS,
    select_nonzero_vectors,
    select_valid_vectors,
)
from shopsignal.sources.warehouse import Warehouse

VECTOR_INDEX = "product_vector_index"

# In high dimensions, offsets from a cap's center are mostly orthogonal to the query, so only a small fraction
# of the radius reduces the distance.
APPROXIMATE_SLACK = 0.3


def get_or_build_cell_index(
    warehouse: Warehouse, vectors: DataFrame, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the persisted cell index of valid product vectors, building it only if it is missing or stale."""
    items = select_valid_vectors(vectors, "product_id")
    fingerprint = list(
        items.agg(count("*"), bit_xor(xxhash64("item", "vector"))).first()
    )
    if warehouse.properties(VECTOR_INDEX).get("content") == fingerprint:
        return warehouse.read(VECTOR_INDEX)
    return warehouse.replace(VECTOR_INDEX, place(items, tiling), content=fingerprint)


def search_exact(
    cells: DataFrame,
    searches: DataFrame,
    k: int = 10,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the same hits as ``nearest_products``, using the index from ``get_or_build_cell_index``."""
    queries = select_valid_vectors(searches, "query_id", "query")
    return DenseSearch(cells, tiling=tiling).nearest(queries, k).toDF(*HIT_COLUMNS)


def search_approximate(
    cells: DataFrame,
    searches: DataFrame,
    k: int = 10,
    slack: float = APPROXIMATE_SLACK,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest products for each query, excluding zero vectors.

    Scores are exact, and the approximation never reduces the number of hits.
    """
    search = DenseSearch(cells.filter(is_nonzero_vector(col("vector"))), tiling=tiling)
    return search.nearest(
        select_nonzero_vectors(searches, "query_id", "query"), k, slack=slack
    ).toDF(*HIT_COLUMNS)
