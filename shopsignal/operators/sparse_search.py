"""Exact top-k search over sparse count vectors.

Queries are ``(query, tokens, counts, norm)`` rows and items are ``(item, tokens, counts, norm)`` rows. A pair's
score is the dot product of its counts divided by both norms, or 0 if it shares no token. Common words occur in
most items, so joining on tokens would approach a cross join. Postings are summed within tasks instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
)

from shopsignal.operators.arrays import concat_ranges, iter_row_chunks, to_numpy
from shopsignal.operators.families import FamilyKernel, group_into_families
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.tiles import (
    NO_SCORE_THRESHOLD,
    SCORE_STEP,
    SearchItems,
    Kernel,
    TilingConfig,
    select_top_hits,
    hit_schema,
    rank_hits,
    with_score_thresholds,
)
from shopsignal.operators.topk import top_per_key
from shopsignal.session import materialize, repartition_across_cores

_VECTOR_COLUMNS = ("tokens", "counts", "norm")
_FILLER_CELL = -1
_INITIAL_PROBE_CELLS = 4
_DENSE_TOKENS = 32


def _flatten_entries(rows: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten sparse vectors into parallel arrays of row indices, tokens and weights (count / norm)."""
    tokens = rows["tokens"].combine_chunks()
    row_idx = np.repeat(np.arange(len(rows)), to_numpy(pc.list_value_length(tokens)))
    weights = (
        to_numpy(pc.list_flatten(rows["counts"])) / to_numpy(rows["norm"])[row_idx]
    )
    return row_idx, tokens.flatten(), weights


def _postings_kernel(items: pa.Table) -> Callable[[pa.Table], Iterator[pa.Table]]:
    """Build an inverted index over ``items`` and return a function that scores queries against it.

    The most frequent tokens are scored with one dense matrix product. The remaining postings are scatter-added.
    """
    item_idx, tokens, weights = _flatten_entries(items)
    vocabulary, doc_freqs = (
        pc.value_counts(tokens).sort("descending", "counts").flatten()
    )
    item_token_ids, doc_freqs = to_numpy(pc.index_in(tokens, vocabulary)), to_numpy(
        doc_freqs
    )
    dense_items = np.zeros((min(len(vocabulary), _DENSE_TOKENS), len(items)))
    is_common = item_token_ids < len(dense_items)
    dense_items[item_token_ids[is_common], item_idx[is_common]] = weights[is_common]
    token_order = np.argsort(item_token_ids, kind="stable")
    offsets = np.cumsum(doc_freqs) - doc_freqs
    item_idx, weights = item_idx[token_order], weights[token_order]

    def score_queries(queries: pa.Table) -> Iterator[pa.Table]:
        query_idx, query_tokens, query_weights = _flatten_entries(queries)
        token_ids = to_numpy(pc.index_in(query_tokens, vocabulary).fill_null(-1))
        query_idx = query_idx[token_ids >= 0]
        query_weights = query_weights[token_ids >= 0]
        token_ids = token_ids[token_ids >= 0]
        for chunk in iter_row_chunks(len(queries), len(items)):
            span = slice(*np.searchsorted(query_idx, [chunk.start, chunk.stop]))
            rows = query_idx[span] - chunk.start
            chunk_token_ids = token_ids[span]
            chunk_weights = query_weights[span]
            dense_queries = np.zeros((chunk.stop - chunk.start, len(dense_items)))
            is_rare = chunk_token_ids >= len(dense_items)
            dense_queries[rows[~is_rare], chunk_token_ids[~is_rare]] = chunk_weights[
                ~is_rare
            ]
            scores = dense_queries @ dense_items
            counts = doc_freqs[chunk_token_ids] * is_rare
            postings = concat_ranges(offsets[chunk_token_ids], counts)
            flat_idx = np.repeat(rows * len(items), counts) + item_idx[postings]
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                np.repeat(chunk_weights, counts) * weights[postings],
            )
            yield select_top_hits(scores, queries[chunk], items["item"])

    return score_queries


def _explode_postings(rows: DataFrame, *keys: str) -> DataFrame:
    entries = arrays_zip(col("tokens").alias("token"), col("counts").alias("count"))
    return rows.select(*keys, "norm", inline(entries))


def _contenders(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Return the candidate items for any top-k result, keeping only the tokens that occur in ``queries``.

    Items with the same counts for those tokens and the same norm tie for every query, so only the ``k`` smallest
    ids in each such group are kept. Tokens are ordered by descending weight so that similar items sort together.
    """
    query_freqs = (
        queries.select(explode("tokens").alias("token"))
        .groupBy("token")
        .agg(count("*").alias("asks"))
    )
    entries = sort_array(collect_list(struct("count", "asks", "token")), asc=False)
    pruned_items = (
        lookup_join(
            _explode_postings(items, "item"),
            materialize(query_freqs),
            "token",
            how="inner",
        )
        .groupBy("item", "norm")
        .agg(entries["token"].alias("tokens"), entries["count"].alias("counts"))
    )
    return top_per_key(pruned_items, ["tokens", "counts", "norm"], ["item"], k).drop(
        "position"
    )


def _to_sized_items(rows: DataFrame, tiling: TilingConfig) -> SearchItems:
    return SearchItems(
        rows, octet_length(array_join("tokens", "")) + 16 * size("tokens"), tiling
    )


def _probe_cells(
    probes: DataFrame, items: SearchItems, depth: int, kernel: Kernel = _postings_kernel
) -> DataFrame:
    queries = probes.select(
        "query", *_VECTOR_COLUMNS, "cell", "floor", lit(depth).alias("depth")
    )
    return items.match(queries, kernel, hit_schema(queries, items.rows))


def _peaks(cell_items: DataFrame) -> DataFrame:
    """Build one upper-bound vector per cell, in the item schema, from each token's maximum weight in that cell."""
    bounds = (
        _explode_postings(cell_items, "cell")
        .groupBy("cell", "token")
        .agg(F.max(col("count") / col("norm")).alias("peak"))
    )
    entries = collect_list(struct("token", "peak"))
    vectors = bounds.groupBy("cell").agg(entries["token"], entries["peak"], lit(1.0))
    return vectors.toDF("item", *_VECTOR_COLUMNS).withColumn("cell", lit(0))


class SparseSearch:
    """A reusable index for exact top-``k`` search over sparse vectors.

    Large item sets go through ``group_into_families`` if they are mostly near-duplicates. Otherwise they are
    range-partitioned into cells of similar items, whose scores are bounded by the cell's ``_peaks`` vector (the
    block-max bound of Ding and Suel, 2011). Selecting the cells to probe is then itself a search, over far fewer
    vectors. If the queries are known in advance, pass ``only_queries`` to prune unused tokens from the cells.
    """

    def __init__(
        self,
        items: DataFrame,
        k: int,
        tiling: TilingConfig = TilingConfig(),
        only_queries: DataFrame | None = None,
    ) -> None:
        self._k = k
        self._kernel = _postings_kernel
        self._peaks = None
        self._items = _to_sized_items(
            items.select("item", *_VECTOR_COLUMNS, lit(0).alias("cell")), tiling
        )
        if self._items.count <= tiling.scan_items:
            return
        items = materialize(repartition_across_cores(self._items.rows, "item"))
        if families := group_into_families(items, self._items.count, tiling):
            self._items, self._kernel = families, FamilyKernel
            return
        # Results with fewer than k matches are padded with the smallest item ids, so every query probes those.
        fillers = materialize(
            items.orderBy("item").limit(k).withColumn("cell", lit(_FILLER_CELL))
        )
        queries = items if only_queries is None else only_queries
        candidates = materialize(
            _contenders(queries, items, k).join(fillers, "item", "left_anti")
        )
        num_candidates = candidates.count()
        num_cells = 1 + max(
            math.isqrt(num_candidates), num_candidates // tiling.items_per_tile
        )
        cell_items = candidates.repartitionByRange(
            num_cells, "tokens", "item"
        ).withColumn("cell", spark_partition_id())
        cell_items = materialize(repartition_across_cores(cell_items, "cell"))
        self._items = _to_sized_items(cell_items.unionByName(fillers), tiling)
        self._peaks = _to_sized_items(materialize(_peaks(cell_items)), tiling)

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Return the exact top ``k`` items for each query as ``(query, position, item, score)``.

        Hits are ordered by score rounded to six decimals, then by item id. Items scoring 0 are included.
        """
        probes = queries.select(
            "query",
            *_VECTOR_COLUMNS,
            lit(0).alias("cell"),
            lit(NO_SCORE_THRESHOLD).alias("floor"),
        )
        if self._peaks:
            return rank_hits(self._search_cells(materialize(probes)), self._k)
        return rank_hits(
            _probe_cells(probes, self._items, self._k, self._kernel), self._k
        )

    def _search_cells(self, queries: DataFrame) -> DataFrame:
        """Probe the cells with the highest upper bounds first, then only those that could improve a query's top k."""
        k = self._k
        items = self._items
        bounds = self._peaks

        def select_cells(query_df: DataFrame, depth: int) -> DataFrame:
            thresholded = query_df.withColumn(
                "floor", greatest(col("floor") - SCORE_STEP, lit(SCORE_STEP))
            )
            return _probe_cells(thresholded, bounds, depth).select(
                "query", col("item").alias("cell")
            )

        first_cells = materialize(
            select_cells(queries, _INITIAL_PROBE_CELLS).union(
                queries.select("query", lit(_FILLER_CELL))
            )
        )
        first_hits = materialize(
            rank_hits(
                _probe_cells(queries.drop("cell").join(first_cells, "query"), items, k),
                k,
            )
        )
        thresholded_queries = materialize(
            with_score_thresholds(queries, first_hits.filter(col("position") == k))
        )
        extra_cells = materialize(
            select_cells(thresholded_queries, bounds.count).join(
                first_cells, ["query", "cell"], "left_anti"
            )
        )
        extra_hits = _probe_cells(
            thresholded_queries.drop("cell").join(extra_cells, "query"), items, k
        )
        return first_hits.unionByName(extra_hits, allowMissingColumns=True)


def sparse_topk(
    queries: DataFrame, items: DataFrame, k: int, tiling: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return the exact top ``k`` items for each query, using a ``SparseSearch`` built for these queries only."""
    return SparseSearch(items, k, tiling, queries).nearest(queries)
