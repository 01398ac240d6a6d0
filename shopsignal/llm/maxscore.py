"""Exact top-k by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is a term, and the items' values in it are its postings. For a query, a term's upper bound is its
maximum contribution to any score. The terms with the smallest bounds, whose sum can't exceed the current k-th
score, are non-essential. The essential postings are traversed in full. The others are probed one term at a
time, largest bound first, and only for items that can still enter the top k.

Items are partitioned into shards and queries into blocks, both of bounded size. A task searches one tile, a
(block, shard) pair, and the per-shard top-k results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from shopsignal.llm.frames import estimate_num_partitions
from shopsignal.llm.words import counts_to_group_ids
from shopsignal.operators.arrays import concat_ranges, to_numpy
from shopsignal.operators.topk import first_per_key, top_per_key
from shopsignal.session import materialize

# Postings are read in segments that have their own bounds. The first ones are short, to raise thresholds early.
_FIRST_SEGMENT, _LONGEST_SEGMENT = 16, 512
_QUERY_BATCH_SIZE = 256

# The inner product of two vectors with squared norms below this limit fits in 64 bits.
_MAX_SQUARED_NORM = 9e18


def quantize_vectors(
    df: DataFrame, id_col: str, vector_col: str, scale: float = 256
) -> DataFrame:
    """Quantize each component ``x`` to ``floor(scale * x)`` and return one ``(id, terms)`` row per id.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the vector is large
    enough to overflow 64-bit scores. Duplicate ids keep their lexicographically smallest valid vector.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    squared_norm = aggregate("terms", lit(0.0), lambda acc, x: acc + x * x)
    valid_df = df.select(
        col(id_col).cast("long").alias("id"), scaled.alias("terms")
    ).filter(col("id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    return materialize(
        first_per_key(
            valid_df.withColumn("terms", transform("terms", lambda x: floor(x))), ["id"]
        )
    )


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    lengths = to_numpy(pc.list_value_length(vectors))
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[counts_to_group_ids(lengths), concat_ranges(0, lengths)] = to_numpy(
        pc.list_flatten(vectors)
    )
    return matrix


def _iter_segments(num_items: int) -> Iterator[slice]:
    start = 0
    while start < num_items:
        end = start + min(max(start, _FIRST_SEGMENT), _LONGEST_SEGMENT)
        yield slice(start, end)
        start = end


def _find_competitive_hits(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query indices, item indices and scores of hits above their query's threshold.

    ``postings`` has shape (terms, items). A query without essential terms skips the segment, and a term that is
    non-essential for every query isn't traversed.
    """
    bounds = np.maximum(
        np.maximum(weights * postings.max(axis=1), weights * postings.min(axis=1)), 0
    )
    active_queries = np.flatnonzero(bounds.sum(axis=1) > thresholds)
    weights = weights[active_queries]
    bounds = bounds[active_queries]
    thresholds = thresholds[active_queries]
    term_order = np.argsort(bounds, axis=1)
    cumulative_bounds = np.cumsum(
        np.take_along_axis(bounds, term_order, axis=1), axis=1
    )
    is_essential = np.empty(term_order.shape, bool)
    np.put_along_axis(
        is_essential, term_order, cumulative_bounds > thresholds[:, None], axis=1
    )
    essential_terms = np.flatnonzero(is_essential.any(axis=0))
    partial_scores = (
        np.where(is_essential, weights, 0)[:, essential_terms]
        @ postings[essential_terms]
    )

    # With the first n terms left to probe, an item's partial score must exceed cutoffs[query, n].
    cutoffs = np.column_stack([thresholds, thresholds[:, None] - cumulative_bounds])
    query_rows = np.arange(len(weights))
    num_unprobed = (~is_essential).sum(axis=1)
    query_idx, item_idx = np.nonzero(
        partial_scores > cutoffs[query_rows, num_unprobed, None]
    )
    scores = partial_scores[query_idx, item_idx]
    while len(scores) and num_unprobed.any():
        term = term_order[query_rows, num_unprobed - 1]
        weight = np.where(num_unprobed > 0, weights[query_rows, term], 0)
        num_unprobed = np.maximum(num_unprobed - 1, 0)
        scores += weight[query_idx] * postings.take(
            (term * postings.shape[1])[query_idx] + item_idx
        )
        competitive = np.flatnonzero(
            scores > cutoffs[query_rows, num_unprobed][query_idx]
        )
        query_idx = query_idx[competitive]
        item_idx = item_idx[competitive]
        scores = scores[competitive]
    return active_queries[query_idx], item_idx, scores


def _search_top_k(
    query_ids: np.ndarray,
    weights: np.ndarray,
    item_ids: np.ndarray,
    item_matrix: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return each query's top ``k`` items. Items must be sorted by id, as ties go to the earlier one."""
    thresholds = np.full(len(weights), -np.inf, weights.dtype)
    top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), thresholds[:0]
    for segment in _iter_segments(len(item_ids)):
        query_idx, item_idx, scores = _find_competitive_hits(
            weights, item_matrix[segment].T.copy(), thresholds
        )
        hits = query_idx, item_ids[segment][item_idx], scores
        is_not_self = hits[1] != query_ids[query_idx]
        query_idx, ids, scores = (
            np.concatenate([old, new[is_not_self]]) for old, new in zip(top_k, hits)
        )
        order = np.lexsort((ids, -scores.astype(np.int64), query_idx))
        ranks = concat_ranges(1, np.bincount(query_idx))
        kth_idx = order[ranks == k]
        thresholds[query_idx[kth_idx]] = scores[kth_idx]
        top_k = tuple(column[order[ranks <= k]] for column in (query_idx, ids, scores))
    return pa.record_batch(
        {
            "query_id": query_ids[top_k[0]],
            "id": top_k[1],
            "score": top_k[2].astype(np.int64),
        }
    )


def _search_shard(
    queries: pa.Table, items: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    items = items.sort_by("id")
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["terms"])).as_py()
            for table in (queries, items)
        ),
    )
    weights = _to_matrix(queries["terms"], num_dims)
    item_matrix = _to_matrix(items["terms"], num_dims)
    # Doubles are exact below 2**53 and far faster than Python integers, which are the fallback for larger scores.
    dtype = (
        np.float64
        if num_dims * int(abs(weights).max()) * int(abs(item_matrix).max()) < 1 << 52
        else object
    )
    weights = weights.astype(dtype)
    item_matrix = item_matrix.astype(dtype)
    query_ids = to_numpy(queries["id"])
    item_ids = to_numpy(items["id"])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        yield _search_top_k(
            query_ids[batch_slice], weights[batch_slice], item_ids, item_matrix, k
        )


def _estimate_matrix_bytes(vectors: DataFrame) -> int:
    """Estimate the size in bytes of the vectors as a dense matrix."""
    num_rows, num_dims = vectors.agg(count("*"), F.max(size("terms"))).first()
    return 8 * num_rows * ((num_dims or 0) + 1)


def top_inner_products(
    queries: DataFrame, items: DataFrame, k: int = 5, shard_bytes: int = 32 << 20
) -> DataFrame:
    """Return each query's top ``k`` items by inner product, excluding the item with the query's own id.

    The output columns are ``query_id``, ``rank`` (1-based), ``id`` and ``score``. Both inputs must come from
    ``quantize_vectors``. Ties go to the smaller id. If there are fewer than ``k`` other items, all are returned.
    Shorter vectors are zero-padded. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("At least one result per query is needed.")
    num_shards = estimate_num_partitions(
        items, _estimate_matrix_bytes(items), shard_bytes
    )
    num_blocks = _estimate_matrix_bytes(queries) // shard_bytes + 1
    schema = pa.schema(dict.fromkeys(["query_id", "id", "score"], pa.int64()))

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("id"), lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(num_buckets - 1)))

    def search_tile(block, shard):
        return pa.Table.from_batches(
            _search_shard(block, shard, k) if len(block) and len(shard) else [], schema
        )

    def group_by_tile(df: DataFrame, block: Column, shard: Column):
        keyed_df = df.select(
            "id", "terms", block.alias("block"), shard.alias("shard")
        ).toDF("id", "terms", *tile_keys)
        return keyed_df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)

    # Tiles are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    tile_keys = ("block", "shard")
    num_partitions = min(
        2 * num_shards * num_blocks,
        int(items.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    tiles = group_by_tile(
        queries, hash_bucket(num_blocks), explode_buckets(num_shards)
    ).cogroup(
        group_by_tile(items, explode_buckets(num_blocks), hash_bucket(num_shards))
    )
    shard_top_k = tiles.applyInArrow(search_tile, "query_id long, id long, score long")
    global_top_k = top_per_key(
        shard_top_k, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "id", "score")
