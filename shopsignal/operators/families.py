"""Exact sparse search over near-duplicate items, such as catalog descriptions.

An item's *core* is the tokens that occur more than once in it or appear in most items; the rest are its *extras*.
Items with the same core and norm form a *family*. The core plus the maximum count of each extra gives an upper
bound on any member's score, so each query is scored against families first and prunes those that cannot change its
result. In the remaining families, it scores only the members that have a query token as an extra and those with
the smallest ids: all other members tie on the core score and lose the tie-break on id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shopsignal.operators.arrays import concat_ranges, iter_row_chunks, to_numpy
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.tiles import (
    SCORE_SCALE,
    SearchItems,
    TilingConfig,
    build_hit_table,
    quantize_scores,
    truncate_hits,
)
from shopsignal.session import materialize

# Families larger than this are split across multiple rows.
_FAMILY_BYTES = 1 << 17
# Approximate peak memory while a kernel builds posting lists, as a multiple of the input size.
_MEMORY_OVERHEAD_FACTOR = 3
# Tokens in at least this fraction of families are cheaper to score by matrix multiplication than by posting lists.
_DENSE_SHARE = 1 / 100
_DENSE_TOKENS = 128
_ENTRY_BATCH_SIZE = 1 << 20
# float32 represents integers exactly up to this limit, and other values well within the tolerance below.
_FLOAT32_MAX_EXACT_INT = 1 << 24
_FLOAT32_TOLERANCE_FACTOR = 1 - 1e-6


def _estimate_bytes(entries: Column) -> Column:
    return octet_length(array_join(entries["token"], "")) + 16 * size(entries)


def group_into_families(
    items: DataFrame, num_items: int, tiling: TilingConfig
) -> SearchItems | None:
    """Group items into rows for a ``FamilyKernel``, or return None if they overlap too little to benefit."""
    doc_frequencies = (
        items.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    # Safe to collect: there are fewer common tokens than twice the average number of tokens per item.
    common_tokens = [
        token
        for token, _ in doc_frequencies.filter(2 * col("count") > num_items).collect()
    ]

    def is_core(entry: Column) -> Column:
        return (entry["count"] > 1) | entry["token"].isin(common_tokens)

    entries = arrays_zip(col("tokens").alias("token"), col("counts").alias("count"))
    core = sort_array(F.filter(entries, is_core))
    extras = F.filter(entries, lambda entry: ~is_core(entry))
    split_items = materialize(
        items.select("item", "norm", core.alias("core"), extras.alias("extras"))
    )
    split_items = split_items.withColumns(
        {
            "family": xxhash64("core", "norm"),
            "bytes": _estimate_bytes(col("extras"))
            + octet_length(col("item").cast("string"))
            + 8,
        }
    )
    surplus = F.sum(size("core") - size("extras")).alias("surplus")
    family_stats = materialize(
        split_items.groupBy("family").agg(
            ceil(F.sum("bytes") / _FAMILY_BYTES).alias("pieces"), surplus
        )
    )
    num_families, core_surplus = family_stats.agg(count("*"), F.sum("surplus")).first()
    if 2 * num_families > num_items or core_surplus < 0:
        return None

    members = sort_array(collect_list(struct("item", "extras")))
    rows = materialize(
        lookup_join(split_items, family_stats, "family")
        .groupBy("family", "core", "norm", pmod(xxhash64("item"), "pieces"))
        .agg(
            F.min("item").alias("item"),
            members.alias("members"),
            F.sum("bytes").alias("bytes"),
        )
        .select("item", "core", "norm", "members", "bytes", lit(0).alias("cell"))
    )
    return SearchItems(
        rows,
        _MEMORY_OVERHEAD_FACTOR * (col("bytes") + _estimate_bytes(col("core"))),
        tiling,
    )


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return np.repeat(
        np.arange(len(lists), dtype=np.int32), to_numpy(pc.list_value_length(lists))
    )


class FamilyKernel:
    """A ``tiles.Kernel`` that searches the rows produced by ``group_into_families``.

    Each row's ``item`` is its smallest member id. Token counts must be integers.
    """

    def __init__(self, families: pa.Table) -> None:
        cores = families["core"].combine_chunks()
        members = families["members"].combine_chunks()
        ids, extras = members.flatten().flatten()
        id_order = pc.sort_indices(ids)
        self._ids = ids.take(id_order)
        self._ranks = np.argsort(to_numpy(id_order)).astype(np.int32)
        self._norms = to_numpy(families["norm"])
        self._sizes = to_numpy(pc.list_value_length(members))
        self._firsts = np.cumsum(self._sizes) - self._sizes
        num_families = len(families)

        (core_tokens, core_counts), (tokens, counts) = (
            cores.flatten().flatten(),
            extras.flatten().flatten(),
        )
        self._vocabulary = pc.unique(pa.chunked_array([core_tokens, tokens]))
        codes = self._codes(tokens)
        member_indices = _parent_indices(extras)
        family_indices = _parent_indices(members)[member_indices]
        self._is_extra = np.bincount(codes, minlength=len(self._vocabulary)) > 0
        self._extra_counts = np.bincount(family_indices, minlength=num_families)

        # A slot encodes a (token, family) pair. Each extra's slot has a posting list of the members containing it.
        slots = codes * num_families + family_indices
        order = np.argsort(slots)
        slots = slots[order]
        self._holders = member_indices[order]
        self._counts = to_numpy(counts)[order]
        starts = np.flatnonzero(np.diff(slots, prepend=-1))
        self._slots = slots[starts]
        self._starts = np.append(starts, len(slots))
        self._peaks = np.maximum.reduceat(self._counts, starts)

        slots = np.append(
            self._slots,
            self._codes(core_tokens) * num_families + _parent_indices(cores),
        )
        order = np.argsort(slots)
        codes, self._posted = np.divmod(slots[order], num_families)
        self._weights = np.append(self._peaks, to_numpy(core_counts))[order]
        self._heaviest = self._weights.max(initial=0)
        self._lengths = np.bincount(codes, minlength=len(self._vocabulary))
        self._offsets = np.cumsum(self._lengths) - self._lengths

        dense_codes = np.argsort(-self._lengths)[:_DENSE_TOKENS]
        dense_codes = dense_codes[
            self._lengths[dense_codes] >= _DENSE_SHARE * num_families
        ]
        self._dense_rows = np.full(len(self._vocabulary), -1)
        self._dense_rows[dense_codes] = np.arange(len(dense_codes))
        self._dense = np.zeros(
            (len(dense_codes), num_families),
            np.float32 if self._heaviest <= _FLOAT32_MAX_EXACT_INT else np.float64,
        )
        is_dense = self._dense_rows[codes] >= 0
        self._dense[self._dense_rows[codes[is_dense]], self._posted[is_dense]] = (
            self._weights[is_dense]
        )

    def __call__(self, queries: pa.Table) -> Iterator[pa.Table]:
        for chunk in iter_row_chunks(len(queries), len(self._norms)):
            yield self._answer(queries[chunk])

    def _codes(self, tokens: pa.Array) -> np.ndarray:
        return to_numpy(pc.index_in(tokens, self._vocabulary).fill_null(-1)).astype(
            np.int64
        )

    def _answer(self, queries: pa.Table) -> pa.Table:
        tokens = queries["tokens"].combine_chunks()
        depths = to_numpy(queries["depth"])
        codes = self._codes(tokens.flatten())
        norms = to_numpy(queries["norm"])
        entries = np.stack(
            [
                _parent_indices(tokens),
                codes,
                to_numpy(pc.list_flatten(queries["counts"])),
            ]
        )[:, codes >= 0]
        extras = entries[:, self._is_extra[entries[1]]]
        extra_counts = np.bincount(extras[0], minlength=len(queries))
        upper_bounds = self._bounds(entries, len(queries))
        num_families = len(self._norms)
        depth = int(depths.max())
        normalized_bounds = upper_bounds / np.where(
            self._norms > 0, self._norms, 1
        ).astype(upper_bounds.dtype)

        def compute_quantized_scores(
            rows: np.ndarray, families: np.ndarray, dot_products: np.ndarray
        ) -> np.ndarray:
            norm_products = norms[rows] * self._norms[families]
            return quantize_scores(
                np.divide(
                    dot_products,
                    norm_products,
                    out=np.zeros(len(rows)),
                    where=dot_products > 0,
                )
            )

        def find_candidates(
            thresholds: np.ndarray,
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            thresholds = np.maximum(
                thresholds * _FLOAT32_TOLERANCE_FACTOR, np.finfo(np.float32).tiny
            ).astype(normalized_bounds.dtype)
            is_candidate = normalized_bounds >= thresholds[:, None]
            # The first families contain the smallest ids, which pad results that have too few matches.
            is_candidate[:, :depth] = True
            rows, families = np.divmod(np.flatnonzero(is_candidate), num_families)
            return (
                rows,
                families,
                compute_quantized_scores(rows, families, upper_bounds[rows, families]),
            )

        def find_top_members(
            rows: np.ndarray, families: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            batch_ids = (
                np.cumsum(extra_counts[rows] + self._extra_counts[families] + depth)
                // _ENTRY_BATCH_SIZE
            )
            hit_batches = []
            for batch_rows, batch_families in np.split(
                np.stack([rows, families]),
                np.flatnonzero(np.diff(batch_ids)) + 1,
                axis=1,
            ):
                pairs, members, dot_products = self._open(
                    batch_rows,
                    batch_families,
                    upper_bounds[batch_rows, batch_families],
                    extras,
                    depth,
                )
                hits = np.stack(
                    [
                        batch_rows[pairs],
                        self._ranks[members],
                        compute_quantized_scores(
                            batch_rows[pairs], batch_families[pairs], dot_products
                        ),
                    ]
                )
                hit_batches.append(truncate_hits(hits, depths)[0])
            return truncate_hits(np.hstack(hit_batches), depths)

        block_maxima = np.maximum.reduceat(
            normalized_bounds,
            np.arange(0, num_families, max(1, num_families // (8 * depth))),
            axis=1,
        )
        initial_candidates, _ = truncate_hits(
            np.stack(find_candidates(np.sort(block_maxima)[:, -depth:][:, 0])), depths
        )
        hits, is_last = find_top_members(*initial_candidates[:2])

        cutoff_ranks, cutoff_scores = np.full((2, len(queries)), -1)
        cutoff_ranks[hits[0, is_last]], cutoff_scores[hits[0, is_last]] = hits[
            1:, is_last
        ]
        rows, families, max_scores = find_candidates(
            (cutoff_scores - 1) / SCORE_SCALE * norms
        )
        loses_ties = self._ranks[self._firsts[families]] > cutoff_ranks[rows]
        is_competitive = max_scores >= cutoff_scores[rows] + loses_ties
        return build_hit_table(
            *find_top_members(rows[is_competitive], families[is_competitive]),
            queries,
            self._ids,
        )

    def _bounds(self, entries: np.ndarray, num_queries: int) -> np.ndarray:
        """Return a queries-by-families matrix of upper bounds on any member's dot product.

        ``entries`` stacks query row indices, token codes and token counts.
        """
        rows, codes, counts = entries
        fits_float32 = (
            np.bincount(rows, counts).max(initial=0) * self._heaviest
            <= _FLOAT32_MAX_EXACT_INT
        )
        query_matrix = np.zeros(
            (num_queries, len(self._dense)), np.float32 if fits_float32 else np.float64
        )
        is_dense = self._dense_rows[codes] >= 0
        query_matrix[rows[is_dense], self._dense_rows[codes[is_dense]]] = counts[
            is_dense
        ]
        upper_bounds = query_matrix @ self._dense
        lengths = self._lengths[codes] * ~is_dense
        postings = concat_ranges(self._offsets[codes], lengths)
        flat_indices = (
            np.repeat(rows * upper_bounds.shape[1], lengths) + self._posted[postings]
        )
        contributions = np.repeat(counts, lengths) * self._weights[postings]
        np.add.at(
            upper_bounds.reshape(-1),
            flat_indices,
            contributions.astype(upper_bounds.dtype),
        )
        return upper_bounds

    def _open(
        self,
        rows: np.ndarray,
        families: np.ndarray,
        upper_bounds: np.ndarray,
        extras: np.ndarray,
        depth: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand (query row, family) pairs into the pair index, member index and dot product of each candidate."""
        starts, ends = np.searchsorted(extras[0], [rows, rows + 1])
        pairs = np.repeat(np.arange(len(rows)), ends - starts)
        _, codes, counts = extras[:, concat_ranges(starts, ends - starts)]
        lookup_keys = codes * len(self._norms) + families[pairs]
        slots = np.minimum(
            np.searchsorted(self._slots, lookup_keys), len(self._slots) - 1
        )
        pairs, slots, counts = np.stack([pairs, slots, counts])[
            :, self._slots[slots] == lookup_keys
        ]
        core_dots = upper_bounds - np.bincount(
            pairs, counts * self._peaks[slots], len(rows)
        )

        posting_counts = self._starts[slots + 1] - self._starts[slots]
        prefix_sizes = np.minimum(self._sizes[families], depth)
        postings = concat_ranges(self._starts[slots], posting_counts)
        pairs = np.append(
            np.repeat(pairs, posting_counts),
            np.repeat(np.arange(len(rows)), prefix_sizes),
        )
        members = np.append(
            self._holders[postings], concat_ranges(self._firsts[families], prefix_sizes)
        )
        unique_keys, inverse = np.unique(
            pairs * len(self._ids) + members, return_inverse=True
        )
        extra_dots = np.bincount(
            inverse[: len(postings)],
            np.repeat(counts, posting_counts) * self._counts[postings],
            len(unique_keys),
        )
        pairs, members = np.divmod(unique_keys, len(self._ids))
        return pairs, members, core_dots[pairs] + extra_dots
