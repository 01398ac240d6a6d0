"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Count PartEnum signatures across all documents and keep the rarest for each document (``partenum``).
   Most documents share too few signatures to match anything and are pruned here.
2. For each kept signature, find the minimum id of its documents, the *pivot*. Documents with the same pivot
   form a neighbourhood. Similar documents share a signature, and so a neighbourhood, without enumerating pairs.
3. Deduplicate identical shingle sets to one representative each. Tasks compare full sets within a
   neighbourhood and return a spanning forest of the similarity graph, which yields the connected components.

A neighbourhood too large for one task is split into chunks, each including the pivot. In a second pass, only
members outside its largest component are compared with the other chunks. A very large group of duplicates
therefore takes linear work, and only a very large group of documents just below the threshold takes more.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shopsignal.llm.blocks import DocumentBlocks, Features, PartitionConfig, TotalsFn
from shopsignal.llm.frames import (
    group_by_partition_id,
    row_bytes,
    estimate_num_partitions,
)
from shopsignal.llm.partenum import ShingleSets, Signatures, build_shingle_sets
from shopsignal.llm.words import (
    argsort_hashes,
    counts_to_group_ids,
    run_start_mask,
    to_binary,
)
from shopsignal.operators.arrays import iter_row_chunks
from shopsignal.operators.components import connected_components, merge_roots
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import first_per_key
from shopsignal.session import materialize

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, block int, pivots array<long>, text string"
_TILE_KEYS = ("pivot", "first_piece", "second_piece")

# Approximate maximum number of members per chunk, which bounds the size of the overlap matrix.
_MEMBERS_PER_CHUNK = 1024
_EDGES_PER_TASK = 1_000_000
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` / 100."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the threshold lies between 1 and 100 percent."
            )


class _SignatureBlock:
    """Signatures for a block of documents, computed only for the lowest id among identical shingle sets."""

    def __init__(self, block: pa.Table, similarity: SimilarityConfig) -> None:
        self._block = block
        shingle_sets = build_shingle_sets(block["text"], similarity.width)
        self._sizes = shingle_sets.sizes
        self._digests = shingle_sets.digests()
        self._ids = block["doc_id"].fill_null(0).to_numpy()
        valid_rows = np.flatnonzero(
            block["doc_id"].is_valid().to_numpy() & (self._sizes > 0)
        )
        valid_rows = valid_rows[np.argsort(self._ids[valid_rows], kind="stable")]
        self._signed = np.sort(
            valid_rows[
                np.unique(self._digests[valid_rows], axis=0, return_index=True)[1]
            ]
        )
        self._signatures = Signatures(
            shingle_sets.take(self._signed), similarity.percent
        )

    def all_signatures(self) -> Features:
        return Features.of(self._signatures.hashes)

    def kept_signatures(self, get_counts: TotalsFn) -> tuple[np.ndarray, Features]:
        """Return the row index of each signature selected as a join key, and those signatures with their doc ids."""
        hashes, set_indices = self._signatures.rarest(get_counts(self.all_signatures()))
        rows = self._signed[set_indices]
        return rows, Features.of(hashes, self._ids[rows])

    def summary(self, get_counts: TotalsFn, get_min_doc_ids: TotalsFn) -> pa.Table:
        """Return one row per document. Only documents in a neighbourhood have pivots and retain their text."""
        rows, signatures = self.kept_signatures(get_counts)
        row_pivots = pa.table({"row": rows, "pivot": get_min_doc_ids(signatures)})
        row_pivots = (
            row_pivots.group_by(["row", "pivot"], use_threads=False)
            .aggregate([])
            .sort_by("row")
        )
        offsets = np.searchsorted(
            row_pivots["row"].to_numpy(), np.arange(len(self._block) + 1)
        ).astype(np.int32)
        candidate_rows = pa.array(
            np.arange(len(self._block)), mask=np.diff(offsets) == 0
        )
        return pa.table(
            {
                "doc_id": self._block["doc_id"],
                "n_shingles": self._sizes,
                "digest": to_binary(self._digests.ravel(), 2 * np.arange(len(offsets))),
                "block": self._block["block"],
                "pivots": pa.ListArray.from_arrays(
                    offsets, row_pivots["pivot"].combine_chunks()
                ),
                "text": self._block["text"].take(candidate_rows),
            }
        )


def _signed(
    documents: DataFrame, similarity: SimilarityConfig, layout: PartitionConfig
) -> DataFrame:
    def compute_signatures(block: pa.Table) -> Features:
        return _SignatureBlock(block, similarity).all_signatures()

    def select_signatures(block: pa.Table, get_counts: TotalsFn) -> Features:
        return _SignatureBlock(block, similarity).kept_signatures(get_counts)[1]

    def summarize_block(
        block: pa.Table, get_counts: TotalsFn, get_min_doc_ids: TotalsFn
    ) -> pa.Table:
        return _SignatureBlock(block, similarity).summary(get_counts, get_min_doc_ids)

    # Truncated keys are safe in both aggregations: hash collisions only add candidates.
    blocks = DocumentBlocks(documents, layout)
    counts = blocks.tally(compute_signatures, np.add, key_bits=28)
    min_doc_ids = blocks.tally(select_signatures, np.minimum, counts, key_bits=38)
    return materialize(
        blocks.apply(
            summarize_block, _SIGNATURE_SCHEMA, counts, min_doc_ids
        ).withColumn("bytes", row_bytes())
    )


def _find_component_roots(shingle_sets: ShingleSets, percent: int) -> np.ndarray:
    """Return the lowest index in each set's connected component, using exact Jaccard similarity."""
    sizes = shingle_sets.sizes
    order = argsort_hashes(shingle_sets.hashes)
    is_run_start = run_start_mask(shingle_sets.hashes[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = counts_to_group_ids(sizes)[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    for chunk in iter_row_chunks(shingle_ids.max(initial=-1) + 1, len(sizes)):
        chunk_entries = slice(*np.searchsorted(shingle_ids, [chunk.start, chunk.stop]))
        incidence = np.zeros((len(sizes), chunk.stop - chunk.start), np.float32)
        incidence[set_ids[chunk_entries], shingle_ids[chunk_entries] - chunk.start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    roots = np.arange(len(sizes))
    for chunk in iter_row_chunks(len(sizes), 8 * len(sizes)):
        left, right = np.nonzero(
            np.int64(100 + percent) * overlaps[chunk]
            >= percent * (sizes[chunk, None] + sizes)
        )
        roots = merge_roots(roots, left + chunk.start, right)
    return roots


def _links(
    assignments: DataFrame,
    summaries: DataFrame,
    similarity: SimilarityConfig,
    layout: PartitionConfig,
) -> DataFrame:
    """Return a spanning forest of the similarity graph within each tile, given document-to-tile assignments."""

    def compute_tile_edges(rows):
        rows = rows.sort_by([(name, "ascending") for name in (*_TILE_KEYS, "doc_id")])
        shingle_sets = build_shingle_sets(rows["text"], similarity.width)
        ids = rows["doc_id"].to_numpy()
        is_tile_start = np.logical_or.reduce(
            [run_start_mask(rows[name].to_numpy()) for name in _TILE_KEYS]
        )
        roots = ids.copy()
        for start, end in pairwise([*np.flatnonzero(is_tile_start), len(rows)]):
            roots[start:end] = ids[
                start
                + _find_component_roots(
                    shingle_sets.take(np.arange(start, end)), similarity.percent
                )
            ]
        return pa.table(
            {"doc_id": ids[ids != roots], "component_id": roots[ids != roots]}
        )

    # Most tiles contain only two or three documents, so batch many tiles into each task.
    num_partitions = estimate_num_partitions(
        assignments,
        assignments.agg(F.sum("weight")).first()[0] or 0,
        layout.block_bytes,
    )
    partition_id = pmod(xxhash64(*_TILE_KEYS), lit(num_partitions)).cast("int")
    texts = summaries.filter(col("text").isNotNull()).select("block", "digest", "text")
    tile_docs = lookup_join(assignments, texts, "block", "digest", how="inner").select(
        *_TILE_KEYS, "doc_id", "text"
    )
    partitions = group_by_partition_id(
        tile_docs.withColumn("bundle", partition_id), "bundle", num_partitions
    )
    return materialize(
        partitions.applyInArrow(compute_tile_edges, "doc_id long, component_id long")
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    edges = materialize(edges)
    # Larger partitions let each task merge more edges locally before any shuffle.
    coalesced_edges = edges.coalesce(edges.count() // _EDGES_PER_TASK + 1)
    return connected_components(coalesced_edges).toDF("doc_id", "component_id")


def _with_component_ids(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(df, components, "doc_id").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _get_neighbourhood_members(summaries: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return the distinct shingle sets of each neighbourhood with more than one, and its chunk count (``pieces``)."""
    weight = least(
        greatest("bytes", lit(chunk_bytes // _MEMBERS_PER_CHUNK)), lit(chunk_bytes)
    )
    candidates = summaries.select(
        "digest", "doc_id", "block", weight.alias("weight"), "pivots"
    ).filter("size(pivots) > 0")
    members = (
        first_per_key(candidates, ["digest"])
        .withColumn("pivot", explode("pivots"))
        .drop("pivots")
    )
    sizes = members.groupBy("pivot").agg(
        count("*").alias("n"), ceil(F.sum("weight") / chunk_bytes).alias("pieces")
    )
    return materialize(
        lookup_join(members, sizes.filter("n > 1").drop("n"), "pivot", how="inner")
    )


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("pivot", "digest"), num_chunks)


def _assign_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one chunk of its neighbourhood and replicate the pivot to every chunk."""
    all_chunk_ids = sequence(lit(0).cast("long"), col("pieces") - 1)
    chunk_ids = when(col("doc_id") == col("pivot"), all_chunk_ids).otherwise(
        array(_chunk_id(col("pieces")))
    )
    return members.withColumn("first_piece", explode(chunk_ids)).withColumn(
        "second_piece", col("first_piece")
    )


def _assign_cross_chunk_tiles(members: DataFrame, chunk_bytes: int) -> DataFrame:
    """Assign two-chunk tiles that compare each member outside a neighbourhood's largest component with all others."""
    component_weights = members.groupBy("pivot", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    chunk_plans = component_weights.groupBy("pivot").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        ceil(F.max("weight") / chunk_bytes).alias("inner"),
        ceil((F.sum("weight") - F.max("weight")) / chunk_bytes).alias("outer"),
    )
    num_inner = col("inner")
    num_outer = col("outer")
    is_outside = col("component_id") != col("largest")
    chunk_id = when(is_outside, _chunk_id(num_outer)).otherwise(
        num_outer + _chunk_id(num_inner)
    )
    other_chunk_ids = sequence(
        lit(0).cast("long"),
        when(is_outside, num_outer + num_inner).otherwise(num_outer) - 1,
    )
    assignments = lookup_join(
        members, chunk_plans.filter(num_outer > 0), "pivot", how="inner"
    ).withColumn("other", explode(other_chunk_ids))
    tile_cols = {
        "first_piece": least(chunk_id, "other"),
        "second_piece": greatest(chunk_id, "other"),
    }
    return materialize(
        assignments.withColumns(tile_cols).select(
            *_TILE_KEYS, "doc_id", "block", "digest", "weight"
        )
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in its connected component).

    The full ``text`` is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    width forms a single shingle. Null or blank text has no shingles and matches nothing. There are no false
    negatives; shingles are compared by their 64-bit hashes.

    Rows that share a ``doc_id`` are all returned and are treated as one document with the union of their
    matches. A row with a null id matches nothing and has a null component. Other columns are ignored. Empty
    input produces empty output.
    """
    typed_docs = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    summaries = _signed(typed_docs, similarity, layout)
    chunk_bytes = max(1, layout.block_bytes // 2)
    members = _get_neighbourhood_members(summaries, chunk_bytes)

    non_empty_docs = summaries.filter("n_shingles > 0").select("doc_id", "digest")
    representatives = non_empty_docs.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicate_edges = lookup_join(
        non_empty_docs, representatives.filter("n > 1"), "digest", how="inner"
    ).select("doc_id", "original")
    components = _compute_components(
        duplicate_edges.union(
            _links(_assign_intra_chunk_tiles(members), summaries, similarity, layout)
        )
    )

    multi_chunk_members = members.filter("pieces > 1")
    if not multi_chunk_members.isEmpty():
        assignments = _assign_cross_chunk_tiles(
            _with_component_ids(multi_chunk_members, components), chunk_bytes
        )
        components = _compute_components(
            components.union(_links(assignments, summaries, similarity, layout))
        )
    return _with_component_ids(summaries.select("doc_id", "n_shingles"), components)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    layout: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Keep the lowest-id document of each group from ``find_near_duplicate_groups``, preserving all columns.

    Rows that share a retained id, or have a null id, are deduplicated on ``doc_id`` and ``text``.
    """
    keep_flags = (
        find_near_duplicate_groups(documents, similarity, layout)
        .groupBy("doc_id")
        .agg(
            bool_and(col("doc_id").eqNullSafe(col("component_id"))).alias("stays"),
            count("*").alias("n"),
        )
    )
    duplicate_ids = materialize(keep_flags.filter("NOT stays OR n > 1"))
    counts_by_flag = dict(duplicate_ids.groupBy("stays").count().collect())

    def join_on_doc_id(ids: DataFrame, how: str) -> DataFrame:
        right_df = (
            broadcast(ids)
            if sum(counts_by_flag.values()) <= _MAX_BROADCAST_IDS
            else ids
        )
        return documents.join(
            right_df, documents["doc_id"].eqNullSafe(ids["doc_id"]), how
        )

    deduplicated = join_on_doc_id(duplicate_ids, "left_anti")
    if counts_by_flag.get(True):
        deduplicated = deduplicated.union(
            join_on_doc_id(duplicate_ids.filter("stays"), "left_semi").dropDuplicates(
                ["doc_id", "text"]
            )
        )
    return deduplicated
