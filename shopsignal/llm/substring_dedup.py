"""Exact substring deduplication across documents, using difference-cover anchor sampling.

A difference cover is a set of residues modulo a period such that any two positions land in the set after a
common shift of less than one period (Burkhardt and Kärkkäinen, 2003). Two copies of a window therefore share
a shorter n-gram, the *anchor*, that starts at a cover position in both documents, regardless of alignment.

1. Hash and count anchors at cover positions only (3 of every 7 positions for 13-word windows).
2. Expand each anchor that occurs more than once into all candidate windows that contain it.
3. Find the minimum document id for each candidate window, and remove the window from all other documents.

There is no pairwise comparison, so a passage repeated in a third of the corpus costs no more than any other text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopsignal.llm.blocks import DocumentBlocks, Features, PartitionConfig, TotalsFn
from shopsignal.llm.frames import columns_except, quoted
from shopsignal.llm.words import (
    Texts,
    counts_to_bounds,
    merge_intervals,
    group_sums,
    to_span_lists,
    split_words,
    slice_texts,
    to_binary,
    hash_windows,
)
from shopsignal.operators.arrays import concat_ranges

_DEDUP_STATS_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)


def difference_cover(period: int) -> list[int]:
    """Greedily build a small set of residues whose differences cover every value modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def get_new_differences(residue: int) -> set[int]:
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best = max(range(period), key=lambda residue: len(get_new_differences(residue)))
        uncovered -= get_new_differences(best)
        cover.append(best)
    return sorted(cover)


class _AnchoredBlock:
    """Word hashes and anchors for a block of documents, with words indexed consecutively across the block."""

    def __init__(self, block: pa.Table, window: int) -> None:
        self._window = window
        self._period = window // 2 + 1
        texts = block["text"]
        word_chunks = (split_words(texts[chunk]) for chunk in slice_texts(texts))
        self._hashes, counts = map(
            np.concatenate,
            zip(*((words.hashes(), words.counts) for words in word_chunks)),
        )
        self.bounds = counts_to_bounds(counts)
        self._ids = block["doc_id"].fill_null(0).to_numpy()

        window_counts = np.where(
            block["doc_id"].is_valid().to_numpy(), np.maximum(counts - window + 1, 0), 0
        )
        self._starts_window = np.zeros(len(self._hashes), bool)
        self._starts_window[concat_ranges(self.bounds[:-1], window_counts)] = True

        position_counts = np.where(
            window_counts > 0, window_counts + self._period - 1, 0
        )
        self._anchor_starts = np.concatenate(
            [
                self._every_period(residue, position_counts)
                for residue in difference_cover(self._period)
            ]
        )
        self.anchors = Features.of(
            hash_windows(self._hashes, self._anchor_starts, window - self._period + 1)
        )

    def _every_period(self, residue: int, position_counts: np.ndarray) -> np.ndarray:
        """Return word indices at ``residue`` modulo the period in each document's first ``position_counts`` words."""
        counts = (position_counts - residue + self._period - 1) // self._period
        return np.repeat(
            self.bounds[:-1] + residue, counts
        ) + self._period * concat_ranges(0, counts)

    def extended(self, anchor_counts: TotalsFn) -> tuple[np.ndarray, Features]:
        """Expand repeated anchors into candidate windows; return their starts, and their hashes with document ids."""
        repeated_starts = self._anchor_starts[anchor_counts(self.anchors) > 1]
        is_candidate = np.zeros(len(self._hashes), bool)
        for shift in range(self._period):
            is_candidate[np.maximum(repeated_starts - shift, 0)] = True
        starts = np.flatnonzero(is_candidate & self._starts_window)
        doc_ids = np.repeat(self._ids, np.diff(np.searchsorted(starts, self.bounds)))
        keys, routing_hashes = (
            hash_windows(self._hashes, starts, self._window, seed) for seed in (1, 2)
        )
        return starts, Features(keys, doc_ids, routing_hashes)

    def repeats(
        self, anchor_counts: TotalsFn, min_doc_ids: TotalsFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the merged word spans of windows that also occur in a document with a smaller id."""
        starts, windows = self.extended(anchor_counts)
        starts = starts[min_doc_ids(windows) < windows.values]
        return merge_intervals(starts, starts + self._window, self.bounds)


def _remove_word_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove each word span with its trailing whitespace, and its leading whitespace if the span ends the text."""
    words = split_words(texts)
    text_idx = np.searchsorted(words.bounds, starts, "right") - 1
    at_text_start = starts == words.bounds[text_idx]
    at_text_end = ends == words.bounds[text_idx + 1]
    prev_word_ends = np.where(
        at_text_start, words.text_bounds[text_idx], words.ends[starts - 1]
    )
    cut_from = np.where(at_text_end, prev_word_ends, words.starts[starts])
    cut_to = np.where(
        at_text_end,
        words.text_bounds[text_idx + 1] - 1,
        words.starts.take(ends, mode="clip"),
    )

    keep_mask = np.ones(words.text_bounds[-1], bool)
    keep_mask[concat_ranges(cut_from, cut_to - cut_from)] = False
    keep_mask[words.text_bounds[1:] - 1] = False
    lengths = (
        np.diff(words.text_bounds)
        - 1
        - group_sums(cut_to - cut_from, np.searchsorted(starts, words.bounds))
    )
    cleaned = to_binary(
        words.data[: len(keep_mask)][keep_mask], counts_to_bounds(lengths)
    ).view(pa.string())
    return cleaned.take(
        pa.array(np.arange(len(texts)), mask=np.asarray(texts.is_null()))
    )


def _build_cleaned_table(
    block: pa.Table, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    span_bounds = np.searchsorted(starts, bounds)
    texts = []
    for chunk in slice_texts(block["text"]):
        spans = slice(span_bounds[chunk.start], span_bounds[chunk.stop])
        word_offset = bounds[chunk.start]
        texts.append(
            _remove_word_spans(
                block["text"][chunk],
                starts[spans] - word_offset,
                ends[spans] - word_offset,
            )
        )
    columns = {name: block[name] for name in block.column_names if name != "block"}
    columns["text"] = pa.chunked_array(texts).cast(block["text"].type)
    counts = {
        "n_words": np.diff(bounds),
        "n_removed": group_sums(ends - starts, span_bounds),
    }
    return pa.table(columns | counts | {"removed": to_span_lists(starts, ends, bounds)})


def remove_repeated_passages(
    documents: DataFrame, window: int = 13, layout: PartitionConfig = PartitionConfig()
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input. Every row is returned with its cleaned ``text``, ``n_words`` (before removal), ``n_removed``
    and ``removed`` (the removed word index ranges). Columns with those names are replaced; others are preserved.

    Whitespace in the remaining text is preserved. Null, empty and short texts are unchanged, and long texts are
    not truncated. Rows with the same id are not deduplicated against each other. Rows with a null id are
    unchanged and never cause removals. Empty input gives empty output. Windows are compared by two 64-bit
    hashes, one of which selects the group, so the false positive rate is below 1 in 10**13 at any corpus size.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    stats_schema = StructType.fromDDL(_DEDUP_STATS_SCHEMA)
    passthrough_cols = columns_except(documents, ["text", *stats_schema.names])
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_cols)}
    input_df = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        *(quoted(name).alias(alias) for name, alias in aliases.items()),
    )

    def extract_anchors(block: pa.Table) -> Features:
        return _AnchoredBlock(block, window).anchors

    def extract_candidate_windows(block: pa.Table, anchor_counts: TotalsFn) -> Features:
        return _AnchoredBlock(block, window).extended(anchor_counts)[1]

    def deduplicate_block(
        block: pa.Table, anchor_counts: TotalsFn, min_doc_ids: TotalsFn
    ) -> pa.Table:
        anchored = _AnchoredBlock(block, window)
        return _build_cleaned_table(
            block, anchored.bounds, *anchored.repeats(anchor_counts, min_doc_ids)
        )

    blocks = DocumentBlocks(input_df, layout)
    # Short keys are safe for anchors: a hash collision only adds candidate windows to check.
    anchor_counts = blocks.tally(extract_anchors, np.add, key_bits=30)
    min_doc_ids = blocks.tally(extract_candidate_windows, np.minimum, anchor_counts)
    schema = StructType([*input_df.schema.toNullable(), *stats_schema])
    cleaned = blocks.apply(deduplicate_block, schema, anchor_counts, min_doc_ids)
    columns = (
        col(aliases.get(name, "text")).alias(name)
        for name in columns_except(documents, stats_schema.names)
    )
    return cleaned.select(*columns, *stats_schema.names)
