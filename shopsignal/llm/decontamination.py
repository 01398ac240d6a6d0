"""Find benchmark passages in documents using word-level Wu-Manber (1994) multi-pattern search.

The patterns are the benchmark's word n-grams. A shift table maps the last two words of the search window to
the distance it can advance without missing a match. When the shift is zero, those two words select a bucket
of patterns, the first two words filter it, and the remaining candidates are compared with the text byte by byte.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, pmod, struct, xxhash64

from shopsignal.llm.frames import map_text_batches, total_bytes
from shopsignal.llm.words import (
    ALPHANUMERIC,
    Words,
    counts_to_bounds,
    merge_intervals,
    group_sums,
    counts_to_group_ids,
    run_start_mask,
    to_span_lists,
    split_words,
    slice_by_weight,
    hash_windows,
)
from shopsignal.operators.arrays import concat_ranges, to_numpy
from shopsignal.session import materialize

_SPANS = "array<struct<start: long, end: long>>"
_ITEMS = "array<string>"
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, hits {_SPANS}, item_ids {_ITEMS}"

# The scan is vectorized, with one search window per segment of this many words.
_SEGMENT_LENGTH = 256
_WORDS_PER_COMPARISON = 1 << 18


def _words_equal(
    left: Words, left_indices: np.ndarray, right: Words, right_indices: np.ndarray
) -> np.ndarray:
    """Return a mask of the word pairs that are byte-for-byte equal."""
    left_starts = left.starts[left_indices]
    right_starts = right.starts[right_indices]
    lengths = left.ends[left_indices] - left_starts
    same_length = lengths == right.ends[right_indices] - right_starts
    lengths = lengths * same_length
    mismatches = (
        left.data[concat_ranges(left_starts, lengths)]
        != right.data[concat_ranges(right_starts, lengths)]
    )
    return same_length & (group_sums(mismatches, counts_to_bounds(lengths)) == 0)


class _PatternTables:
    """Wu-Manber lookup tables for the benchmark n-grams of ``length`` words that begin at ``starts``."""

    def __init__(
        self, words: Words, hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> None:
        self._words = words
        self._hashes = hashes
        self.length = length
        self._block = min(2, length)
        self._table_bits = max(16, (16 * len(starts)).bit_length())

        self._shifts = np.full(
            1 << self._table_bits, length - self._block + 1, np.min_scalar_type(length)
        )
        for offset in range(length - self._block + 1):
            self._shifts[self._slots(hashes, starts + offset)] = (
                length - self._block - offset
            )

        # Sorting makes identical n-grams adjacent, so they deduplicate into one pattern with a list of items.
        keys = self._bucket_keys(hashes, starts)
        order = np.lexsort((hash_windows(hashes, starts, length), keys))
        keys, starts = keys[order], starts[order]
        is_new = run_start_mask(keys)
        candidates = np.flatnonzero(~is_new)
        for chunk in slice_by_weight(
            np.full(len(candidates), length), _WORDS_PER_COMPARISON
        ):
            is_new[candidates[chunk]] = ~self._equal(
                words, hashes, starts[candidates[chunk]], starts[candidates[chunk] - 1]
            )
        self._keys = keys[is_new]
        self._starts = starts[is_new]
        self._item_bounds = np.append(np.flatnonzero(is_new), len(starts))
        self._items = np.searchsorted(words.bounds, starts, "right") - 1

    def _slots(self, hashes: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        return (
            hash_windows(hashes, block_starts, self._block)
            >> np.uint64(64 - self._table_bits)
        ).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack each window's suffix slot (high bits) and prefix slot (low bits) into one key."""
        return self._slots(
            hashes, starts + self.length - self._block
        ) << 31 | self._slots(hashes, starts)

    def _equal(
        self,
        words: Words,
        hashes: np.ndarray,
        starts: np.ndarray,
        pattern_starts: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows in ``words`` that equal the corresponding benchmark n-gram."""
        candidates = np.arange(len(starts))
        for offset in range(self.length):
            candidates = candidates[
                hashes[starts[candidates] + offset]
                == self._hashes[pattern_starts[candidates] + offset]
            ]
        text_words, pattern_words = (
            (positions[candidates, None] + np.arange(self.length)).ravel()
            for positions in (starts, pattern_starts)
        )
        is_equal = np.zeros(len(starts), bool)
        is_equal[candidates] = (
            _words_equal(words, text_words, self._words, pattern_words)
            .reshape(-1, self.length)
            .all(axis=1)
        )
        return is_equal

    def _stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start positions of candidate windows that the shift table can't rule out."""
        num_windows = len(hashes) - self.length + 1
        positions = np.arange(0, num_windows, _SEGMENT_LENGTH)
        ends = np.minimum(positions + _SEGMENT_LENGTH, num_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self._shifts[
                self._slots(hashes, positions + (self.length - self._block))
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, ends = positions[positions < ends], ends[positions < ends]
        return np.concatenate(candidates)

    def search(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return match start positions and parallel arrays of text and item indices. Matches never span texts."""
        candidates = self._stops(hashes)
        candidates = candidates[
            candidates + self.length
            <= words.bounds[np.searchsorted(words.bounds, candidates, "right")]
        ]
        keys = self._bucket_keys(hashes, candidates)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = []
        for chunk in slice_by_weight(bucket_sizes * self.length, _WORDS_PER_COMPARISON):
            starts = np.repeat(candidates[chunk], bucket_sizes[chunk])
            patterns = concat_ranges(bucket_starts[chunk], bucket_sizes[chunk])
            is_match = self._equal(words, hashes, starts, self._starts[patterns])
            matches.append((starts[is_match], patterns[is_match]))
        starts, patterns = map(np.concatenate, zip(*matches))

        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        text_indices, patterns = np.divmod(
            np.unique(text_indices * len(self._keys) + patterns), len(self._keys)
        )
        item_counts = self._item_bounds[patterns + 1] - self._item_bounds[patterns]
        return (
            starts,
            np.repeat(text_indices, item_counts),
            self._items[concat_ranges(self._item_bounds[patterns], item_counts)],
        )


class BenchmarkSearch:
    """Search index over benchmark items. Short items use separate tables so they don't reduce shift distances."""

    def __init__(
        self, item_ids: list[str | None], texts: pa.Array, window: int
    ) -> None:
        self._item_ids = item_ids
        words = split_words(texts, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.bounds[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            self._tables.append(_PatternTables(words, hashes, starts, length))

    def findings(
        self,
        texts: pa.Array,
        previous_hits: pa.ListArray,
        previous_item_ids: pa.ListArray,
    ) -> list:
        """Compute the columns that ``find_contamination`` adds, merging in the matches from previous shards."""
        words = split_words(texts, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        text_offsets = words.bounds[
            counts_to_group_ids(to_numpy(pc.list_value_length(previous_hits)))
        ]
        starts, ends = (
            [text_offsets + to_numpy(endpoint)]
            for endpoint in previous_hits.flatten().flatten()
        )
        item_ids = list(map(set, previous_item_ids.to_pylist()))
        for table in self._tables:
            match_starts, text_indices, item_indices = table.search(words, hashes)
            starts.append(match_starts)
            ends.append(match_starts + table.length)
            for text_index, item_index in zip(
                text_indices.tolist(), item_indices.tolist()
            ):
                item_ids[text_index].add(self._item_ids[item_index])
        starts, ends = merge_intervals(
            np.concatenate(starts), np.concatenate(ends), words.bounds
        )
        return [
            words.counts,
            group_sums(ends - starts, np.searchsorted(starts, words.bounds)),
            to_span_lists(starts, ends, words.bounds),
            pa.array([sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())),
        ]


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each ``text`` covered by an n-gram of ``window`` words from a ``benchmark`` item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item shorter than
    ``window`` is a single pattern. Every row is returned with ``n_words``, ``n_hit``, ``hits`` (word index ranges)
    and ``item_ids`` (sorted as strings). Existing columns with those names are replaced, and others are kept.

    The documents are never shuffled. The benchmark is broadcast in shards of about ``shard_bytes``, and each
    shard after the first costs another pass.

    Null or empty texts in either input have no words, and long texts are not truncated. Duplicate documents
    are preserved. Items that share an ``item_id`` count as one. An item with a null ID still produces hits but
    is omitted from ``item_ids``. An empty benchmark produces no hits.
    """
    items = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).distinct()
    num_shards = total_bytes(items) // shard_bytes + 1
    hits = array().cast(_SPANS)
    item_ids = array().cast(_ITEMS)
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).toArrow()
        search = BenchmarkSearch(
            shard_items["item_id"].to_pylist(), shard_items["text"], window
        )
        documents = map_text_batches(
            materialize(documents) if shard else documents,
            search.findings,
            _CONTAMINATION_SCHEMA,
            col("text").cast("string"),
            hits,
            item_ids,
            slice_bytes=1 << 20,
        )
        hits, item_ids = col("hits"), col("item_ids")
    return documents


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents with any ``find_contamination`` hit and return the rest unchanged."""
    wrapped = documents.select(struct("*").alias("document"), "text")
    return (
        find_contamination(wrapped, benchmark, window)
        .filter("n_hit = 0")
        .select("document.*")
    )
