"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006), computed inside tasks.

Sets are grouped into bands by size, so that similar sets fall in the same or adjacent bands and differ in at
most ``k`` shingles, where ``k`` depends on the band. Each band splits the shingle hash space into more than
``k / 2`` partitions of three cells. At least one partition then holds at most one difference, so two similar
sets agree on two of its cells. A set's signatures are hashes of its contents in each such pair of cells.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from shopsignal.llm.words import (
    SLICE_BYTES,
    Texts,
    counts_to_bounds,
    group_sums,
    mix,
    run_start_mask,
    split_words,
    slice_texts,
    slice_by_weight,
    hash_windows,
)
from shopsignal.operators.arrays import concat_ranges

CELLS_PER_PARTITION = 3

# Multiplier and constant for partitions beyond the minimum that guarantees recall. The extra partitions let each
# set drop its most frequent signatures, which are empty or hold only boilerplate.
_SPARE_FACTOR, _SPARE_PARTITIONS = 1.25, 8


class ShingleSets(NamedTuple):
    """Sets of sorted, distinct 64-bit shingle hashes, where set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> ShingleSets:
        """Return the sets at ``indices``."""
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[indices], sizes)],
            counts_to_bounds(sizes),
        )

    def digests(self) -> np.ndarray:
        """Return a 128-bit digest of each set, as two 64-bit columns. Equal sets have equal digests."""
        return np.stack(
            [group_sums(lane, self.bounds) for lane in (self.hashes, mix(self.hashes))],
            axis=1,
        )


def _hash_shingles(texts: Texts, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, lower=True)
    padded_bounds = counts_to_bounds(np.maximum(words.counts, shingle_size))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = hash_windows(
        padded, concat_ranges(padded_bounds[:-1], counts), shingle_size
    )
    bounds = counts_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], group_sums(is_first_occurrence, bounds)


def build_shingle_sets(texts: Texts, shingle_size: int) -> ShingleSets:
    """Build each text's set of hashed shingles of ``shingle_size`` lowercased words.

    A shorter text yields one shingle, and a text with no words yields an empty set.
    """
    hashes, sizes = map(
        np.concatenate,
        zip(
            *(
                _hash_shingles(texts[batch], shingle_size)
                for batch in slice_texts(texts)
            )
        ),
    )
    return ShingleSets(hashes, counts_to_bounds(sizes))


def band_upper_bounds(max_size: int, percent: int) -> np.ndarray:
    """Return the inclusive upper bound of each size band, up to the band containing ``max_size``."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append((upper_bounds[-1] + 1) * 100 // percent)
    return np.array(upper_bounds)


def _max_hamming_distance(total_size: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum Hamming distance between two similar sets whose sizes sum to ``total_size``."""
    return total_size * (100 - percent) // (100 + percent)


def _compute_signatures(
    sets: ShingleSets, bands: np.ndarray, num_partitions: np.ndarray
) -> np.ndarray:
    """Return one row per set and partition, with the signatures that omit its first, second and third cell."""
    num_cells = CELLS_PER_PARTITION * num_partitions
    cell_bounds = counts_to_bounds(num_cells)
    high_bits = (sets.hashes >> np.uint64(33)).view(np.int64)
    cell_idx = np.repeat(cell_bounds[:-1], sets.sizes) + (
        high_bits * np.repeat(num_cells, sets.sizes) >> 31
    )
    cell_sums = group_sums(
        sets.hashes, counts_to_bounds(np.bincount(cell_idx, minlength=cell_bounds[-1]))
    )
    partition_sums = np.repeat(
        sum(cell_sums[i::CELLS_PER_PARTITION] for i in range(CELLS_PER_PARTITION)),
        CELLS_PER_PARTITION,
    )
    return mix(
        partition_sums - cell_sums + mix(concat_ranges(bands << 32, num_cells))
    ).reshape(-1, CELLS_PER_PARTITION)


class Signatures:
    """PartEnum signatures of non-empty sets, for a Jaccard similarity threshold of ``percent / 100``.

    A pair is matched in the band of its larger set. Each set therefore has an *entry* in its own band, and
    another in the next band if a similar set could fall there.
    """

    def __init__(self, sets: ShingleSets, percent: int) -> None:
        max_match_sizes = sets.sizes * 100 // percent
        upper_bounds = band_upper_bounds(max_match_sizes.max(initial=0), percent)
        primary_bands = np.searchsorted(upper_bounds, sets.sizes)
        cross_band_idx = np.flatnonzero(max_match_sizes > upper_bounds[primary_bands])
        self._sets = np.concatenate([np.arange(len(primary_bands)), cross_band_idx])
        bands = np.concatenate([primary_bands, primary_bands[cross_band_idx] + 1])
        sizes = sets.sizes[self._sets]

        min_partitions = (
            _max_hamming_distance(2 * upper_bounds[bands], percent) // 2 + 1
        )
        num_partitions = (min_partitions * _SPARE_FACTOR).astype(
            np.int64
        ) + _SPARE_PARTITIONS
        self._bounds = counts_to_bounds(num_partitions)
        self._allowances = _max_hamming_distance(
            sizes + np.minimum(max_match_sizes[self._sets], upper_bounds[bands]),
            percent,
        )
        batches = slice_by_weight(sizes, SLICE_BYTES // 8)
        self.hashes = np.concatenate(
            [
                _compute_signatures(
                    sets.take(self._sets[batch]), bands[batch], num_partitions[batch]
                )
                for batch in batches
            ]
        ).ravel()

    def rarest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Prefix-filter the signatures by their corpus-wide ``counts`` and return the join keys and set indices.

        It takes one differing shingle to change any signature of a partition, and two to change all three. An
        entry keeps signatures in ascending frequency order until changing them all would exceed its maximum
        Hamming distance. Two similar sets therefore both keep their rarest shared signature. Signatures that
        occur only once can't match and are dropped.
        """
        counts, hashes = counts.reshape(-1, CELLS_PER_PARTITION), self.hashes.reshape(
            -1, CELLS_PER_PARTITION
        )
        num_unique = sum(counts[:, i] == 1 for i in range(CELLS_PER_PARTITION))
        min_distances = group_sums(num_unique > 0, self._bounds) + group_sums(
            num_unique == CELLS_PER_PARTITION, self._bounds
        )
        candidates = np.flatnonzero(min_distances <= self._allowances)
        prefixes = []
        for entry in candidates.tolist():
            rows = slice(self._bounds[entry], self._bounds[entry + 1])
            max_distance = self._allowances[entry]
            sort_keys = np.minimum(counts[rows], (1 << 23) - 1) << 40 | (
                hashes[rows] >> np.uint64(24)
            ).view(np.int64)
            first, second, third = sort_keys.T
            min_max_keys = [
                np.minimum(np.minimum(first, second), third),
                np.maximum(np.maximum(first, second), third),
            ]
            cutoff = np.partition(np.concatenate(min_max_keys), max_distance)[
                max_distance
            ]
            prefixes.append(hashes[rows][(sort_keys <= cutoff) & (counts[rows] > 1)])
        return np.concatenate([self.hashes[:0], *prefixes]), np.repeat(
            self._sets[candidates], [len(prefix) for prefix in prefixes]
        )
