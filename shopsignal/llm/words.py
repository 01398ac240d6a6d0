"""Words of Arrow text columns as NumPy arrays, for use inside tasks. A null text counts as empty."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopsignal.operators.arrays import concat_ranges

Texts = pa.Array | pa.ChunkedArray

# Two alphabets, each saying for every byte whether it belongs to a word.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256))

# Text handled at a time, so that the arrays made from it stay in the processor's cache.
SLICE_BYTES = 1 << 18

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Where consecutive groups of ``counts`` items begin, followed by the total."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """The group of every item, for consecutive groups of ``counts`` items."""
    return np.repeat(np.arange(len(counts)), counts)


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between consecutive ``bounds``; 0 for an empty group."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[bounds])


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit hashes. Sorting them with their places in the low bits nearly finishes it."""
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(ordered), dtype=bool)
    np.not_equal(ordered[1:], ordered[:-1], out=heads[1:])
    return heads


def to_utf8_buffer(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The items of ``data`` between consecutive ``bounds`` as a column of byte strings, without copying."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into runs that pass ``limit`` by less than their last item. No items give one empty run."""
    cuts = np.flatnonzero(np.diff(counts_to_bounds(weights)[:-1] // limit)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(weights)])
    )


def slice_texts(texts: Texts, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column into runs of whole texts of about ``limit`` bytes."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` owns the words from ``bounds[t]`` on.

    In ``data``, text ``t`` begins at ``text_bounds[t]`` and is followed by one added space.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all of each word's bytes, read eight at a time."""
        eights = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix(
            eights[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) >> 3
        word = np.repeat(long, further)
        skipped = 8 * concat_ranges(1, further)
        chunks = (
            eights[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        hashes[long] += group_sums(
            mix(mix(chunks) + skipped.view(np.uint64)), counts_to_bounds(further)
        )
        return mix(hashes)


def split_words(
    texts: Texts, alphabet: bytes = NOT_SPACE, lower: bool = False
) -> Words:
    """The longest runs of ``alphabet`` in each text. ``lower`` turns A-Z, and nothing else, to lower case."""
    space = pa.scalar(b" ", pa.large_binary())
    nothing = pa.scalar(b"", pa.large_binary())
    spaced = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), nothing, space
    )
    data, text_bounds = to_utf8_buffer(spaced)
    padded = b"".join([b" ", data, b" " * 8])
    inside = np.frombuffer(padded.translate(alphabet), bool)
    starts, ends = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).T.copy()
    data = np.frombuffer(padded.lower() if lower else padded, np.uint8, offset=1)
    return Words(data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds))


def hash_windows(
    hashes: np.ndarray, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    """A hash of the ``width`` word hashes from each of ``starts``. Different seeds give unrelated hashes."""
    factor = np.uint64(_GOLDEN_RATIO + 2 * seed)
    result = np.zeros(len(starts), np.uint64)
    for first in range(0, len(starts), SLICE_BYTES // 8):
        part = slice(first, first + SLICE_BYTES // 8)
        state = result[part]
        for step in range(width):
            state += hashes[step:].take(starts[part])
            state *= factor
            state ^= state >> np.uint64(29)
    return result


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unite the ranges that overlap or touch, except across ``bounds``, as ordered starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = run_start_mask(np.searchsorted(bounds, starts, "right"))
    opens[1:] |= starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def to_span_lists(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, **more: pa.Array
) -> pa.ListArray:
    """Ordered ranges as one list of ``(start, end, ...)`` for each text, counted from the text's own start."""
    firsts = np.searchsorted(starts, bounds)
    origins = np.repeat(bounds[:-1], np.diff(firsts))
    spans = pa.StructArray.from_arrays(
        [starts - origins, ends - origins, *more.values()], ["start", "end", *more]
    )
    return pa.ListArray.from_arrays(firsts.astype(np.int32), spans)
