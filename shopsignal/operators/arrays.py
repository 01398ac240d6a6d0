"""Conversions between Arrow columns and NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Scores computed at a time: 32 MB of doubles, which bounds a task's memory whatever the batch size.
_SCORES_PER_CHUNK = 1 << 22


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A flat Arrow column as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long lists as a matrix of doubles."""
    return (
        to_numpy(pc.list_flatten(vectors)).astype(np.float64).reshape(len(vectors), -1)
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like ``to_matrix``, with every row that isn't all zero scaled to length 1."""
    return normalize_rows(to_matrix(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale, in place, every row that isn't all zero to length 1."""
    lengths = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, lengths, out=matrix, where=lengths > 0)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of lists."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one range after another."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - (ends - counts), counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def iter_row_chunks(rows: int, columns: int) -> Iterator[slice]:
    """Cut the rows of a ``rows`` by ``columns`` score matrix into pieces of bounded size."""
    step = max(1, _SCORES_PER_CHUNK // max(1, columns))
    return (slice(start, min(start + step, rows)) for start in range(0, rows, step))


def split_by(table: pa.Table, column: str) -> dict[object, pa.Table]:
    """The rows of ``table`` for each value of ``column``."""
    ordered = table.sort_by(column).combine_chunks()
    parts, start = {}, 0
    for entry in pc.value_counts(ordered[column]).to_pylist():
        parts[entry["values"]] = ordered.slice(start, entry["counts"])
        start += entry["counts"]
    return parts
