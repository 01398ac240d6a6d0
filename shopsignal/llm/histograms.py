"""Fixed-size histograms over a corpus, such as counts of a model's hashed features."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.operators.arrays import to_numpy


def histogram(
    df: DataFrame,
    bin_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    num_bins: int,
) -> np.ndarray:
    """Count how often ``bin_fn`` yields each bin index below ``num_bins``, across all batches of ``df``.

    Each task pre-aggregates locally, so it shuffles at most ``num_bins`` rows. The driver collects at most that many.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in batches:
            for bin_indices in bin_fn(batch):
                np.add.at(counts, bin_indices, 1)
        nonzero_bins = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_bins, "n": counts[nonzero_bins]})

    bin_counts = (
        df.mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    totals = np.zeros(num_bins, np.int64)
    totals[to_numpy(bin_counts["cell"])] = to_numpy(bin_counts["n"])
    return totals
