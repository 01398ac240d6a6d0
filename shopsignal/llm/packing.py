"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into full-length sequences, and the remainder into power-of-two chunks. Sequences of
equal length form a bucket. No sequence crosses a document boundary or needs padding, and a training batch is a
fixed number of tokens from one bucket. Each task writes directly to the buckets, so tokens are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc

from shopsignal.llm.frames import small_batches
from shopsignal.llm.storage import resolve_new_folder
from shopsignal.llm.tokens import Encoder, Vocabulary
from shopsignal.llm.words import counts_to_bounds, to_binary
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import with_running_aggregate
from shopsignal.session import materialize
from shopsignal.sources.files import join_path

_CHUNK_SCHEMA = "doc_id long, start long, doc_tokens long, ids binary, writer int, place long, length long"
_OFFSET_SCHEMA = "length long, writer int, first_id long, first_in_bucket long"

# Broadcast threshold for the offsets table, which has one row per writer task and sequence length.
_MAX_BROADCAST_ROWS = 1_000_000


def decompose_documents(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in order, given each document's token count."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = token_counts[:, None] // lengths
    counts[:, 1:] %= 2
    doc_idx, length_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[length_idx]


def pack_documents(
    documents: DataFrame, folder: str, vocabulary: Vocabulary, max_length: int = 2048
) -> DataFrame:
    """Tokenize each full ``text``, write the buckets to a new ``folder``, and load them with ``read_sequences``.

    Every token belongs to exactly one sequence. A null or empty text yields one sequence holding only the end
    token. Rows with a duplicate or null ``doc_id`` are packed like any other. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("The sequence length must be a power of two.")
    spark = documents.sparkSession
    folder = resolve_new_folder(spark, folder)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, bucket_counts = None, {}
        for batch in batches:
            encoder = encoder or Encoder(vocabulary)
            for row_slice, token_ids, doc_bounds in encoder.encode(batch["text"]):
                token_counts = np.diff(doc_bounds)
                doc_idx, lengths = decompose_documents(token_counts, max_length)
                chunk_bounds = counts_to_bounds(lengths)
                positions = np.zeros_like(lengths)
                for length in np.unique(lengths).tolist():
                    chunk_idx = np.flatnonzero(lengths == length)
                    positions[chunk_idx] = bucket_counts.get(length, 0) + np.arange(
                        len(chunk_idx)
                    )
                    bucket_counts[length] = positions[chunk_idx[-1]] + 1
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "start": chunk_bounds[:-1] - doc_bounds[doc_idx],
                        "doc_tokens": token_counts[doc_idx],
                        "ids": to_binary(token_ids, chunk_bounds),
                        "writer": batch["writer"][row_slice].take(doc_idx),
                        "place": positions,
                        "length": lengths,
                    }
                )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "spark_partition_id() AS writer",
    )
    # Small row groups keep the writer's and the reader's buffers small, although rows hold up to 8 KB.
    bucket_writer = (
        texts.mapInArrow(tokenize_and_chunk, _CHUNK_SCHEMA)
        .write.option("parquet.block.size", 16 << 20)
        .partitionBy("length")
    )
    with small_batches(spark):
        bucket_writer.parquet(join_path(folder, "buckets"))

    counts = (
        _read_chunks(spark, folder)
        .groupBy("length", "writer")
        .count()
        .withColumn("so_far", col("count"))
    )
    offsets = with_running_aggregate(
        materialize(counts), [], [desc("length"), "writer"], ["so_far"]
    )
    offsets = offsets.selectExpr("length", "writer", "so_far - count AS first_id")
    bucket_offsets = offsets.groupBy("length").agg(
        F.min("first_id").alias("first_in_bucket")
    )
    offsets.join(broadcast(bucket_offsets), "length").write.parquet(
        join_path(folder, "offsets")
    )
    return read_sequences(spark, folder, batch_tokens=max_length)


def _read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_CHUNK_SCHEMA).parquet(join_path(folder, "buckets"))


def read_sequences(
    spark: SparkSession, folder: str, batch_tokens: int = 2048
) -> DataFrame:
    """Read one row per packed sequence, with its ``ids`` as little-endian unsigned 32-bit integers.

    ``sequence_id`` is contiguous from 0, ordered by descending sequence length. ``batch`` is the batch index
    within a bucket, at ``batch_tokens`` tokens per batch. ``start`` is the sequence's token offset in its
    document, and ``doc_tokens`` is the document's total token count.
    """
    offsets = spark.read.schema(_OFFSET_SCHEMA).parquet(join_path(folder, "offsets"))
    if offsets.count() <= _MAX_BROADCAST_ROWS:
        offsets = broadcast(offsets)
    return lookup_join(
        _read_chunks(spark, folder), offsets, "length", "writer"
    ).selectExpr(
        "first_id + place AS sequence_id",
        "length",
        f"(first_id + place - first_in_bucket) * length DIV {batch_tokens:d} AS batch",
        "doc_id",
        "start",
        "doc_tokens",
        "ids",
    )
