"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

Short documents compress poorly on their own, while a single compressed stream prevents random access. A dictionary
trained on serialized id arrays gives every frame corpus-level statistics, and each document is still one range read.

    manifest.json   bytes per id, the end-of-document id, and the SHA-256 of the dictionary
    dictionary      the dictionary; empty if there was too little text to train one
    frames/*.zst    a checksummed frame of little-endian ids per document, in ascending ``doc_id`` order
    index/          Parquet: each document's file, byte offset and size, and its token offset within the shard
    shards/         Parquet: the global token offset of each shard
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    md5,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from shopsignal.llm.frames import estimate_num_partitions, small_batches, total_bytes
from shopsignal.llm.storage import (
    make_attempt_file_name,
    create_file,
    resolve_new_folder,
    open_file,
)
from shopsignal.llm.tokens import TOKEN_DTYPE, Encoder, Vocabulary
from shopsignal.llm.words import counts_to_bounds, run_start_mask, to_binary
from shopsignal.operators.arrays import to_numpy
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import with_running_aggregate
from shopsignal.sources.files import FileSystem, join_path

_INDEX_SCHEMA = "doc_id long, shard int, file string, offset long, size long, place long, n_tokens long"
_SHARD_SCHEMA = "shard int, first_token long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, size long, ids binary"

# The dictionary matters most to short documents, so it is trained on those.
_SHORT_TEXT_BYTES = 8192
_TOKENS_PER_READ = 1 << 20
_BYTES_PER_TASK = 32 << 20
# At this limit, shard size grows instead of shard count. Shards are streamed, so memory use is unaffected.
_MAX_SHARDS = 200_000


def _serialize_token_ids(
    encoder: Encoder, texts: pa.Array, id_dtype: str
) -> Iterator[tuple[slice, list[np.ndarray]]]:
    for chunk, ids, bounds in encoder.encode(texts):
        cast_ids = ids.astype(id_dtype)
        yield chunk, [cast_ids[start:end] for start, end in pairwise(bounds.tolist())]


def _train_dictionary(
    texts: DataFrame, vocabulary: Vocabulary, id_dtype: str, max_samples: int, size: int
) -> bytes:
    """Train a Zstandard dictionary on at most ``max_samples`` short texts, sampled by hash."""
    short_texts = texts.filter(octet_length("text") <= _SHORT_TEXT_BYTES)
    bucket = pmod(xxhash64("doc_id", "text"), lit(max(1, texts.count())))
    sample = (
        short_texts.filter(bucket < 2 * max_samples)
        .orderBy(bucket, "text")
        .limit(max_samples)
        .select("text")
        .toArrow()["text"]
    )
    arrays = [
        ids.tobytes()
        for _, chunk in _serialize_token_ids(Encoder(vocabulary), sample, id_dtype)
        for ids in chunk
    ]
    try:
        return zstandard.train_dictionary(size, arrays, k=256, d=6).as_bytes()
    except zstandard.ZstdError:
        return b""


def _codec_options(dictionary: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return (
        {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
    )


def write_token_store(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    shard_bytes: int = _BYTES_PER_TASK,
    dictionary_bytes: int = 64 << 10,
    dictionary_samples: int = 2000,
) -> TokenStore:
    """Tokenize the full ``text`` of every row and write the ids to a new ``folder``, ordered by ``doc_id``.

    Each shard is one file covering about ``shard_bytes`` of text. The dictionary is trained on at most
    ``dictionary_samples`` short documents; it affects only the size of the files.

    A null or empty text is stored as just the end-of-document id. Every row is stored: rows with the same id are
    ordered by the MD5 of their text, and null ids sort first. Other columns are ignored, and empty input gives
    an empty store.
    """
    spark = documents.sparkSession
    folder = resolve_new_folder(spark, folder)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )
    id_bytes = 2 if vocabulary.largest_id() < 1 << 16 else 4
    dictionary = _train_dictionary(
        texts, vocabulary, f"<u{id_bytes}", dictionary_samples, dictionary_bytes
    )
    with create_file(folder, "dictionary") as file:
        file.write(dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder, tokens_written = Encoder(vocabulary), 0
        compressor = zstandard.ZstdCompressor(
            write_checksum=True, **_codec_options(dictionary)
        )
        name = make_attempt_file_name(
            f"tokens-{first_batch['shard'][0].as_py():07d}", ".zst"
        )
        with create_file(join_path(folder, "frames"), name) as file:
            for batch in chain([first_batch], batches):
                for chunk, arrays in _serialize_token_ids(
                    encoder, batch["text"], f"<u{id_bytes}"
                ):
                    frames = list(map(compressor.compress, arrays))
                    offsets = file.tell() + counts_to_bounds(list(map(len, frames)))
                    token_offsets = tokens_written + counts_to_bounds(
                        list(map(len, arrays))
                    )
                    tokens_written = token_offsets[-1]
                    file.write(b"".join(frames))
                    keys = {
                        "doc_id": batch["doc_id"][chunk],
                        "shard": batch["shard"][chunk],
                    }
                    locations = {
                        "file": pa.repeat(name, len(frames)),
                        "offset": offsets[:-1],
                        "size": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        keys
                        | locations
                        | {
                            "place": token_offsets[:-1],
                            "n_tokens": np.diff(token_offsets),
                        }
                    )

    # Range partitioning collects sampled keys to the driver, so sort by a digest instead of the text. The last key
    # lets identical rows, whose order doesn't matter, be split across partitions.
    sort_keys = {
        "doc_id": col("doc_id"),
        "digest": md5("text"),
        "copy": spark_partition_id(),
    }
    num_shards = min(
        estimate_num_partitions(texts, total_bytes(texts), shard_bytes), _MAX_SHARDS
    )
    ordered = (
        texts.withColumns(sort_keys)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sharded = ordered.select("doc_id", "text", spark_partition_id().alias("shard"))
    with small_batches(spark):
        sharded.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(
            join_path(folder, "index")
        )

    index = spark.read.schema(_INDEX_SCHEMA).parquet(join_path(folder, "index"))
    totals = index.groupBy("shard").agg(
        F.sum("n_tokens").alias("own"), F.sum("n_tokens").alias("so_far")
    )
    totals = with_running_aggregate(totals, [], ["shard"], ["so_far"])
    totals.selectExpr("shard", "so_far - own AS first_token").write.parquet(
        join_path(folder, "shards")
    )

    digest = hashlib.sha256(dictionary).hexdigest()
    manifest = {
        "id_bytes": id_bytes,
        "end_id": vocabulary.end_id,
        "dictionary_sha256": digest,
    }
    FileSystem(spark, folder).create_text(
        join_path(folder, "manifest.json"), json.dumps(manifest)
    )
    return TokenStore(spark, folder)


class TokenStore:
    """Reader for a completed token store. Opening it fails if the dictionary doesn't match the manifest checksum."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        fs = FileSystem(spark, str(folder))
        self.folder = fs.absolute(str(folder))
        self.manifest = json.loads(
            fs.read_text(join_path(self.folder, "manifest.json"))
        )
        with open_file(self.folder, "dictionary") as file:
            self.dictionary = file.read()
        if (
            hashlib.sha256(self.dictionary).hexdigest()
            != self.manifest["dictionary_sha256"]
        ):
            raise ValueError(
                f"The dictionary in {self.folder} doesn't match its recorded hash."
            )
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(
            join_path(self.folder, "index")
        )
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(
            join_path(self.folder, "shards")
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read and decompress all documents, or only those listed in the ``doc_id`` column of ``doc_ids``.

        Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens``, the compressed frame's ``size``,
        and ``ids`` as little-endian unsigned 32-bit integers.
        """
        frames_folder = join_path(self.folder, "frames")
        dictionary = self.dictionary
        id_dtype = np.dtype(f"<u{self.manifest['id_bytes']}")

        def read_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            decompressor = zstandard.ZstdDecompressor(**_codec_options(dictionary))
            for name, entries in chain.from_iterable(map(_group_by_file, batches)):
                with open_file(frames_folder, name) as file:
                    for run in _group_adjacent_frames(entries):
                        offsets = counts_to_bounds(to_numpy(run["size"])).tolist()
                        data = memoryview(
                            file.read_at(offsets[-1], run["offset"][0].as_py())
                        )
                        arrays = [
                            decompressor.decompress(data[start:end])
                            for start, end in pairwise(offsets)
                        ]
                        counts = np.array(list(map(len, arrays))) // id_dtype.itemsize
                        ids = to_binary(
                            np.frombuffer(b"".join(arrays), id_dtype).astype(
                                TOKEN_DTYPE
                            ),
                            counts_to_bounds(counts),
                        )
                        keys = {"doc_id": run["doc_id"], "start": run["start"]}
                        yield pa.record_batch(
                            keys | {"n_tokens": counts, "size": run["size"], "ids": ids}
                        )

        selected = (
            self.index
            if doc_ids is None
            else self.index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )
        num_tasks = estimate_num_partitions(
            selected, selected.agg(F.sum("size")).first()[0] or 0, _BYTES_PER_TASK
        )
        with_start = lookup_join(selected, self._shards, "shard").withColumn(
            "start", col("first_token") + col("place")
        )
        ordered = with_start.repartitionByRange(
            num_tasks, "shard", "offset"
        ).sortWithinPartitions("shard", "offset")
        return ordered.mapInArrow(read_frames, _DOCUMENT_SCHEMA)


def _runs(
    entries: pa.RecordBatch, is_run_start: np.ndarray
) -> Iterator[pa.RecordBatch]:
    return (
        entries[start:end]
        for start, end in pairwise([*np.flatnonzero(is_run_start), len(entries)])
    )


def _group_by_file(entries: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    return (
        (run["file"][0].as_py(), run)
        for run in _runs(entries, run_start_mask(to_numpy(entries["shard"])))
    )


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group one file's index entries into contiguous runs, each fetched by a single range read of bounded size."""
    offsets, sizes, token_counts = (
        to_numpy(entries[name]) for name in ("offset", "size", "n_tokens")
    )
    is_run_start = run_start_mask(
        counts_to_bounds(token_counts)[:-1] // _TOKENS_PER_READ
    )
    is_run_start[1:] |= offsets[1:] != (offsets + sizes)[:-1]
    return _runs(entries, is_run_start)
