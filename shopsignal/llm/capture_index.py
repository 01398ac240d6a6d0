"""Index the captures of a WARC collection by URL key and time, using an external merge sort.

Tasks read archives and store their captures as sorted runs of bounded length. The runs are range-partitioned,
and each task merges the segments in its range with a loser tree. The ranges are ordered, so a URL's capture
history is contiguous in the index, although a hot URL may span several ranges.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct
from pyspark.sql.pandas.types import from_arrow_schema

from shopsignal.llm.frames import estimate_num_partitions
from shopsignal.llm.storage import open_file
from shopsignal.llm.warc import Record, list_archive_files, payload_digest, read_records
from shopsignal.llm.words import run_start_mask
from shopsignal.operators.arrays import to_numpy
from shopsignal.operators.joins import lookup_join
from shopsignal.session import materialize
from shopsignal.sources.files import FileSystem, join_path

# The first four columns are the sort key. File and offset make it unique.
_CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "file": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "stored_bytes": pa.int64(),
    }
)
_SORT_KEYS = _CAPTURE_SCHEMA.names[:4]
_RUN_SCHEMA = _CAPTURE_SCHEMA.append(pa.field("run", pa.int64())).append(
    pa.field("position", pa.int64())
)

# The capture groups are scheme, host, port, path and query. User info and fragment are ignored.
_URL_PATTERN = re.compile(
    r"(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.DOTALL,
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}
_CAPTURE_TYPES = ("response", "revisit")
_PAGE_FIELDS = ("warc-page-id", "warc-refers-to-page-id")


def url_key(url: str) -> str:
    """A URL in sort-friendly form: ``https://www.Shop.example/a/?y=2&x=1#top`` gives ``example,shop)/a?x=1&y=2``."""
    scheme, host, port, path, query = _URL_PATTERN.fullmatch(
        url.strip().lower()
    ).groups("")
    labels = re.sub(r"^www\d*\.", "", host).strip(".").split(".")
    port = f":{port}" if port not in ("", _DEFAULT_PORTS.get(scheme)) else ""
    query = "?" + "&".join(sorted(query.split("&"))) if query else ""
    return f"{','.join(reversed(labels))}{port}){path.rstrip('/') or '/'}{query}"


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree, using one comparison per level for each item.

    Each internal node stores the run that lost the comparison there. After the winning run yields an item, its
    next item only needs to be compared along the path from its leaf to the root.
    """
    iterators = list(map(iter, runs))
    heads = [next(iterator, None) for iterator in iterators]
    num_runs = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )
    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = (winner + num_runs) // 2
        while node:
            if sorts_before(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _parse_capture(file: str, record: Record) -> tuple:
    fields = record.fields
    url = fields["warc-target-uri"]
    captured_at = datetime.fromisoformat(fields["warc-date"])
    page_id, refers_to = (
        int(fields[name]) if name in fields else None for name in _PAGE_FIELDS
    )
    locator = url_key(url), captured_at, file, record.offset, record.size
    return (
        *locator,
        url,
        page_id,
        fields["warc-type"],
        refers_to,
        payload_digest(record),
        len(record.payload),
    )


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's run segments and recompute ``position``. Each segment must be contiguous in the input."""
    if not (batches := list(batches)):
        return
    segments = pa.Table.from_batches(batches).combine_chunks()
    keys = list(
        zip(
            *(to_numpy(segments[name]).tolist() for name in _SORT_KEYS),
            range(len(segments)),
        )
    )
    is_run_start = run_start_mask(to_numpy(segments["file"])) | run_start_mask(
        to_numpy(segments["run"])
    )
    runs = [
        keys[start:end]
        for start, end in pairwise([*np.flatnonzero(is_run_start), len(segments)])
    ]
    merged = segments.take([key[-1] for key in merge_runs(runs)])
    yield from merged.drop_columns("position").append_column(
        "position", [np.arange(len(merged))]
    ).to_batches()


def build_capture_index(
    spark: SparkSession, collection_dir: str, run_length: int = 100_000
) -> DataFrame:
    """Index the archives in ``collection_dir``, write the result to its ``index`` directory, and return it.

    Each response or revisit has one row with its ``url_key``, ``captured_at``, location (``file``, ``offset``,
    ``size``) and content metadata. ``range`` and ``position`` define the global order, which the index files
    also follow. Ties on key and time are broken by file and offset. Runs, and ranges on average, hold at most
    ``run_length`` captures. The index is empty if there are no archives.
    """
    collection_dir = FileSystem(spark, str(collection_dir)).absolute(
        str(collection_dir)
    )

    def build_sorted_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for name in (name for batch in batches for name in batch["file"].to_pylist()):
            with pa.BufferedInputStream(
                open_file(join_path(collection_dir, "archives"), name), 1 << 22
            ) as file:
                records = (
                    record
                    for record in read_records(file)
                    if record.fields["warc-type"] in _CAPTURE_TYPES
                )
                captures = (_parse_capture(name, record) for record in records)
                for run_id, run in enumerate(
                    iter(lambda: sorted(islice(captures, run_length)), [])
                ):
                    yield pa.record_batch(
                        [*zip(*run), [run_id] * len(run), range(len(run))], _RUN_SCHEMA
                    )

    files = list_archive_files(spark, collection_dir)
    num_files, size_bytes = files.agg(count("*"), F.sum("size")).first()
    runs = materialize(
        files.repartitionByRange(max(1, num_files), "file").mapInArrow(
            build_sorted_runs, from_arrow_schema(_RUN_SCHEMA)
        )
    )
    num_ranges = max(
        -(-runs.count() // run_length),
        estimate_num_partitions(runs, size_bytes or 0, size_bytes or 1),
    )
    segments = runs.repartitionByRange(num_ranges, *_SORT_KEYS).sortWithinPartitions(
        "file", "run", "position"
    )
    merged = segments.mapInArrow(_merge_range, runs.schema)
    merged = merged.select(
        spark_partition_id().alias("range"), "position", *_CAPTURE_SCHEMA.names
    )
    merged.write.parquet(join_path(collection_dir, "index"))
    return spark.read.schema(merged.schema).parquet(join_path(collection_dir, "index"))


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Add the location of each capture's full payload: ``payload_file``, ``payload_offset``, ``payload_bytes``.

    A revisit resolves to a response with the same payload digest. The columns are null if there is no match.
    """
    payload_location = struct("file", "offset", "stored_bytes")
    is_response = col("record_type") == "response"
    responses = (
        index.where(is_response)
        .groupBy("payload_digest")
        .agg(F.min(payload_location).alias("stored"))
    )
    revisits = lookup_join(index.where(~is_response), responses, "payload_digest")
    captures = (
        index.where(is_response)
        .withColumn("stored", payload_location)
        .unionByName(revisits)
    )
    payload_exprs = (
        "stored.file AS payload_file",
        "stored.offset AS payload_offset",
        "stored.stored_bytes AS payload_bytes",
    )
    return captures.selectExpr(*index.columns, *payload_exprs)


def capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return captures with the same URL key as ``url``, oldest first. The sorted index enables file skipping."""
    return index.where(col("url_key") == url_key(url)).orderBy("range", "position")
