"""Read and write web pages as WARC 1.1 archives, with one gzip member per record and deduplicated payloads.

archives/*.warc.gz   the WARC records
files/               Parquet: a manifest with the name and size of every completed archive
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    replace,
    sha1,
    timestamp_add,
    unix_seconds,
    when,
)

from shopsignal.llm.storage import (
    make_attempt_file_name,
    create_file,
    resolve_new_folder,
)
from shopsignal.llm.words import slice_texts
from shopsignal.operators.joins import lookup_join
from shopsignal.session import materialize
from shopsignal.sources.files import join_path

_MANIFEST_SCHEMA = "file string, size long"
_END_OF_HEADERS = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14
_URI_SAFE = "".join(map(chr, range(0x21, 0x7F)))
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_BROADCAST_PAYLOADS = 500_000


class Record(NamedTuple):
    """A parsed WARC record: its gzip member's offset and size, its headers (names lowercased) and its HTTP body."""

    offset: int
    size: int
    fields: dict[str, str]
    payload: bytes


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so that a revisit can reference its response without a lookup."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize(page: dict) -> bytes:
    payload = page["payload"]
    digest = page["digest"]
    original_id = page["refers_to"]
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_header + _END_OF_HEADERS + (payload if original_id is None else b"")
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"] or b"about:blank", safe=_URI_SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if original_id is not None:
        reference = {
            "WARC-Refers-To": _record_id(original_id, digest),
            "WARC-Refers-To-Page-ID": original_id,
        }
        fields |= {"WARC-Profile": _REVISIT_PROFILE, **reference}
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _END_OF_HEADERS, block, _END_OF_HEADERS])


def _parse(offset: int, size: int, record: bytes) -> Record:
    header, _, rest = record.partition(_END_OF_HEADERS)
    version, *lines = header.decode(errors="replace").split("\r\n")
    fields = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    if (
        not version.startswith("WARC/")
        or rest[int(fields["content-length"]) :] != _END_OF_HEADERS
    ):
        raise ValueError(f"The gzip member at byte {offset} isn't one WARC record.")
    return Record(
        offset,
        size,
        fields,
        rest[: -len(_END_OF_HEADERS)].partition(_END_OF_HEADERS)[2],
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream records one at a time from the current position of ``file``. A corrupt archive raises an error."""
    offset, buffer = 0, b""
    while buffer := buffer or file.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = [decompressor.decompress(buffer)]
        size = len(buffer)
        while not decompressor.eof:
            if not (buffer := file.read(_READ_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at byte {offset}."
                )
            chunks.append(decompressor.decompress(buffer))
            size += len(buffer)
        buffer = decompressor.unused_data
        size -= len(buffer)
        yield _parse(offset, size, b"".join(chunks))
        offset += size


def payload_digest(record: Record) -> str:
    """Return the payload's SHA-1 hex digest: computed for a response, or read from the header for a revisit."""
    if record.fields["warc-type"] == "revisit":
        return record.fields["warc-payload-digest"].removeprefix("sha1:")
    return hashlib.sha1(record.payload, usedforsecurity=False).hexdigest()


def _with_refers_to(records: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``: the largest page id with the same payload, or null if that is the row's own id."""
    candidates = records.filter(length("payload") >= min_revisit_bytes)
    digest_stats = candidates.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("n")
    )
    originals = materialize(digest_stats.filter("n > 1").drop("n"))
    if originals.count() <= _MAX_BROADCAST_PAYLOADS:
        originals = broadcast(originals)
    is_duplicate = ~col("page_id").eqNullSafe(col("original"))
    return lookup_join(records, originals, "digest").withColumn(
        "refers_to", when(is_duplicate, col("original"))
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> None:
    """Write each row's ``page_id``, ``url`` and full ``html`` as a WARC record in a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response record, and the others become revisit records that refer to it. Pages are shuffled only if there
    are too many duplicated payloads for a broadcast join.

    Null ``html`` becomes an empty payload, a null or empty URL becomes ``about:blank``, and a null timestamp
    becomes the Unix epoch. Null ids sort first. Every row is written, so rows tied for the largest id are all
    responses. Other columns are ignored, and empty input produces no archives.
    """
    folder = resolve_new_folder(pages.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for chunk in slice_texts(batch["payload"])
            for row in batch[chunk].to_pylist()
        )
        for first_row in rows:
            name = make_attempt_file_name(
                f"pages-{TaskContext.get().partitionId():07d}", ".warc.gz"
            )
            with create_file(join_path(folder, "archives"), name) as file:
                size = 0
                for page in chain([first_row], rows):
                    size += file.write(
                        zlib.compress(_serialize(page), compression_level, _GZIP_WBITS)
                    )
                    if size >= archive_bytes:
                        break
            yield pa.record_batch({"file": [name], "size": [size]})

    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    epoch_seconds = coalesce(unix_seconds(captured_at), lit(0))
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    records = pages.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").cast("binary").alias("url"),
        concat(
            replace(utc_timestamp.cast("string"), lit(" "), lit("T")), lit("Z")
        ).alias("date"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    _with_refers_to(records, min_revisit_bytes).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(join_path(folder, "files"))


def list_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file`` name (under ``archives``) and ``size`` of each archive completed by ``write_archives``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(join_path(folder, "files"))
