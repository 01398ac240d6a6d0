"""A namespace of Parquet tables under one root folder."""

from __future__ import annotations

import hashlib
import posixpath
from collections.abc import Collection, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shopsignal.session import new_scratch_path, get_parallelism
from shopsignal.sources.files import FileSystem, join_path
from shopsignal.sources.layouts import (
    TOMBSTONE_COLUMN,
    KeyedLayout,
    Plain,
    StreamingLayout,
)
from shopsignal.sources.versions import Version, VersionedFolder

# Tiered compaction: once this many of a table's folders have the same write count, they are compacted into one.
# A million writes thus leave at most 30 folders to read, and no row is rewritten more than ten times.
MERGED_AT_ONCE = 4


class Warehouse:
    """Named tables that are updated atomically and persist across sessions.

    The file system is the source of truth: a new session needs only the same ``root``. Tables are also registered in
    Spark's catalog under ``namespace`` for SQL access. ``root`` defaults to a new folder in scratch space.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ) -> None:
        root = str(root or new_scratch_path(spark, "tables"))
        self.spark = spark
        self._files = FileSystem(spark, root)
        self._written: set[str] = set()
        self.root = self._files.absolute(root)
        self.namespace = namespace or f"shop_{_fingerprint(self.root)}"

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return self._folder(name).current() is not None

    def version(self, name: str) -> str:
        """Return the path of the table's current version, relative to the root."""
        return posixpath.join(name, posixpath.basename(self._current(name).path))

    def sink(self, name: str) -> str:
        """Return the path that ``stream_writer`` appends to, relative to the root. It changes only on reset."""
        return posixpath.join(name, _parse_layout(self._current(name).notes).sink)

    def properties(self, name: str) -> dict[str, Any]:
        """Return the table properties from the last write, or an empty dict if the table does not exist."""
        version = self._folder(name).current()
        return version.notes["properties"] if version else {}

    def checkpoint(self, name: str, source: str = "") -> str:
        """Return the checkpoint location for a stream from ``source`` that updates the table in micro-batches."""
        return join_path(self.root, name, f"_checkpoint_{_fingerprint(source)}")

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of the table. The DataFrame is unaffected by later writes."""
        return self._load(name, self._current(name))

    def read_previous(self, name: str) -> DataFrame | None:
        """Read the snapshot from before the last ``replace``, or return None if that was the first write."""
        version = self._folder(name).current(back=1)
        return self._load(name, version) if version else None

    def read_stream(self, name: str) -> DataFrame:
        """Stream the rows that a ``stream_writer`` appends to the table."""
        return self.spark.readStream.schema(_parse_schema(self._current(name))).parquet(
            join_path(self.root, self.sink(name))
        )

    def replace(
        self, name: str, rows: DataFrame, layout: Plain = Plain(), **properties: Any
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored table. ``rows`` may derive from the same table."""
        version = self._write(
            name, rows, _build_metadata(rows.schema, layout, properties), writes=0
        )
        self._register(name, version)
        return self._load(name, version)

    def rewrite(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table like ``replace``, but keep its layout and properties so that its streams can continue.

        Downstream streams must have caught up with the table first.
        """
        metadata = self._current(name).notes
        layout = _parse_layout(metadata)
        if isinstance(layout, StreamingLayout):
            layout = StreamingLayout(
                sink=layout.sink,
                settled=max([layout.settled or 0, *self._sink_files(name).values()]),
            )
        return self.replace(name, rows, layout, **metadata["properties"])

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: Plain | KeyedLayout = Plain(),
        afresh: bool = False,
        **properties: Any,
    ) -> None:
        """Append ``rows`` to the table. The first write sets the schema and ``layout``; ``afresh`` resets the table."""
        base_version = None if afresh else self._folder(name).current()
        metadata = (
            base_version.notes | {"properties": properties}
            if base_version
            else _build_metadata(rows.schema, layout, properties)
        )
        version, writes = self._write(name, rows, metadata, writes=1), 1
        while (
            len(
                parts_to_compact := [
                    part
                    for part, write_count in version.notes["parts"].items()
                    if write_count == writes
                ]
            )
            >= MERGED_AT_ONCE
        ):
            remaining_parts = {
                part: write_count
                for part, write_count in version.notes["parts"].items()
                if write_count != writes
            }
            writes *= MERGED_AT_ONCE
            version = self._write(
                name,
                self._scan(name, version, parts_to_compact),
                version.notes | {"parts": remaining_parts},
                writes,
            )
        self._register(name, version)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        afresh: bool = False,
        **properties: Any,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same ``keys``. They are appended and merged on read."""
        self.append(
            name,
            rows,
            KeyedLayout(keys, get_parallelism(self.spark)),
            afresh,
            **properties,
        )

    def stream_writer(
        self, name: str, stream_df: DataFrame, reset: bool = False
    ) -> DataStreamWriter:
        """Return a writer that appends ``stream_df`` to the table exactly once, resuming from its checkpoint.

        The table and its checkpoint share a folder, so ``reset`` always resets both.
        """
        folder = self._folder(name)
        version = folder.current()
        if (
            reset
            or version is None
            or not isinstance(_parse_layout(version.notes), StreamingLayout)
        ):
            path = self._new_path(folder)
            layout = StreamingLayout(sink=posixpath.basename(path))
            version = folder.publish(
                path,
                **_build_metadata(stream_df.schema, layout, {})
                | {"parts": {layout.sink: 0}},
            )
        self._register(name, version)
        sink_path = join_path(self.root, self.sink(name))
        options = {
            "path": sink_path,
            "checkpointLocation": join_path(sink_path, "_checkpoint"),
        }
        return stream_df.writeStream.format("parquet").options(**options)

    def attach(self, *names: str) -> None:
        """Register existing tables in a new session's catalog as ``namespace.name``."""
        for name in names:
            self._register(name, self._current(name))

    def superseded(self, name: str) -> list[str]:
        """List the folders and files that the table's current version no longer needs, for use by retention jobs."""
        version = self._current(name)
        layout = _parse_layout(version.notes)
        active_parts = set(version.notes["parts"])
        stale_sink_files = []
        if isinstance(layout, StreamingLayout) and layout.settled is not None:
            active_parts.add(layout.sink)
            stale_sink_files = [
                path
                for path, modified_ms in self._sink_files(name).items()
                if modified_ms <= layout.settled
            ]
        older_paths = (
            path for path in self._folder(name).paths() if path < version.path
        )
        return [
            path for path in older_paths if posixpath.basename(path) not in active_parts
        ] + stale_sink_files

    def expire(self, name: str) -> list[str]:
        """Delete the ``superseded`` paths written by this instance, and return the ones left in place."""
        skipped_paths = []
        for path in self.superseded(name):
            if path in self._written or posixpath.dirname(path) in self._written:
                self._files.discard(path)
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _new_path(self, folder: VersionedFolder) -> str:
        path = folder.next_path()
        self._written.add(path)
        return path

    def _sink_files(self, name: str) -> dict[str, int]:
        return self._files.modified(join_path(self.root, self.sink(name), "part-*"))

    def _folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, join_path(self.root, name))

    def _current(self, name: str) -> Version:
        version = self._folder(name).current()
        if version is None:
            raise LookupError(f"There is no table {name} under {self.root}.")
        return version

    def _entry(self, name: str) -> str:
        if not self.spark.catalog.databaseExists(self.namespace):
            statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({name}) LOCATION {path}"
            self.spark.sql(statement, name=self.namespace, path=self.root)
        return f"{self.namespace}.{name}"

    def _pattern(self, name: str, parts: Collection[str]) -> str:
        return join_path(
            self.root, name, ("{%s}" if len(parts) > 1 else "%s") % ",".join(parts)
        )

    def _write(
        self, name: str, rows: DataFrame, metadata: dict[str, Any], writes: int
    ) -> Version:
        """Write ``rows`` as a new part with write count ``writes``, and commit it with the parts in ``metadata``."""
        folder = self._folder(name)
        path = self._new_path(folder)
        _parse_layout(metadata).write(rows, self._entry(name), path)
        return folder.publish(
            path,
            **metadata
            | {"parts": metadata["parts"] | {posixpath.basename(path): writes}},
        )

    def _scan(self, name: str, version: Version, parts: Collection[str]) -> DataFrame:
        return _parse_layout(version.notes).read(
            self.spark,
            self._entry(name),
            self._pattern(name, parts),
            _parse_schema(version),
        )

    def _load(self, name: str, version: Version) -> DataFrame:
        df = self._scan(name, version, version.notes["parts"])
        return (
            df.filter(~df[TOMBSTONE_COLUMN]).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def _register(self, name: str, version: Version) -> None:
        location = self._pattern(name, version.notes["parts"])
        _parse_layout(version.notes).register(
            self.spark, self._entry(name), location, _parse_schema(version)
        )


def _build_metadata(
    schema: StructType, layout: Plain | KeyedLayout, properties: dict[str, Any]
) -> dict[str, Any]:
    return {
        "schema": schema.jsonValue(),
        "layout": asdict(layout),
        "parts": {},
        "properties": properties,
    }


def _parse_layout(metadata: dict[str, Any]) -> Plain | KeyedLayout:
    fields = metadata["layout"]
    return (
        KeyedLayout
        if "keys" in fields
        else StreamingLayout if "sink" in fields else Plain
    )(**fields)


def _parse_schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"]).toNullable()


def _fingerprint(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]
