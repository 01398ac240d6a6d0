"""Atomically replace a folder's contents using versioned subfolders.

Overwriting in place deletes the old files first, so a failed job would leave nothing to read. Instead each
write goes to a new numbered subfolder, and a commit marker written last makes it the current version.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import islice
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shopsignal.sources.files import FileSystem, join_path

_COMMIT_MARKER = "_published.json"
_VERSION_DIGITS = 8
_VERSION_GLOB = "v" + "[0-9]" * _VERSION_DIGITS


class Version(NamedTuple):
    """The path of a committed version, with its commit metadata in ``notes``."""

    path: str
    notes: dict[str, Any]


class VersionedFolder:
    """Numbered versions under ``root``. Not safe for concurrent writers. Old versions are retained until expired."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root)
        self._files = FileSystem(spark, self.root)

    def paths(self) -> Iterator[str]:
        """Return all version paths, newest first, including abandoned and in-progress writes."""
        return self._files.glob(join_path(self.root, _VERSION_GLOB), reverse=True)

    def next_path(self) -> str:
        """Return an unused path with the next version number."""
        version_number = int(next(self.paths(), "0")[-_VERSION_DIGITS:]) + 1
        return join_path(self.root, f"v{version_number:0{_VERSION_DIGITS}d}")

    def publish(self, path: str, **metadata: Any) -> Version:
        """Commit the fully written subfolder ``path`` as the current version."""
        self._files.create_text(join_path(path, _COMMIT_MARKER), json.dumps(metadata))
        return Version(path, metadata)

    def current(self, back: int = 0) -> Version | None:
        """Return the latest committed version, or the one ``back`` commits earlier; None if it does not exist."""
        committed_paths = (
            path
            for path in self.paths()
            if self._files.exists(join_path(path, _COMMIT_MARKER))
        )
        path = next(islice(committed_paths, back, None), None)
        return (
            Version(
                path, json.loads(self._files.read_text(join_path(path, _COMMIT_MARKER)))
            )
            if path
            else None
        )
