"""File and path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.streaming import DataStreamReader

_GLOB_CHARACTER = r"[\\*?\[\]{}]"


def join_path(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob characters so that ``path`` is matched literally."""
    return re.sub(_GLOB_CHARACTER, r"\\\g<0>", path)


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that processes every file exactly once.

    ``maxFileAge`` stops Spark from skipping files copied in with an old modification time. ``recursiveFileLookup``
    lists each path once; without it, a glob character in one file name makes Spark list the batch's other files twice.
    """
    return spark.readStream.options(maxFileAge="36500d", recursiveFileLookup=True)


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in ``text``, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def source_file_name() -> Column:
    """Return the base name of each row's source file."""
    return percent_decode(col("_metadata.file_name"))


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._system: JavaObject = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def glob(self, pattern: str, reverse: bool = False) -> Iterator[str]:
        """Yield the files and folders that match ``pattern``, sorted by name."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        for index in sorted(range(len(statuses)), reverse=reverse):
            yield statuses[index].getPath().toString()

    def modified(self, pattern: str) -> dict[str, int]:
        """Map each file that matches ``pattern`` to its modification time in Unix milliseconds."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def discard(self, path: str) -> None:
        """Recursively delete a file or folder. Use only for paths created by this run."""
        if not self._system.delete(self._path(path), True) and self.exists(path):
            raise OSError(f"Could not remove {path}.")

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        destination = self._path(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination) or not self._system.rename(
            self._path(source), destination
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
