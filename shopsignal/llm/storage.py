"""Binary files on a shared file system, written and read inside tasks through ``pyarrow.fs``."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from shopsignal.sources.files import FileSystem, join_path


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of ``folder``, so all executors resolve the same path. It must not exist yet."""
    filesystem = FileSystem(spark, str(folder))
    if filesystem.exists(str(folder)):
        raise FileExistsError(f"{folder} exists already; name a new folder.")
    return filesystem.absolute(str(folder))


def make_attempt_file_name(stem: str, suffix: str) -> str:
    """Generate a file name unique to this task attempt.

    Only files listed in a committed index are read, so orphaned files from a lost executor are ignored.
    """
    return f"{stem}-{uuid.uuid4().hex[:12]}{suffix}"


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe=":/@")
    )


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing, without compression."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        join_path(path, name), compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(folder)
    return filesystem.open_input_file(join_path(path, name))
