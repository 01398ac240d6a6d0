"""Export folders for downstream systems, each containing only the latest export."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from shopsignal.sources.files import FileSystem, escape_glob, join_path
from shopsignal.sources.versions import VersionedFolder

HISTORY_SUFFIX = ".history"
_EXPORT_MARKER = "_EXPORTED"


def replace_export(
    spark: SparkSession, folder: str, write_fn: Callable[[str], None]
) -> str:
    """Replace the contents of ``folder`` with the files ``write_fn`` writes to a staging path, and return ``folder``.

    Files are staged in ``<folder>.history`` and renamed into place when complete, so a failed write leaves the
    current export intact. The previous export is moved to the history folder, where consumers won't read it.
    Raises ``FileExistsError`` if ``folder`` is neither empty nor a previous export.
    """
    folder = str(folder).rstrip("/")
    fs = FileSystem(spark, folder)
    history = VersionedFolder(spark, folder + HISTORY_SUFFIX)
    if any(fs.glob(join_path(escape_glob(folder), "*"))) and not fs.exists(
        join_path(folder, _EXPORT_MARKER)
    ):
        raise FileExistsError(
            f"{folder} holds something other than an earlier export; name another folder."
        )
    staging_dir = history.next_path()
    write_fn(staging_dir)
    fs.create_text(join_path(staging_dir, _EXPORT_MARKER), "")
    if fs.exists(folder):
        fs.move(folder, history.next_path())
    fs.move(staging_dir, folder)
    return folder
