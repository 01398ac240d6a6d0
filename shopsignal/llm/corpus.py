"""The tables in a corpus directory: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shopsignal.llm.quality import parse_site
from shopsignal.sources.files import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def document_site() -> tuple[Column, Column]:
    """Return the host and path of a document's ``source``. Without a path, use ``lang`` as the site section."""
    host, path = parse_site(col("source"))
    return host, when(path != "", path).otherwise(col("lang"))
