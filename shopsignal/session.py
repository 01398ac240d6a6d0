"""Spark session configuration and shared scratch space for intermediate results."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import Any

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the legacy INT96 default, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Events compress well, so even a few megabytes of input are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming jobs rerun the same plans, which together generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Approximate number of event rows that one task can sort in 100 MB.
ROWS_PER_TASK = 400_000

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("owner", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("shopsignal").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@functools.cache
def _create_local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="shopsignal-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``. Only a local session may leave that setting unset."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        root = Path(_create_local_scratch_dir().name).as_uri()
    return f"{root.rstrip('/')}/shopsignal-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a new Parquet directory in shared scratch space and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    if owner := _cleanup_stack.get():
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        owner.callback(
            hadoop_path.getFileSystem(
                spark.sparkContext._jsc.hadoopConfiguration()
            ).delete,
            hadoop_path,
            True,
        )
    return spark.read.schema(rows.schema).parquet(path)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value``. The caller is responsible for checking its size.

    Outside an ``owned_by`` block, Spark releases the broadcast once no DataFrame references it.
    """
    broadcast = spark.sparkContext.broadcast(value)
    if owner := _cleanup_stack.get():
        owner.callback(broadcast.destroy)
    return broadcast


@contextmanager
def owned_by(owner: ExitStack) -> Iterator[None]:
    """Register cleanup on ``owner`` for only the resources that ``materialize`` and ``share`` create in this block."""
    token = _cleanup_stack.set(owner)
    try:
        yield
    finally:
        _cleanup_stack.reset(token)


@contextmanager
def short_lived_steps() -> Iterator[None]:
    """Release the scratch directories and broadcast variables created in this block on exit.

    Streaming jobs wrap each micro-batch in this context so that these resources do not accumulate.
    """
    with ExitStack() as owner, owned_by(owner):
        yield


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    This lets one step's tasks use the cores while another is planning or committing. If a step fails, its
    exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that uses all cores and, on a cluster, is at least the shuffle partition count."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale up the shuffle partition count to fit ``rows``, which should be cheap to count.

    With a fixed partition count, per-task sorts grow with the input until they spill. Adaptive query execution
    coalesces small partitions and splits skewed ones.
    """
    spark = rows.sparkSession
    num_partitions = rows.count() // ROWS_PER_TASK
    aqe_settings = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    }
    return default_settings(
        spark,
        (
            aqe_settings
            if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
            else {}
        ),
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is compute-heavy relative to its input size."""
    return rows.repartition(get_parallelism(rows.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are returned without a shuffle."""
    return (
        repartition_across_cores(df)
        if df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
        else df
    )
