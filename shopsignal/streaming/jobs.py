"""Streaming jobs that write to warehouse tables with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shopsignal.operators.topk import Order, first_per_key
from shopsignal.session import default_settings, is_local, short_lived_steps
from shopsignal.sources.files import FileSystem, join_path
from shopsignal.sources.warehouse import Warehouse

# Both return the rows to write for a micro-batch. BatchMerge also takes the target table (None before its first write).
BatchTransform = Callable[[DataFrame], DataFrame]
BatchMerge = Callable[[DataFrame, DataFrame | None], DataFrame]

# A foreachBatch callback: takes a micro-batch and its batch ID.
BatchHandler = Callable[[DataFrame, int], None]

# On a cluster, state can exceed executor memory, so use RocksDB with incremental changelog checkpointing.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Events expand to 10x their on-disk size during sorts and aggregations, so the default 128 MB partition is too large.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "8m"}

_BEFORE_FIRST_BATCH = -1
_RUNNING_COUNT_COLUMN = "_rows_so_far"


class CheckpointMismatch(RuntimeError):
    """Raised when a table is out of sync with its checkpoint, so continuing would lose or duplicate rows."""

    def __init__(self, table: str) -> None:
        super().__init__(
            f"{table} or its checkpoint was changed from outside; restore it, or rebuild the table."
        )


def _state_defaults(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply defaults for unset state store settings while a stream starts."""
    one_partition_per_core = {
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism
    }
    defaults = one_partition_per_core if is_local(spark) else LARGE_STATE_SETTINGS
    return default_settings(spark, defaults)


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that maintains ``table``, resuming from the last checkpoint on each start."""

    warehouse: Warehouse
    table: str
    writer: DataStreamWriter
    after_run: Callable[[], None]

    def start(self, trigger_interval: str = "0 seconds") -> StreamingQuery:
        """Start a long-running query that polls for new input every ``trigger_interval``."""
        return self._start(processingTime=trigger_interval)

    def run(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        # File sources read their settings from this session on every batch, not from the stream's cloned session.
        with default_settings(self.warehouse.spark, _SCAN_SETTINGS):
            self._start(availableNow=True).awaitTermination()
        self.after_run()
        return self.warehouse.read(self.table)

    def follow(self, deliveries: Iterable[object]) -> DataFrame:
        """Run once after each item in ``deliveries``, simulating scheduled runs, and return the table."""
        for _ in deliveries:
            self.run()
        return self.warehouse.read(self.table)

    def _start(self, **trigger_options: object) -> StreamingQuery:
        with _state_defaults(self.warehouse.spark):
            return self.writer.trigger(**trigger_options).start()


def append_stream(
    warehouse: Warehouse, table: str, stream: DataFrame, reset: bool = False
) -> StreamJob:
    """Append a stream to a table with Spark's file sink, so the table can be used as a streaming source."""
    return StreamJob(
        warehouse,
        table,
        warehouse.stream_writer(table, stream, reset),
        partial(warehouse.attach, table),
    )


def for_each_batch(
    warehouse: Warehouse,
    tables: Sequence[str],
    stream: DataFrame,
    handler: BatchHandler,
    source: str = "",
) -> StreamJob:
    """Pass each micro-batch to ``handler``, which maintains ``tables``. A restart may replay the last batch.

    Streaming aggregations emit only updated groups. The checkpoint belongs to the first table. ``source``
    identifies the stream's input; changing it restarts the job from scratch.
    """

    def process_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with short_lived_steps():
            handler(batch, batch_id)

    def ensure_tables_initialized() -> None:
        for table in tables:
            if (
                not warehouse.exists(table)
                or warehouse.properties(table).get("source", "") != source
            ):
                if any(
                    FileSystem(warehouse.spark, checkpoint).glob(
                        join_path(checkpoint, "commits", "*")
                    )
                ):
                    raise CheckpointMismatch(table)
                process_batch_with_cleanup(
                    warehouse.spark.createDataFrame([], stream.schema),
                    _BEFORE_FIRST_BATCH,
                )

    checkpoint = warehouse.checkpoint(tables[0], source)
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return StreamJob(
        warehouse,
        tables[0],
        writer.foreachBatch(process_batch_with_cleanup),
        ensure_tables_initialized,
    )


def make_idempotent_writer(
    warehouse: Warehouse,
    table: str,
    write: Callable[..., object],
    transform: BatchTransform | None = None,
    source: str = "",
) -> BatchHandler:
    """Return a batch handler that applies an optional ``transform`` and calls ``write``, e.g. ``warehouse.append``.

    The batch ID is committed together with the rows, so a replayed batch is skipped.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        properties = warehouse.properties(table)
        is_same_source = properties.get("source") == source
        last_batch_id = properties["batch"] if is_same_source else _BEFORE_FIRST_BATCH
        if batch_id in (last_batch_id + 1, _BEFORE_FIRST_BATCH):
            write(
                table,
                transform(batch) if transform else batch,
                afresh=not is_same_source,
                source=source,
                batch=batch_id,
            )
        elif batch_id == last_batch_id:
            # Force evaluation: stateful operators only commit their state when the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            raise CheckpointMismatch(table)

    return write_batch


def make_idempotent_upserter(
    warehouse: Warehouse,
    table: str,
    keys: Sequence[str],
    merge: BatchMerge | None = None,
    source: str = "",
) -> BatchHandler:
    """Return an idempotent handler that upserts each batch, or the result of ``merge`` on it and the stored table."""

    def merge_with_stored(batch: DataFrame) -> DataFrame:
        is_same_source = warehouse.properties(table).get("source") == source
        return merge(batch, warehouse.read(table) if is_same_source else None)

    return make_idempotent_writer(
        warehouse,
        table,
        partial(warehouse.upsert, keys=keys),
        merge_with_stored if merge else None,
        source,
    )


def append_batches(
    warehouse: Warehouse, table: str, stream: DataFrame, transform: BatchTransform
) -> StreamJob:
    """Apply ``transform`` to each micro-batch and append the result to ``table``."""
    return for_each_batch(
        warehouse,
        [table],
        stream,
        make_idempotent_writer(warehouse, table, warehouse.append, transform),
    )


def upsert_batches(
    warehouse: Warehouse,
    table: str,
    stream: DataFrame,
    keys: Sequence[str],
    merge: BatchMerge | None = None,
) -> StreamJob:
    """Upsert each micro-batch into ``table`` using ``make_idempotent_upserter``."""
    return for_each_batch(
        warehouse,
        [table],
        stream,
        make_idempotent_upserter(warehouse, table, keys, merge),
    )


def with_key_counts(stream: DataFrame, key: str) -> DataFrame:
    """Add a running-count row for each non-null ``key`` in a micro-batch. Requires update output mode.

    The counts are kept in Spark's state store. Unlike ``dropDuplicates``, this partially aggregates hot keys
    before the shuffle and lets ``deduplicate_new_keys`` choose which duplicate in a batch to keep.
    """
    counts = (
        stream.dropna(subset=key)
        .groupBy(key)
        .agg(count("*").alias(_RUNNING_COUNT_COLUMN))
    )
    return stream.unionByName(counts, allowMissingColumns=True)


def deduplicate_new_keys(batch: DataFrame, key: str, prefer: Order = ()) -> DataFrame:
    """Return the ``first_per_key`` row for each previously unseen key in a materialized ``with_key_counts`` batch."""
    is_data_row = col(_RUNNING_COUNT_COLUMN).isNull()
    new_keys = (
        batch.groupBy(key)
        .agg((F.max(_RUNNING_COUNT_COLUMN) == count_if(is_data_row)).alias("is_new"))
        .filter("is_new")
    )
    deduplicated = first_per_key(
        batch.filter(is_data_row).drop(_RUNNING_COUNT_COLUMN), [key], prefer
    )
    return deduplicated.join(new_keys.select(key), key).select(*deduplicated.columns)


def union_matching_stored_rows(
    new_rows: DataFrame, stored: DataFrame | None, key: str
) -> DataFrame:
    """Union ``new_rows`` with the rows matching on ``key`` (null-safe) from a table bucketed by that key."""
    if stored is None:
        return new_rows
    stored = stored.select(*new_rows.columns)
    keys = new_rows.select(key)
    is_null = col(key).isNull()
    # A null-safe join would shuffle the table, so look up null keys separately.
    null_key_rows = stored.filter(is_null).filter(keys.filter(is_null).exists())
    return new_rows.union(
        stored.join(keys, key, "left_semi").select(*new_rows.columns)
    ).union(null_key_rows)
