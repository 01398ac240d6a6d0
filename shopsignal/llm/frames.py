"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shopsignal.llm.words import SLICE_BYTES, slice_texts

# Fixed per-row overhead, so that empty texts still count toward size estimates.
_ROW_BYTES = 64

# Less text than this doesn't justify the overhead of a separate task.
_MIN_TASK_BYTES = 1 << 18
_MAX_TASKS = 1 << 15

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20


def quoted(name: str) -> Column:
    """Return the column ``name``, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` that are not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def row_bytes(text_col: str = "text") -> Column:
    """Estimate a row's size in bytes, for sizing partitions."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + _ROW_BYTES


def total_bytes(df: DataFrame, text_col: str = "text") -> int:
    """Sum ``row_bytes`` in a single scan of the text column."""
    return df.agg(F.sum(row_bytes(text_col))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, size_bytes: int, target_bytes: int) -> int:
    """Return a partition count that averages at most ``target_bytes`` each and, given enough data, uses all cores."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1, -(-size_bytes // target_bytes), min(cores, size_bytes // _MIN_TASK_BYTES)
    )


def repartition_by_id(df: DataFrame, id_col: str, num_ids: int) -> DataFrame:
    """Assign the integer IDs in ``id_col``, all below ``num_ids``, to partitions round-robin to avoid hash collisions."""
    return df.repartitionById(min(num_ids, _MAX_TASKS), id_col)


def group_by_partition_id(df: DataFrame, id_col: str, num_ids: int) -> GroupedData:
    """Repartition and group by ``id_col``. Fresh column IDs allow cogrouping with DataFrames derived from ``df``."""
    return repartition_by_id(df.toDF(*df.columns), id_col, num_ids).groupBy(id_col)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Cap Arrow batches at a few megabytes for actions in this context. The JVM and Python both buffer them off-heap."""
    previous_limit = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, previous_limit)


def map_text_batches(
    df: DataFrame,
    func: Callable[..., list],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same names. Only ``inputs`` are serialized to Python.

    ``func`` receives slices of the inputs, sized by the bytes in the first, and returns one array per output column.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def text_fields(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in slice_texts(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(arrays, arrow_type.names).cast(arrow_type)
                for arrays in results
            ]
        )

    output_struct = arrow_udf(text_fields, output_schema).asNondeterministic()(*inputs)
    return df.select(
        *map(quoted, columns_except(df, output_schema.names)),
        inline(array(output_struct)),
    )
