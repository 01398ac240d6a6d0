"""Skew-tolerant running aggregates, row numbers, lead values and as-of joins.

A standard window sends all rows for a key to one task. These operators first range-partition by key and sort
order, which splits a hot key across consecutive partitions (*slices*). Windows run within each slice, and
state is carried across slice boundaries through a table with at most one row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lead,
    least,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from shopsignal.operators.topk import Order
from shopsignal.session import materialize

_KEY = "_key"
_SLICE = "_slice"
_BORDER = "_border"
_IS_PROBE = "_is_probe"


class Aggregator(NamedTuple):
    """An aggregate function that ignores nulls, paired with a function that merges two partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = Aggregator(F.sum, lambda a, b: coalesce(a + b, a, b))
MIN = Aggregator(F.min, least)
MAX = Aggregator(F.max, greatest)


def _range_partition(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    # Range bounds are sampled, so materialize the partition ids to keep them stable when reused.
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    return materialize(partitioned).withColumn(
        _KEY, struct(*keys) if keys else col(_SLICE) >= 0
    )


def _get_boundary_rows(partitioned: DataFrame) -> DataFrame:
    """Return all rows whose key is the last in some slice. Only these keys can continue into the next slice."""
    last_keys = partitioned.groupBy(_SLICE).agg(F.max(_KEY).alias(_KEY))
    return partitioned.join(broadcast(last_keys), _KEY, "left_semi")


def _join_boundary_values(partitioned: DataFrame, boundaries: DataFrame) -> DataFrame:
    # Safe to broadcast: at most one key spans each boundary, so there are fewer rows than shuffle partitions.
    return partitioned.join(
        broadcast(boundaries.select(_KEY, _SLICE, _BORDER)), [_KEY, _SLICE], "left"
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    agg: Aggregator = SUM,
) -> DataFrame:
    """Replace each of ``columns`` with its running aggregate per key, including the current row.

    ``order`` should be unique within a key, since tied rows stay in the same slice. If ``keys`` is empty, the
    aggregate runs over all rows.
    """
    partitioned = _range_partition(df, keys, order)
    prior_slices = (
        Window.partitionBy(_KEY)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = struct(
        *(agg.aggregate(name).over(prior_slices).alias(name) for name in columns)
    )
    boundaries = (
        _get_boundary_rows(partitioned)
        .groupBy(_KEY, _SLICE)
        .agg(*(agg.aggregate(name).alias(name) for name in columns))
        .withColumn(_BORDER, when(count("*").over(prior_slices) > 0, prior_totals))
        .filter(col(_BORDER).isNotNull())
    )
    slice_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: agg.combine(col(_BORDER)[name], agg.aggregate(name).over(slice_window))
        for name in columns
    }
    return (
        _join_boundary_values(partitioned, boundaries)
        .withColumns(totals)
        .select(*df.columns)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, without requiring a key's rows to fit in one task."""
    return with_running_aggregate(
        df.withColumn(output_col, lit(1)), keys, order, [output_col]
    )


def with_lead(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the next value of ``column`` for the same key, or null for the key's last row.

    ``order`` is ascending and must be unique within a key.
    """
    partitioned = _range_partition(df, keys, order)
    boundaries = (
        _get_boundary_rows(partitioned)
        .groupBy(_KEY, _SLICE)
        .agg(min_by(struct(column), struct(*order)).alias(_BORDER))
        .withColumn(
            _BORDER, lead(_BORDER).over(Window.partitionBy(_KEY).orderBy(_SLICE))
        )
        .filter(col(_BORDER).isNotNull())
    )
    next_in_slice = lead(struct(column)).over(
        Window.partitionBy(*keys, _SLICE).orderBy(*order)
    )
    next_value = coalesce(next_in_slice, col(_BORDER))[column]
    return _join_boundary_values(partitioned, boundaries).select(
        *df.columns, next_value.alias(output_col)
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time: str,
    agg: Aggregator = SUM,
    ahead: bool = False,
) -> DataFrame:
    """Join each probe row to the aggregate of its key's facts at or before its ``time``, or null if there are none.

    If ``ahead`` is true, use the facts at or after that time instead. Every column of ``facts`` other than ``keys``
    and ``time`` is aggregated, and key matching is null-safe. Probes and facts are unioned into one timeline, which
    avoids joining probes to individual fact rows.
    """
    measures = [name for name in facts.columns if name not in (*keys, time)]
    labels = [name for name in probes.columns if name not in (*keys, time)]
    facts_by_time = facts.groupBy(*keys, time).agg(
        *(agg.aggregate(name).alias(name) for name in measures)
    )
    timeline = probes.withColumn(_IS_PROBE, lit(True)).unionByName(
        facts_by_time.withColumn(_IS_PROBE, lit(False)), allowMissingColumns=True
    )
    totals = with_running_aggregate(
        timeline,
        keys,
        [desc(time) if ahead else time, _IS_PROBE, *labels],
        measures,
        agg,
    )
    return totals.filter(_IS_PROBE).select(*probes.columns, *measures)
