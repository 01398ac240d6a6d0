"""Select the top N rows per key.

Spark applies a limit on ``row_number`` within each input partition before the shuffle, so a hot key shuffles
only ``n`` rows per partition. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

Order = Sequence[Column | str]


def ascending(columns: Iterable[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for ``columns``."""
    return [asc_nulls_last(name) for name in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with a 1-based row number in ``position_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(position_col, row_number).filter(col(position_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], prefer: Order = ()) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row in ``prefer`` order.

    Ties are broken by the non-key columns in ascending order, so the result is deterministic.
    """
    order = [*prefer, *ascending(name for name in df.columns if name not in keys)]
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def collect_by_position(value: Column) -> Column:
    """Return an aggregate that collects ``value`` from ``top_per_key`` rows into an array ordered by position."""
    return sort_array(collect_list(struct("position", value.alias("value"))))["value"]


def collect_ranked(
    ranked: DataFrame, key: str, fields: Sequence[str], output_col: str
) -> DataFrame:
    """Group ``top_per_key`` rows by ``key``, collecting ``fields`` into an array of structs ordered by position."""
    return ranked.groupBy(key).agg(
        collect_by_position(struct(*fields)).alias(output_col)
    )


def argmax_label(label_col: str, value_col: str) -> Column:
    """Return an aggregate that selects the highest value and its label as a struct. Ties go to the smallest label.

    Rows where either column is null are ignored. The result is null if no rows remain.
    """
    entry = struct((-col(value_col)).alias("deficit"), label_col, value_col)
    return F.min(when(col(label_col).isNotNull() & col(value_col).isNotNull(), entry))
