"""Row counts and samples for sanity-checking a table after a write."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from shopsignal.operators.topk import Order

log = logging.getLogger(__name__)


def row_count(df: DataFrame, key: str | None = None) -> DataFrame:
    """Return one row with ``row_count`` and, if ``key`` is given, its distinct non-null count as ``distinct_ids``."""
    distinct_aggs = [count_distinct(key).alias("distinct_ids")] if key else []
    return df.agg(F.count("*").alias("row_count"), *distinct_aggs)


def preview(df: DataFrame, n: int = 5, order_by: Order = ()) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def log_row_count(name: str, df: DataFrame) -> int:
    """Log and return the number of rows."""
    count = row_count(df).first()["row_count"]
    log.info("%s holds %d rows", name, count)
    return count


def log_sample_rows(name: str, df: DataFrame, n: int = 5) -> None:
    """Log ``n`` arbitrary rows."""
    for row in preview(df, n).collect():
        log.info("%s: %s", name, row.asDict())
