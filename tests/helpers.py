"""Helpers for comparing results and building test data."""

from __future__ import annotations

import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shopsignal import schemas
from shopsignal.sources.archive import with_event_timestamp


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each archive table registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def to_pandas(rows: DataFrame | pa.Table) -> pd.DataFrame:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pandas()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, round(value, 5) if isinstance(value, float) else value)
    )


def collect_sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame, Arrow table or list as plain tuples, sorted with nulls first."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return sorted(
        map(_normalize_value, rows.to_pylist() if isinstance(rows, pa.Table) else rows),
        key=_sort_key,
    )


def _is_close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs have the same rows, including duplicates, in any order and within float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def at(text: str) -> datetime:
    """Parse ``DD HH:MM`` or ``DD HH:MM:SS`` as a datetime in January 2024."""
    return datetime.fromisoformat(f"2024-01-{text}")


def make_event(event_number: int, event_time: str = "30 12:00", **overrides) -> dict:
    """Build a raw click by ``c_00001`` on ``p_00001`` with no ingestion delay; ``overrides`` can set any column."""
    return {
        "event_id": f"e_{event_number:06d}",
        "customer_id": "c_00001",
        "session_id": "s_1",
        "event_type": "click",
        "product_id": "p_00001",
        "category": "denim",
        "event_time": str(at(event_time)),
        "duration_seconds": 0,
        "landed_at": at(event_time),
        **overrides,
    }


def raw_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.LANDED_EVENT)


def timed_events(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return with_event_timestamp(raw_events(spark, rows))
