"""Per-task memory usage tests for family-based search."""

from __future__ import annotations

import tracemalloc

from shopsignal.operators.families import FamilyKernel, group_into_families
from shopsignal.operators.tiles import TilingConfig


def test_families_are_not_broadcast_if_kernel_peak_memory_exceeds_threshold(spark):
    tokens_expr = "array(concat('b', id % 50), concat('s', id % 7), 'price', string(id % 997), concat('c', id % 11))"
    vector_exprs = (
        f"{tokens_expr} tokens",
        "array(2, 2, 1, 1, 1) counts",
        "sqrt(11) norm",
    )
    items_df = spark.range(30_000).selectExpr("id item", *vector_exprs)
    family_table = (
        group_into_families(items_df, 30_000, TilingConfig())
        .rows.toArrow()
        .sort_by("item")
    )
    tracemalloc.start()
    try:
        FamilyKernel(family_table)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert not group_into_families(
        items_df, 30_000, TilingConfig(broadcast_bytes=peak_bytes * 3 // 4)
    ).is_small
