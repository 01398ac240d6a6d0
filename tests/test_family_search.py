"""Tests for sparse search over near-duplicate items."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from shopsignal.operators import families, sparse_search
from shopsignal.operators.sparse_search import sparse_topk
from shopsignal.operators.tiles import TilingConfig
from tests.helpers import assert_same_rows

WORDS = [f"w{i}" for i in range(9)]
NUMBERS = [str(i) for i in range(14)]
TILINGS = {
    "broadcast": TilingConfig(scan_items=0),
    "tiled": TilingConfig(scan_items=0, broadcast_bytes=0, tile_bytes=40_000),
}


def length(bag):
    return math.sqrt(sum(count * count for count in bag.values()))


def create_sparse_vectors(spark, bags, id_col):
    rows = [
        (i, list(bag), list(bag.values()), length(bag)) for i, bag in enumerate(bags)
    ]
    return spark.createDataFrame(
        rows, f"{id_col} int, tokens array<string>, counts array<int>, norm double"
    )


def brute_force_search(queries, items, k):
    for query_id, query_bag in enumerate(queries):
        dot_products = [
            sum(count * bag[token] for token, count in query_bag.items())
            for bag in items
        ]
        scores = [
            round(dot / (length(query_bag) * length(bag)), 6) if dot else 0.0
            for dot, bag in zip(dot_products, items)
        ]
        top_k = sorted(range(len(items)), key=scores.__getitem__, reverse=True)[:k]
        yield from (
            (query_id, rank, item_id, scores[item_id])
            for rank, item_id in enumerate(top_k, 1)
        )


@pytest.mark.parametrize("tiling", TILINGS.values(), ids=TILINGS)
def test_family_search_matches_brute_force_without_scanning_cells(
    spark, monkeypatch, tiling
):
    rng = random.Random(0)
    items = [
        Counter([*rng.sample(WORDS, 2) * 2, "price", *rng.choices(NUMBERS, k=2)])
        for _ in range(1500)
    ]
    items[3] = Counter()
    queries = [
        Counter(rng.choices([*WORDS, *NUMBERS, "price", "unknown"], k=i % 9))
        for i in range(150)
    ]
    queries.append(Counter({"w1": 30_000_001, "7": 30_000_000}))
    monkeypatch.setattr(families, "_FAMILY_BYTES", 1000)
    monkeypatch.delattr(sparse_search, "_contenders")
    hits_df = sparse_topk(
        create_sparse_vectors(spark, queries, "query"),
        create_sparse_vectors(spark, items, "item"),
        7,
        tiling,
    )
    assert_same_rows(hits_df, list(brute_force_search(queries, items, 7)))


@pytest.mark.parametrize("bag", [Counter(), Counter(w1=2)], ids=["empty", "equal"])
def test_returns_all_duplicates_when_fewer_than_k(spark, monkeypatch, bag):
    queries = [Counter(), Counter(w1=1, w2=1)]
    items = [bag] * 4
    monkeypatch.delattr(sparse_search, "_contenders")
    hits_df = sparse_topk(
        create_sparse_vectors(spark, queries, "query"),
        create_sparse_vectors(spark, items, "item"),
        7,
        TilingConfig(scan_items=0),
    )
    assert_same_rows(hits_df, list(brute_force_search(queries, items, 7)))
