"""Test connected components, PageRank and co-browsing against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from shopsignal.merchandising import cobrowsing, queries, sql
from shopsignal.operators import components
from shopsignal.operators.joins import count_shared_elements
from shopsignal.sources.archive import Archive
from tests.helpers import assert_same_rows, run_sql, settings


def test_connected_components_of_chain_and_star_with_small_edge_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "_EDGES_PER_MERGE", 1)
    node_ids = [f"n{i:04d}" for i in random.Random(2).sample(range(900), 900)]
    chain = node_ids[:600]
    star = node_ids[600:890]
    isolated = node_ids[890:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (isolated[0], isolated[0]),
        tuple(chain[1::-1]),
    ]
    random.Random(3).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 1}):
        nodes = spark.createDataFrame([(node,) for node in node_ids], "id string")
        groups = components.label_groups(
            nodes, spark.createDataFrame(edges, "a string, b string")
        )
    expected_groups = [chain, star, *([node] for node in isolated)]
    assert_same_rows(
        groups,
        [(node, min(group), len(group)) for group in expected_groups for node in group],
    )


def reference_pagerank(
    nodes: list, edges: list[tuple], damping: float = 0.85
) -> pd.Series:
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target in edges:
        weights[node_index[source], node_index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return pd.Series(
        np.linalg.solve(np.eye(len(nodes)) - damped_transitions.T, teleport), nodes
    )


@pytest.mark.parametrize(
    ("short_session", "listed"), [(1, 10_000), (6, 10_000), (6, 20)]
)
def test_cobrowsing_does_not_truncate_long_sessions(
    spark, data_dir, monkeypatch, short_session, listed
):
    monkeypatch.setattr(cobrowsing, "MAX_LISTED_SESSIONS", listed)
    actual = cobrowsing.cobrowsed_products(
        Archive(spark, data_dir).raw_events(), short_session=short_session
    )
    assert_same_rows(actual, run_sql(data_dir, sql.COBROWSED_PRODUCTS))


def test_count_shared_elements(spark):
    sets = {
        "big": range(100),
        "even": range(0, 10, 2),
        "few": [0, 1, 200],
        "apart": [300],
    }
    members = spark.createDataFrame(
        [(name, n) for name in sets for n in sets[name]], "owner string, element int"
    )
    pairs = spark.createDataFrame(
        [("big", "even"), ("few", "big"), ("apart", "big")], "left string, right string"
    )
    assert_same_rows(
        count_shared_elements(pairs, members), [("big", "even", 5), ("few", "big", 2)]
    )
