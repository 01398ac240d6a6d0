"""Tests for MaxScore top-k search against brute-force scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shopsignal.llm.maxscore import (
    _find_competitive_hits,
    quantize_vectors,
    top_inner_products,
)
from tests.llm.corpora import create_corpus_df

SCHEMA = "vec_id long, embedding array<double>"


def run_search(spark, rows, k=5, **options):
    vectors_df = quantize_vectors(
        create_corpus_df(spark, rows, SCHEMA), "vec_id", "embedding"
    )
    return sorted(
        map(
            tuple,
            top_inner_products(
                vectors_df.filter("id % 5 = 0"), vectors_df, k, **options
            ).collect(),
        )
    )


def brute_force_search(rows, k=5):
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    hits = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = sorted(
            (-sum(map(int.__mul__, vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        hits += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("shard_bytes", [32 << 20, 10_000])
def test_top_k_matches_brute_force_with_ties_and_negative_scores(spark, shard_bytes):
    rng = np.random.default_rng(7)
    dense = rng.normal(0, 0.2, (300, 12))
    ternary = rng.integers(-1, 2, (200, 12)) / 256
    sparse = rng.exponential(1, (200, 12)) * (rng.random((200, 12)) < 0.2)
    vectors = [
        *dense.tolist(),
        *ternary.tolist(),
        *sparse.tolist(),
        *[dense[0].tolist()] * 300,
        [],
        [0.5],
        [0.0] * 12,
    ]
    rows = list(zip((rng.permutation(len(vectors)) - 50).tolist(), vectors))
    assert run_search(spark, rows, shard_bytes=shard_bytes) == brute_force_search(rows)


def test_traverses_only_essential_postings_and_probes_only_competitive_items():
    traversed_terms, probed_indices = [], []

    class PostingsSpy(np.ndarray):
        def __getitem__(self, terms):
            traversed_terms.extend(terms)
            return np.asarray(self)[terms]

        def take(self, indices):
            probed_indices.extend(indices)
            return np.asarray(self).take(indices)

        def __array_wrap__(self, result, *_):
            return np.asarray(result)

    postings = np.array([[9.0, 1, 0, 7], [1, 1, 1, 0], [0, 1, 1, 1]]).view(PostingsSpy)
    actual = _find_competitive_hits(
        np.array([[1.0, 1, 1], [0, 1, 1]]), postings, thresholds=np.array([8.0, 2])
    )
    assert [column.tolist() for column in actual] == [[0], [0], [10]]
    assert traversed_terms == [0] and {index % 4 for index in probed_indices} == {0, 3}


def test_ignores_invalid_rows_and_computes_large_scores_exactly(spark):
    valid_rows = [
        (0, [4e6, 1 / 256]),
        (1, [4e6, 3 / 256]),
        (2, [4e6, 4 / 256]),
        (5, [-1.0, 0.3]),
    ]
    invalid_vector_rows = [
        (10, None),
        (15, [1.0, None]),
        (20, [math.nan, 1.0]),
        (25, [-math.inf, 1.0]),
        (30, [1e30, 0.0]),
    ]
    duplicate_or_null_id_rows = [
        (1, [4e6, 3 / 256]),
        (5, [2.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    assert run_search(
        spark, valid_rows + invalid_vector_rows + duplicate_or_null_id_rows
    ) == brute_force_search(valid_rows)
