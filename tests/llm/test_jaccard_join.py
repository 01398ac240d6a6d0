"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shopsignal.llm.blocks import PartitionConfig
from shopsignal.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shopsignal.llm.partenum import ShingleSets, Signatures
from shopsignal.llm.words import counts_to_bounds
from tests.llm.corpora import (
    bag,
    corpus_with_duplicates,
    apply_random_edits,
    create_corpus_df,
    reference_components,
    random_words,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_sets_at_threshold_share_signature_regardless_of_frequencies(percent):
    rng = np.random.default_rng(percent)
    for union_size in [*range(1, 160), 1000, 5000] * 3:
        hashes = rng.integers(0, 1 << 64, union_size, np.uint64)
        hamming_distance = union_size * (100 - percent) // 100
        n_left_only = rng.choice(
            [0, hamming_distance // 2, rng.integers(hamming_distance + 1)]
        )
        pair = np.sort(hashes[: union_size - hamming_distance + n_left_only]), np.sort(
            hashes[n_left_only:]
        )
        signatures = Signatures(
            ShingleSets(np.concatenate(pair), counts_to_bounds(list(map(len, pair)))),
            percent,
        )
        _, inverse, counts = np.unique(
            signatures.hashes, return_inverse=True, return_counts=True
        )
        for extra_counts in (0, rng.integers(0, 4, len(counts))):
            rarest_hashes, set_indices = signatures.rarest(
                (counts + extra_counts)[inverse]
            )
            assert set(rarest_hashes[set_indices == 0]) & set(
                rarest_hashes[set_indices == 1]
            )


@pytest.mark.parametrize(
    ("similarity", "layout"),
    [
        (SimilarityConfig(), PartitionConfig()),
        (SimilarityConfig(width=2, percent=55), PartitionConfig(200_000, 3)),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, similarity, layout):
    rows = corpus_with_duplicates(seed=similarity.percent)
    actual = bag(
        find_near_duplicate_groups(create_corpus_df(spark, rows), similarity, layout),
        *COLUMNS,
    )
    assert actual == reference_components(rows, similarity.width, similarity.percent)


def test_preserves_components_when_candidate_group_spans_multiple_tasks(spark):
    rng = random.Random(3)
    original = random_words(rng, 140)
    variants = [apply_random_edits(rng, original, rng.randrange(7)) for _ in range(300)]
    variants += [apply_random_edits(rng, words, 1) for words in variants[:100]]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(999), 400), variants)
    ]
    expected = reference_components(rows)
    assert 10 < len({component_id for _, _, component_id in expected}) < 200
    assert (
        bag(
            find_near_duplicate_groups(
                create_corpus_df(spark, rows),
                layout=PartitionConfig(block_bytes=60_000),
            ),
            *COLUMNS,
        )
        == expected
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    words = [f"w{i}" for i in range(14)]
    ten_shingles, eight_shingles, seven_shingles = (
        " ".join(words[: n_shingles + 4]) for n_shingles in (10, 8, 7)
    )
    rows = [
        (3, ten_shingles),
        (2, eight_shingles.upper()),
        (1, seven_shingles),
        (1, seven_shingles),
        (4, "a b"),
        (5, None),
        (6, None),
        (None, ten_shingles),
    ]
    documents_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert bag(deduplicated_df, "doc_id", "text") == Counter(
        [(1, seven_shingles), (4, "a b"), (5, None), (6, None), (None, ten_shingles)]
    )


def test_grouping_preserves_heavily_duplicated_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(7, text)] * 300 + [(3, f"{text} more"), (9, "other")]
    actual = bag(
        find_near_duplicate_groups(
            create_corpus_df(spark, rows), layout=PartitionConfig(block_bytes=10_000)
        ),
        *COLUMNS,
    )
    assert actual == {(7, 26, 3): 300, (3, 27, 3): 1, (9, 1, 9): 1}
