"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shopsignal.llm.blocks import PartitionConfig
from shopsignal.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpora import (
    Rows,
    corpus_with_duplicates,
    create_corpus_df,
    random_words,
    words_of,
)


def reference_dedup(rows: Rows, window: int) -> Counter:
    tokenized_docs = [(doc_id, words_of(text)) for doc_id, text in rows]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(
        entry for entry in tokenized_docs if entry[0] is not None
    ):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = Counter()
    for doc_id, words in tokenized_docs:
        starts = range(0 if doc_id is None else len(words) - window + 1)
        removed_positions = {
            start + offset
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            for offset in range(window)
        }
        results[
            doc_id,
            len(words),
            len(removed_positions),
            " ".join(
                word for pos, word in enumerate(words) if pos not in removed_positions
            ),
        ] += 1
    return results


def run_dedup(
    spark, rows: Rows, window: int = 13, layout: PartitionConfig = PartitionConfig()
) -> Counter:
    deduplicated_rows = remove_repeated_passages(
        create_corpus_df(spark, rows), window, layout
    ).collect()
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in deduplicated_rows
    )


def test_difference_cover_is_complete_and_within_size_bound():
    assert difference_cover(7) == [0, 1, 3]
    for period in range(1, 70):
        cover = difference_cover(period)
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
        assert len(cover) <= 2 * period**0.5


@pytest.mark.parametrize(
    ("window", "layout"),
    [
        (13, PartitionConfig()),
        (13, PartitionConfig(200_000, 3)),
        (1, PartitionConfig()),
        (30, PartitionConfig()),
    ],
)
def test_dedup_matches_brute_force(spark, window, layout):
    rows = corpus_with_duplicates(seed=window)
    assert run_dedup(spark, rows, window, layout) == reference_dedup(rows, window)


def test_removes_window_length_duplicates_at_all_offsets_and_ignores_shorter_matches(
    spark,
):
    rng, rows = random.Random(4), []
    for length in (12, 13):
        for offsets in ((left, right) for left in range(7) for right in range(7)):
            passage = random_words(rng, length, 10**9)
            for offset in offsets:
                rows.append(
                    (len(rows), " ".join(random_words(rng, offset, 10**9) + passage))
                )
    actual = run_dedup(spark, rows)
    assert actual == reference_dedup(rows, 13)
    assert Counter(n_removed for _, _, n_removed, _ in actual) == {0: 147, 13: 49}


def test_preserves_remaining_whitespace_and_passthrough_columns(spark):
    texts = [
        "a b c",
        " x\n a b\tc  y\n",
        "w\n\na b c\n",
        "a b c a b c",
        "a b c",
        "z z z z z",
        None,
    ]
    deduplicated_rows = (
        remove_repeated_passages(
            create_corpus_df(spark, list(enumerate(texts))), window=3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduplicated_rows] == [
        "a b c",
        " x\n y\n",
        "w",
        "",
        "",
        "z z z z z",
        None,
    ]
    assert [list(map(tuple, row.removed)) for row in deduplicated_rows] == [
        [],
        [(1, 4)],
        [(1, 4)],
        [(0, 6)],
        [(0, 3)],
        [],
        [],
    ]
    assert {(row["block"], row["odd.`name"]) for row in deduplicated_rows} == {
        ("extra", "extra")
    }
    assert "N_WORDS" not in deduplicated_rows[0]
