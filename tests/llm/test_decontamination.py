"""Tests for benchmark contamination detection against a brute-force n-gram lookup."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopsignal.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    Rows,
    ascii_lower,
    bag,
    apply_random_edits,
    create_corpus_df,
    edge_case_rows,
    random_words,
)

ITEM_SCHEMA = "item_id long, text string"


def reference_contamination(rows: Rows, items: Rows) -> Counter:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = Counter()
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        results[
            doc_id,
            len(words),
            len(matched_positions),
            tuple(sorted(map(str, matched_item_ids - {None}))),
        ] += 1
    return results


@pytest.mark.parametrize("shard_bytes", [8 << 20, 4000])
def test_find_contamination_matches_brute_force(spark, shard_bytes):
    rng = random.Random(5)
    passages = [
        random_words(rng, count, vocab_size)
        for count in (1, 2, 3, 9, 10, 11, 25, 60)
        for vocab_size in (6, 3000, 3000)
    ]
    items = [
        *enumerate(map(" ".join, passages)),
        (100, None),
        (101, "?!"),
        (102, "ONE"),
        (102, "ONE"),
    ]
    items += [
        (103, " ".join(passages[-1])),
        (9, "another text"),
        (None, "w1 w1"),
        (104, "echo " * 30),
    ]
    rows = [*edge_case_rows(), (900, "echo " * 700), (901, "Another, TEXT. w1 w1")]
    rows += [(902, " ".join(passages[13][:5])), (903, " ".join(passages[13][5:]))]
    for doc_id in range(300):
        excerpt = apply_random_edits(rng, rng.choice(passages), rng.randrange(2))[
            rng.randrange(3) :
        ]
        words = (
            random_words(rng, rng.randrange(300), 5000)
            + excerpt
            + random_words(rng, rng.randrange(3))
        )
        rows.append((doc_id, rng.choice([" ", ", ", "\n_"]).join(words)))
    actual = find_contamination(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, items, ITEM_SCHEMA),
        shard_bytes=shard_bytes,
    ).collect()
    assert Counter(
        (r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in actual
    ) == reference_contamination(rows, items)
    assert all(
        sum(span.end - span.start for span in row.hits) == row.n_hit for row in actual
    )


def test_drops_only_contaminated_documents_and_handles_empty_benchmark(spark):
    documents_df = create_corpus_df(
        spark, [(1, "So, TO BE or not"), (2, "to bee"), (3, None)]
    )
    benchmark_df = spark.createDataFrame([(7, "to be")], ITEM_SCHEMA)
    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    assert decontaminated_df.columns == documents_df.columns
    assert bag(decontaminated_df, "doc_id", "N_WORDS") == Counter(
        [(2, "extra"), (3, "extra")]
    )
    assert drop_contaminated(documents_df, benchmark_df.limit(0)).count() == 3
