"""Tests for the array helpers used within tasks and for corpus-wide aggregations."""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopsignal.llm import tokens
from shopsignal.llm.blocks import DocumentBlocks, Features, PartitionConfig
from shopsignal.llm.tokens import Encoder, Vocabulary
from shopsignal.llm.words import argsort_hashes, mix, split_words
from tests.llm.corpora import reference_token_ids, words_of

FRAGMENTS = [
    *"ab É.,!'s1  \n\t\x00\x1c\x85  　́İßΣ世😀",
    "<|endoftext|>",
    "abcdefgh",
    "'ll",
    "the",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
    max_size=6,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_one_to_one(texts):
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == list(
        map(words_of, texts)
    )
    hashes = words.hashes().tolist()
    assert len(set(actual)) == len(set(hashes)) == len(set(zip(actual, hashes)))


def test_argsort_hashes_is_stable_even_when_only_low_bits_differ():
    values = np.random.default_rng(1).integers(0, 50, 500).astype(np.uint64)
    for hashes in (values, mix(values), values[:0]):
        assert (
            argsort_hashes(hashes).tolist()
            == np.argsort(hashes, kind="stable").tolist()
        )


def encode_texts(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    batches = encoder.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for _, ids, offsets in batches
        for start, end in pairwise(offsets)
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_LOOKUP_BYTES", 3000)
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 20_000)
    rng = np.random.default_rng(2)
    samples = (rng.integers(len(FRAGMENTS), size=i % 40) for i in range(4000))
    texts = [None, "", *("".join(FRAGMENTS[i] for i in indices) for indices in samples)]
    vocabulary = Vocabulary.load(name, end_id=2)
    encoder = Encoder(vocabulary)
    assert encoder._cuts_safely
    assert encode_texts(encoder, [None]) == [[2]]
    assert encode_texts(encoder, texts) == reference_token_ids(vocabulary, texts)


def test_context_dependent_tokenizer_encodes_full_texts():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    definition = json.loads(vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    vocabulary = replace(vocabulary, definition=json.dumps(definition))
    texts = ["One, two.\nThree", None, "x."]
    assert encode_texts(Encoder(vocabulary), texts) == reference_token_ids(
        vocabulary, texts
    )


@pytest.mark.parametrize("fan_out", [1024, 2])
def test_tally_returns_corpus_aggregates_at_any_tree_depth(spark, fan_out):
    rows = [(i - 100, "hot" if i % 3 == 0 else f"word{i % 70}") for i in range(300)]

    def extract_features(block, values=None):
        return Features.of(split_words(block["text"]).hashes(), values)

    def extract_id_features(block, *_):
        return extract_features(block, block["doc_id"].to_numpy())

    def lookup_aggregates(block, counts, min_ids):
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n": counts(extract_features(block)),
                "least": min_ids(extract_id_features(block)),
            }
        )

    blocks = DocumentBlocks(
        spark.createDataFrame(rows, "doc_id long, text string"),
        PartitionConfig(2700, fan_out),
    )
    counts = blocks.tally(extract_features, np.add, key_bits=40)
    actual_df = blocks.apply(
        lookup_aggregates,
        "doc_id long, n long, least long",
        counts,
        blocks.tally(extract_id_features, np.minimum, counts),
    )
    expected_counts = Counter(text for _, text in rows)
    expected_min_ids = {text: doc_id for doc_id, text in reversed(rows)}
    assert sorted(map(tuple, actual_df.collect())) == [
        (doc_id, expected_counts[text], expected_min_ids[text]) for doc_id, text in rows
    ]


def test_heavily_duplicated_row_is_distributed_across_blocks(spark):
    documents_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "'some text' AS text"
    )
    sizes_df = DocumentBlocks(documents_df, PartitionConfig(block_bytes=5000)).apply(
        lambda block: pa.table({"n": [len(block)]}), "n long"
    )
    total_rows, max_block_rows = sizes_df.selectExpr("sum(n)", "max(n)").first()
    assert total_rows == 900 and max_block_rows < 120
