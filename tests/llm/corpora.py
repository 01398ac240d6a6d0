"""Synthetic corpora and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shopsignal.llm.tokens import Vocabulary

Rows = list[tuple[int | None, str | None]]

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = [
    "block",
    "digest",
    "N_WORDS",
    "score",
    "keep",
    "host",
    "document",
    "length",
    "shard",
    "odd.`name",
]


def random_words(rng: random.Random, count: int, vocab_size: int = 3000) -> list[str]:
    """Generate random words that vary in length, case and script."""
    stems = ["w", "Wé", "longer-word-", "Ж"]
    return [
        f"{stems[word_id % 4]}{word_id}"
        for word_id in (rng.randrange(vocab_size) for _ in range(count))
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def edge_case_rows(first_id: int = 10_000) -> Rows:
    """Return rows covering null, blank and very long texts, duplicate rows, and duplicate, null and negative IDs."""
    rng = random.Random(first_id)
    common_text, other_text, long_text = (
        " ".join(random_words(rng, count)) for count in (40, 30, 60_000)
    )
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "x" * 70_000,
        "a\x00b   c\x1fd",
        long_text,
        long_text + " end",
        common_text,
    ]
    rows = list(enumerate(texts, first_id))
    duplicates = [
        (first_id + 20, common_text),
        (first_id + 20, common_text),
        (first_id + 21, other_text),
        (first_id + 21, "one"),
    ]
    return [
        *rows,
        *duplicates,
        (None, common_text),
        (None, other_text),
        (None, None),
        (-5, other_text),
    ]


def corpus_with_duplicates(seed: int, n_originals: int = 40) -> Rows:
    """Generate a corpus with exact duplicates, near-duplicates, below-threshold variants and shared passages.

    Texts vary in length, and ``edge_case_rows`` are appended.
    """
    rng = random.Random(seed)
    shared_passages = [random_words(rng, count) for count in (12, 13, 14, 30)]
    word_lists = []
    for _ in range(n_originals):
        words = random_words(rng, rng.choice([1, 3, 5, 6, 9, 14, 25, 50, 120, 400]))
        pos = rng.randrange(len(words) + 1)
        words[pos:pos] = rng.choice([[], [], *shared_passages])
        word_lists += [
            apply_random_edits(rng, words, rng.randrange(2 + len(words) // 30))
            for _ in range(rng.randint(1, 6))
        ]
    rng.shuffle(word_lists)
    texts = (
        "".join(word + rng.choice("   \n\t") for word in words) for words in word_lists
    )
    return [*enumerate(texts), *edge_case_rows()]


def create_corpus_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(rows, schema).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def get_shingles(text: str | None, width: int = 5) -> frozenset:
    words = words_of(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_components(
    rows: Rows, width: int = 5, threshold_percent: int = 80
) -> Counter:
    """Compute ``(doc_id, n_shingles, component_id)`` using all-pairs Jaccard similarity."""
    shingle_sets = [(doc_id, get_shingles(text, width)) for doc_id, text in rows]
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        overlap = len(left & right)
        if (
            100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
            and components[left_id] is not components[right_id]
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return Counter(
        (doc_id, len(shingles), min(components[doc_id]))
        for doc_id, shingles in shingle_sets
    )


def reference_token_ids(
    vocabulary: Vocabulary, texts: list[str | None]
) -> list[list[int]]:
    """Tokenize each text in a single call and append the end-of-document token ID."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, vocabulary.end_id]
        for text in texts
    ]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
