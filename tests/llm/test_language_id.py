"""Tests for language identification on synthetic languages, and for Viterbi decoding against brute force."""

from __future__ import annotations

import random
from itertools import pairwise, product

import numpy as np
import pytest

from shopsignal.llm.language_id import fit_language_model, identify_languages, viterbi
from shopsignal.llm.words import counts_to_bounds
from tests.llm.corpora import create_corpus_df, edge_case_rows

SYLLABLES = {
    "ka": "ka ki ku ta na mo",
    "sch": "sch ung ei ber tz lich",
    "ru": "жи ло ва пр ск",
    "zh": "世 界 你 好",
}
EXAMPLE_SCHEMA = "text string, lang string"


def generate_text(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(8)
    rows = [
        (generate_text(rng, language, 40), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    return fit_language_model(
        create_corpus_df(
            spark, [*rows, (None, "ka"), ("zzz", None), ("123", "mute")], EXAMPLE_SCHEMA
        )
    )


def test_viterbi_finds_optimal_path_for_each_text():
    rng = np.random.default_rng(9)
    counts = np.array([3, 0, 7, 1, 7, 5] * 5)
    penalty = 1.5
    scores = rng.normal(0, 2, (counts.sum(), 3))
    labels = viterbi(scores, counts, penalty)
    for start, end in pairwise(counts_to_bounds(counts)):

        def score_path(path):
            n_switches = sum(
                previous != current for previous, current in pairwise(path)
            )
            return (
                sum(scores[start + offset, label] for offset, label in enumerate(path))
                - penalty * n_switches
            )

        assert score_path(labels[start:end]) == pytest.approx(
            max(map(score_path, product(range(3), repeat=end - start)))
        )


def test_detects_language_spans_and_ignores_isolated_foreign_word(spark, model):
    rng = random.Random(10)
    segments = [
        (language, generate_text(rng, language, n_words))
        for language, n_words in (("ka", 9), ("sch", 30), ("zh", 1))
    ]
    mixed_text = "😀 " + ". ".join(text for _, text in segments)
    noisy_text = (
        f"{generate_text(rng, 'ka', 9)} schungtz {generate_text(rng, 'ka', 9)}".upper()
    )
    mixed_row, noisy_row = (
        identify_languages(
            create_corpus_df(spark, [(0, mixed_text), (1, noisy_text)]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (span.lang, mixed_text[span.start : span.end]) for span in mixed_row.spans
    ] == segments
    assert (mixed_row.lang_pred, noisy_row.lang_pred, len(noisy_row.spans)) == (
        "sch",
        "ka",
        1,
    )
    assert 0.5 < mixed_row.score < noisy_row.score <= 1


def test_falls_back_to_script_for_unseen_characters(spark, model):
    actual = (
        identify_languages(
            create_corpus_df(spark, [(0, "ЮЯ"), (1, "龍"), (2, "αβγ")]), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in actual[:2]] == ["ru", "zh"]
    assert actual[2].lang_pred in model.languages == sorted(SYLLABLES)


def test_preserves_edge_case_rows_and_predicts_undetermined_only_without_letters(
    spark, model
):
    rows = [*edge_case_rows(), (1, "12 + 3 = 15 😀")]
    actual = identify_languages(create_corpus_df(spark, rows), model).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            (row.lang_pred == "und")
            == (not any(map(str.isalpha, row.text or "")))
            == (row.score == 0)
        )
        assert 0 <= row.score <= 1


def test_model_without_training_data_predicts_undetermined(spark):
    actual = identify_languages(
        create_corpus_df(spark, [(1, "kaki")]),
        fit_language_model(create_corpus_df(spark, [], EXAMPLE_SCHEMA)),
    ).first()
    assert (actual.lang_pred, actual.score, actual.spans) == ("und", 0, [])


def test_fit_raises_when_labels_exceed_max_languages(spark):
    with pytest.raises(ValueError, match="over 2 values"):
        fit_language_model(
            create_corpus_df(
                spark, [("text", label) for label in "abc"], EXAMPLE_SCHEMA
            ),
            max_languages=2,
        )
