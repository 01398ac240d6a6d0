"""Language identification with span-level labels for mixed-language text.

Each word's candidate languages are limited to those that use its script. Candidates are scored with naive
Bayes over character unigram, character trigram and whole-word features. Viterbi decoding then finds the label
sequence that maximizes the total word score minus a penalty for each language switch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopsignal.llm.frames import map_text_batches
from shopsignal.llm.histograms import histogram
from shopsignal.llm.words import (
    SLICE_BYTES,
    counts_to_bounds,
    counts_to_group_ids,
    run_start_mask,
    to_span_lists,
    slice_texts,
)
from shopsignal.operators.arrays import concat_ranges, to_numpy

UNDETERMINED = "und"

# The main Unicode ranges of each script. Letters outside these ranges share a fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_LETTER_CODE_POINT_LIMIT = 0x323B0

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"

# A language uses a script if at least this fraction of its words are written in it.
_MIN_SCRIPT_SHARE = 0.005
_EXCLUDED_SCORE = -1e4

# Damping factor for a word's correlated features, and the maximum penalty one word can give a language.
_DAMPING, _LARGEST_LOSS = 0.5, 6.0

# Size limits, in cells, for the model across all languages and for the score matrices a task holds at once.
_MODEL_CELLS, _SCORE_CELLS = 1 << 23, 1 << 25


@dataclass(frozen=True)
class Alphabet:
    """Lookup tables from code point to script id and lowercase code point. Both are 0 for non-letters."""

    scripts: np.ndarray
    lower: np.ndarray

    @classmethod
    def of_unicode(cls) -> Alphabet:
        """Build the lookup tables from Python's Unicode data."""
        characters = np.arange(_LETTER_CODE_POINT_LIMIT + 1, dtype=np.uint32).view("U1")
        is_letter = np.strings.isalpha(characters)
        scripts = np.ones(len(characters), np.uint8)
        for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 2):
            for first, last in ranges:
                scripts[first : last + 1] = script_id
        is_upper = np.strings.isupper(characters)
        characters[is_upper] = np.strings.lower(characters[is_upper])
        return cls(scripts * is_letter, characters.view(np.uint32) * is_letter)


class _ScriptRuns:
    """A batch of texts tokenized into words (runs of same-script letters). Offsets are in code points."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet) -> None:
        strings = [
            (text or b"").decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        scripts = alphabet.scripts.take(code_points, mode="clip")
        self._lower = alphabet.lower.take(code_points, mode="clip")
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1])
        start_indices = np.flatnonzero(scripts[boundaries + 1])
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self.scripts = scripts[self.starts + 1]
        self.text_bounds = counts_to_bounds([len(text) + 1 for text in strings])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_bounds))

    def features(self, hash_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``hash_bits``-bit hashes of each letter, the trigram around each letter, and each word."""
        prev_letters = self._lower[:-2]
        letters = self._lower[1:-1]
        next_letters = self._lower[2:]
        multiplier = np.uint32(0x9E3779B1)
        is_letter = letters != 0
        trigrams = (
            ((prev_letters * multiplier + letters) * multiplier + next_letters)
            * multiplier
        )[is_letter]
        mixed_hashes = (trigrams ^ trigrams >> np.uint32(15)) * multiplier
        words = np.add.reduceat(
            mixed_hashes,
            counts_to_bounds(self.ends - self.starts)[:-1],
            dtype=np.uint32,
        )
        hashes = letters[is_letter] * multiplier, trigrams, words
        return tuple(
            (values >> np.uint32(32 - hash_bits)).astype(np.intp) for values in hashes
        )


def viterbi(scores: np.ndarray, word_counts: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label for each word, given a words-by-labels ``scores`` matrix and each text's word count.

    Decoding is vectorized across texts, one word position per step. Texts are sorted longest first, so the
    active texts always occupy the leading columns of a step.
    """
    length_ranks = np.empty(len(word_counts), np.int64)
    length_ranks[np.argsort(-word_counts, kind="stable")] = np.arange(len(word_counts))
    steps = concat_ranges(0, word_counts)
    step_bounds = counts_to_bounds(np.bincount(steps))
    columns = step_bounds[steps] + np.repeat(length_ranks, word_counts)
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, columns] = scores.T
    offsets = step_bounds.tolist()
    transitions = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, (start, end) in zip(offsets, pairwise(offsets[1:]))
    ]

    for prev_step, step in transitions:
        prev_scores = path_scores[:, prev_step]
        path_scores[:, step] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    labels = path_scores.argmax(axis=0)
    keep_label = path_scores >= path_scores.max(axis=0) - penalty
    column_indices = np.arange(len(labels))
    for prev_step, step in reversed(transitions):
        np.copyto(
            labels[prev_step],
            labels[step],
            where=keep_label[labels[step], column_indices[prev_step]],
        )
    return labels[columns]


@dataclass(frozen=True)
class LanguageModel:
    """A log-likelihood matrix (hashed features by languages) and a mask of the scripts each language uses."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray
    alphabet: Alphabet

    def _word_scores(self, runs: _ScriptRuns) -> np.ndarray:
        unigrams, trigrams, words = runs.features(len(self.weights).bit_length() - 1)
        letter_scores = self.weights.take(unigrams, axis=0) + self.weights.take(
            trigrams, axis=0
        )
        word_offsets = counts_to_bounds(runs.ends - runs.starts)[:-1]
        scores = (
            np.add.reduceat(letter_scores, word_offsets)
            + self.weights.take(words, axis=0)
        ).T.copy()
        is_allowed = self.written_in.take(runs.scripts, axis=1)
        best_scores = np.where(is_allowed, scores, -np.inf).max(axis=0)
        return np.where(
            is_allowed,
            np.maximum(_DAMPING * (scores - best_scores), -_LARGEST_LOSS),
            _EXCLUDED_SCORE,
        ).T

    def _scored_words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
        """For each slice of ``texts``, yield per-word scores, starts and ends, and per-text word counts and ends."""
        offset = 0
        for text_slice in slice_texts(
            texts, max(1, 4 * SLICE_BYTES // len(self.languages))
        ):
            runs = _ScriptRuns(texts[text_slice], self.alphabet)
            word_bounds = (offset + runs.starts, offset + runs.ends)
            yield self._word_scores(
                runs
            ), *word_bounds, runs.counts, offset + runs.text_bounds[1:]
            offset += runs.text_bounds[-1]

    def label(self, texts: pa.Array, switch_penalty: float) -> list:
        """Compute the ``lang_pred``, ``score`` and ``spans`` columns for ``identify_languages``."""
        scores, starts, ends, word_counts, text_ends = map(
            np.concatenate, zip(*self._scored_words(texts))
        )
        labels = viterbi(scores, word_counts, switch_penalty)
        text_ids = counts_to_group_ids(word_counts)
        is_span_start = run_start_mask(labels) | run_start_mask(text_ids)
        first_words = np.flatnonzero(is_span_start)
        last_words = np.flatnonzero(np.roll(is_span_start, -1))

        span_scores = np.add.reduceat(scores, first_words, dtype=np.float64)
        odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
        confidence = odds[np.arange(len(first_words)), labels[first_words]] / odds.sum(
            axis=1
        )
        letter_counts = np.add.reduceat(ends - starts, first_words)
        expected_letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            expected_letters,
            (text_ids[first_words], labels[first_words]),
            letter_counts * confidence,
        )

        names = pa.array([*self.languages, UNDETERMINED])
        return [
            names.take(
                np.where(
                    word_counts > 0,
                    expected_letters.argmax(axis=1),
                    len(self.languages),
                )
            ),
            expected_letters.max(axis=1)
            / np.maximum(
                np.bincount(text_ids[first_words], letter_counts, len(texts)), 1
            ),
            to_span_lists(
                starts[first_words],
                ends[last_words],
                np.append(0, text_ends),
                lang=names.take(labels[first_words]),
            ),
        ]


def fit_language_model(examples: DataFrame, max_languages: int = 8192) -> LanguageModel:
    """Fit a model by counting the features of each full ``text`` per ``lang``.

    Rows with a null in either column are skipped, and duplicate rows are each counted. The number of hash
    buckets per language shrinks as languages are added, which bounds the model size. The model also stores the
    language names, so more than ``max_languages`` distinct values raise ``ValueError``. The default exceeds
    the number of spoken languages, so going over it suggests the wrong column was supplied.
    """
    examples = examples.selectExpr(
        "string(text) AS text", "string(lang) AS lang"
    ).filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has over {max_languages} values.")
    hash_bits = min(
        18, max(1, (_MODEL_CELLS // max(1, len(languages))).bit_length() - 1)
    )
    bins_per_lang = (1 << hash_bits) + _NUM_SCRIPTS
    alphabet = Alphabet.of_unicode()

    def iter_bin_indices(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        lang_offsets = bins_per_lang * to_numpy(
            pc.index_in(batch["lang"], pa.array(languages))
        ).astype(np.intp)
        for text_slice in slice_texts(batch["text"]):
            runs = _ScriptRuns(batch["text"][text_slice], alphabet)
            unigrams, trigrams, words = runs.features(hash_bits)
            word_lang_offsets = np.repeat(lang_offsets[text_slice], runs.counts)
            letter_lang_offsets = np.repeat(word_lang_offsets, runs.ends - runs.starts)
            yield from (
                letter_lang_offsets + unigrams,
                letter_lang_offsets + trigrams,
                word_lang_offsets + words,
            )
            yield word_lang_offsets + (1 << hash_bits) + runs.scripts

    counts = histogram(
        examples, iter_bin_indices, len(languages) * bins_per_lang
    ).reshape(-1, bins_per_lang)
    seen_mask = counts.any(axis=1)
    feature_counts, script_counts = np.split(
        counts[seen_mask], [1 << hash_bits], axis=1
    )
    # Smooth all languages equally, so an unseen feature favours none of them, regardless of training set size.
    feature_probs = feature_counts / feature_counts.sum(axis=1, keepdims=True) + 0.1 / (
        1 << hash_bits
    )
    script_mask = script_counts >= _MIN_SCRIPT_SHARE * script_counts.sum(
        axis=1, keepdims=True
    )
    script_mask[:, ~script_mask.any(axis=0)] = True
    seen_languages = [
        language for language, is_seen in zip(languages, seen_mask) if is_seen
    ]
    return LanguageModel(
        seen_languages,
        np.log(feature_probs).T.astype(np.float32, order="C"),
        script_mask,
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 15.0
) -> DataFrame:
    """Predict each row's languages from its full ``text`` alone, in a single pass with no shuffle.

    Adds ``spans`` (``start`` and ``end`` in code points, plus ``lang``), ``lang_pred`` (the language covering
    the most letters) and ``score`` (the expected fraction of letters in that language). Existing columns with
    these names are replaced and all others are kept. A language switch must improve the path score by
    ``switch_penalty``, which takes a few unambiguous words.

    Ties go to the language that sorts first. Null texts and texts without letters are labelled ``und`` with
    score 0 and no spans, as are all texts if the model has no languages. Duplicate rows are preserved. Empty
    input produces empty output.
    """
    text_col = col("text").cast("string")
    if not model.languages:
        fallback_model = LanguageModel(
            [UNDETERMINED],
            np.zeros((2, 1)),
            np.ones((1, _NUM_SCRIPTS), bool),
            model.alphabet,
        )
        model, text_col = fallback_model, lit("")
    slice_bytes = _SCORE_CELLS // max(4, len(model.languages))
    predict_batch = functools.partial(model.label, switch_penalty=switch_penalty)
    return map_text_batches(
        documents, predict_batch, _PREDICTION_SCHEMA, text_col, slice_bytes=slice_bytes
    )
