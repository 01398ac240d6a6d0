"""Binary text classifiers, such as quality or toxicity filters, trained on labelled examples.

Each label gets a logistic regression over surface features (case, symbols, repetition, word lengths) and
lexical features, which target-encode each word and stem by the minority-class rate of the documents containing it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from shopsignal.llm.frames import map_text_batches
from shopsignal.llm.histograms import histogram
from shopsignal.llm.words import (
    ALPHANUMERIC,
    group_sums,
    counts_to_group_ids,
    run_start_mask,
    split_words,
    slice_texts,
)
from shopsignal.operators.arrays import (
    concat_ranges,
    to_list_array,
    to_matrix,
    to_numpy,
)
from shopsignal.operators.topk import first_per_key
from shopsignal.session import materialize

_TERM_BITS = 20
_TERM_MASK = (1 << _TERM_BITS) - 1
# Prefixes of these lengths approximate a word's stem, so that word forms unseen in training still match.
_STEM_BYTES = range(4, 9)

# Byte classes whose fractions of a text are used as features. Any other ASCII byte is a symbol.
_BYTE_CLASS_PREDICATES = (
    bytes.islower,
    bytes.isupper,
    bytes.isdigit,
    b" ".__contains__,
    b"\n".__contains__,
    b".,".__contains__,
)
_SYMBOL = len(_BYTE_CLASS_PREDICATES)
_WIDE = len(_BYTE_CLASS_PREDICATES) + 1
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            i
            for i, predicate in enumerate(_BYTE_CLASS_PREDICATES)
            if predicate(bytes([byte]))
        ),
        _WIDE if byte >= 0x80 else _SYMBOL,
    )
    for byte in range(256)
)

# Pseudo-count, in documents, that smooths each word's rate towards the base rate.
_WORD_PRIOR = 4.0
# Thresholds above which a term counts as predictive, on a scale from the base rate (0) to certainty (1).
_SIGNAL_THRESHOLDS = (0.4, 0.6, 0.8)
_RIDGE_PENALTY = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class _BagOfTerms:
    """The distinct hashed terms of each text in a batch, in two groups per text: words and stems."""

    def __init__(self, texts: pa.Array) -> None:
        self._words = split_words(texts, ALPHANUMERIC)
        lowered = self._words._replace(
            data=np.frombuffer(self._words.data.tobytes().lower(), np.uint8)
        )
        self._sequence = (lowered.hashes() >> np.uint64(64 - _TERM_BITS)).view(np.int64)
        groups = 2 * counts_to_group_ids(self._words.counts)
        terms = [groups << _TERM_BITS | self._sequence]
        for length in _STEM_BYTES:
            long_enough = np.flatnonzero(lowered.ends - lowered.starts >= length)
            stems = lowered._replace(
                starts=lowered.starts[long_enough],
                ends=lowered.starts[long_enough] + length,
            )
            terms.append(
                groups[long_enough] + 1 << _TERM_BITS
                | stems.hashes().view(np.int64) & _TERM_MASK
            )
        terms = np.sort(np.concatenate(terms))
        # A single occurrence may be noise, so a stem's second and third occurrences in a text are separate terms.
        occurrence_idx = concat_ranges(
            0, np.diff(np.flatnonzero(run_start_mask(terms)), append=len(terms))
        )
        keep_idx = np.flatnonzero(occurrence_idx <= 2 * (terms >> _TERM_BITS & 1))
        self._groups = terms[keep_idx] >> _TERM_BITS
        self.slots = (terms + occurrence_idx)[keep_idx] & _TERM_MASK
        self._sizes, self.owners = (
            np.bincount(self._groups, minlength=2 * len(texts)),
            self._groups >> 1,
        )

    def shape(self) -> list[np.ndarray]:
        """Compute surface features, which don't depend on a text's vocabulary."""
        words = self._words
        sizes = np.diff(self._words.text_bounds)
        byte_classes = np.frombuffer(
            words.data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8, sizes.sum()
        )
        bin_ids = np.repeat((_WIDE + 1) * np.arange(len(sizes)), sizes) + byte_classes
        class_fractions = (
            np.bincount(bin_ids, minlength=(_WIDE + 1) * len(sizes))
            .reshape(-1, _WIDE + 1)
            .T
            / sizes
        )
        lengths = words.ends - words.starts
        inv_word_counts = 1 / np.maximum(words.counts, 1)
        type_token_ratio = self._sizes[::2] * inv_word_counts
        log_word_counts = np.log1p(words.counts)
        word_stats = (
            ~run_start_mask(self._sequence),
            lengths <= 3,
            lengths > 20,
            np.minimum(lengths, 20),
        )
        averages = [
            group_sums(values, words.bounds) * inv_word_counts for values in word_stats
        ]
        return [
            *class_fractions,
            *averages,
            type_token_ratio,
            log_word_counts,
            type_token_ratio * log_word_counts,
        ]

    def wording(self, signals: np.ndarray) -> list[np.ndarray]:
        """Aggregate per-term minority-class signals into lexical features, separately for words and stems."""
        inv_term_counts = 1 / np.maximum(self._sizes, 1)
        max_signals = np.zeros(len(inv_term_counts))
        np.maximum.at(max_signals, self._groups, signals.astype(np.float64))
        features = [
            max_signals,
            np.bincount(self._groups, signals, len(inv_term_counts)) * inv_term_counts,
        ]
        for threshold in _SIGNAL_THRESHOLDS:
            predictive_counts = np.bincount(
                self._groups[signals > threshold], minlength=len(inv_term_counts)
            )
            features += [
                np.log1p(predictive_counts),
                np.sqrt(predictive_counts * inv_term_counts),
            ]
        return [feature[group::2] for feature in features for group in range(2)]


def _compute_word_signals(
    minority_counts: np.ndarray, total_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each word's smoothed minority-class rate, rescaled so that ``base_rate`` is 0 and certainty is 1."""
    return (
        (minority_counts - base_rate * total_counts)
        / (total_counts + _WORD_PRIOR)
        / (1 - base_rate)
    )


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalised coefficients (intercept last) using Newton's method on standardised features."""
    means = features.mean(axis=0)
    scales = np.maximum(features.std(axis=0), 1e-3)
    design = np.column_stack([(features - means) / scales, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = (design.T * (probs * (1 - probs))) @ design + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (targets - probs) - _RIDGE_PENALTY * weights
        )
        weights += step / max(1, abs(step).max())
        if abs(step).max() < 1e-8:
            break
    return np.append(
        weights[:-1] / scales, weights[-1] - weights[:-1] @ (means / scales)
    )


@dataclass(frozen=True)
class TextClassifier:
    """Term signals and regression coefficients for each label that had both classes in the training data."""

    signals: dict[str, np.ndarray]
    coefficients: dict[str, np.ndarray]

    def log_odds(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return each text's positive-class log-odds for every trained label."""
        bag = _BagOfTerms(texts)
        surface_features = bag.shape()
        intercept = np.ones(len(texts))
        return {
            label: weights
            @ np.array(
                [
                    *surface_features,
                    *bag.wording(self.signals[label][bag.slots]),
                    intercept,
                ]
            )
            for label, weights in self.coefficients.items()
        }


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_cols: Sequence[str], size: int
) -> DataFrame:
    """Sample at most ``size`` document ids by hash, with their majority-vote labels (-1 if missing)."""
    votes = (
        coalesce(F.round(avg(col(name).cast("boolean").cast("int"))), lit(-1))
        for name in label_cols
    )
    majority_labels = labels.groupBy("doc_id").agg(array(*votes).alias("labels"))
    labelled_ids = materialize(
        majority_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    if (count := labelled_ids.count()) <= size:
        return labelled_ids
    hash_bucket = pmod(xxhash64("doc_id"), lit(count))
    return materialize(
        labelled_ids.filter(hash_bucket < size)
        .orderBy(hash_bucket, "doc_id")
        .limit(size)
    )


def fit_text_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int = 50_000,
) -> TextClassifier:
    """Train a classifier for the binary ``label_cols`` of ``labels`` on the full ``text`` of the matching documents.

    At most ``max_examples`` labelled documents are used, which bounds the size of the id broadcast and the
    feature matrix. Null labels and labels with an unmatched or null ``doc_id`` are ignored, and duplicates are
    resolved by majority vote. A label is skipped unless both classes are present.
    """
    sample = _sample_labelled_documents(documents, labels, label_cols, max_examples)
    sample_labels = np.array(sample.toArrow()["labels"].to_pylist()).reshape(
        -1, len(label_cols)
    )
    class_sizes = np.array([(sample_labels == value).sum(axis=0) for value in (0, 1)]).T
    trainable_labels = np.flatnonzero(class_sizes.all(axis=1)).tolist()
    if not trainable_labels:
        return TextClassifier({}, {})
    minority = class_sizes.argmin(axis=1)
    base_rates = class_sizes.min(axis=1) / np.maximum(class_sizes.sum(axis=1), 1)
    examples = documents.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sample), "doc_id"
    )
    examples = materialize(first_per_key(examples, ["doc_id"]))

    def compute_bin_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in slice_texts(batch["text"]):
            bag = _BagOfTerms(batch["text"][chunk])
            targets = to_matrix(batch["labels"][chunk]).astype(np.int64)
            for label in trainable_labels:
                classes = targets[bag.owners, label]
                yield ((2 * label + classes << _TERM_BITS) + bag.slots)[classes >= 0]

    counts = (
        histogram(examples, compute_bin_ids, 2 * len(label_cols) << _TERM_BITS)
        .astype(np.int32)
        .reshape(len(label_cols), 2, -1)
    )

    def extract_features(texts: pa.Array, targets: pa.Array) -> list:
        bag = _BagOfTerms(texts)
        targets = to_matrix(targets)
        lexical_features = []
        for label in trainable_labels:
            # Use leave-one-out counts to avoid target leakage: each example is scored like an unseen text.
            classes = targets[bag.owners, label]
            term_counts = counts[label][:, bag.slots]
            loo_counts = term_counts[minority[label]] - (
                classes == minority[label]
            ), term_counts.sum(axis=0) - (classes >= 0)
            lexical_features += bag.wording(
                _compute_word_signals(*loo_counts, base_rates[label])
            )
        return [
            to_list_array(np.column_stack(bag.shape())),
            to_list_array(np.column_stack(lexical_features)),
        ]

    schema = "shape array<double>, wordings array<double>"
    table = (
        map_text_batches(examples, extract_features, schema, col("text"), col("labels"))
        .drop("text")
        .toArrow()
    )
    order = np.argsort(to_numpy(table["doc_id"]))
    targets, surface, lexical = (
        to_matrix(table[name])[order] for name in ("labels", "shape", "wordings")
    )
    signals, coefficients = {}, {}
    for label, label_lexical in zip(
        trainable_labels, np.split(lexical, len(trainable_labels), axis=1)
    ):
        has_label = targets[:, label] >= 0
        coefficients[label_cols[label]] = _fit_logistic(
            np.hstack([surface, label_lexical])[has_label], targets[has_label, label]
        )
        word_signals = _compute_word_signals(
            counts[label, minority[label]], counts[label].sum(axis=0), base_rates[label]
        )
        signals[label_cols[label]] = word_signals.astype(np.float32)
    return TextClassifier(signals, coefficients)
