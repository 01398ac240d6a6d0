"""Quality filtering by hierarchical empirical Bayes, combining text classifier scores with site-level priors.

A classifier assigns each document a probability. These are aggregated into a per-host rate, shrunk toward the
corpus rate, and a per-path rate, shrunk toward the host rate. Prior strength is estimated from the data:
shrinkage is stronger when sites differ little beyond chance, and strongest for sites with few documents. The
path rate then replaces the corpus rate as the prior when computing each document's posterior.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shopsignal.llm.frames import (
    map_text_batches,
    columns_except,
    quoted,
    small_batches,
)
from shopsignal.llm.text_classifier import TextClassifier, fit_text_classifier
from shopsignal.llm.words import ALPHANUMERIC, split_words
from shopsignal.operators.joins import lookup_join
from shopsignal.session import materialize

LABELS = ("quality", "toxic")

# Log-odds are clipped to this magnitude. A label that couldn't be trained defaults to passing every text.
_MAX_LOG_ODDS = 30.0
_DEFAULT_LOG_ODDS = {"quality": _MAX_LOG_ODDS, "toxic": -_MAX_LOG_ODDS}

# Bounds on prior strength, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
# Priors are clamped away from 0 and 1 so that a site's rate can't override strong classifier evidence.
_PRIOR_MARGIN = 0.01
_MAX_BROADCAST_SITES = 500_000

_SITE_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:www\.)?([^/?#]*)(/[^/?#]*)?"


def parse_site(source: Column) -> tuple[Column, Column]:
    """Extract the host and first path segment of a URL. A plain name is treated as a host with an empty path."""
    source = source.cast("string")
    return lower(regexp_extract(source, _SITE_PATTERN, 1)), regexp_extract(
        source, _SITE_PATTERN, 2
    )


def fit_quality_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> TextClassifier:
    """Train a classifier for ``quality`` and ``toxic`` on at most ``max_examples`` labelled documents."""
    with small_batches(documents.sparkSession):
        return fit_text_classifier(documents, labels, LABELS, max_examples)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _prior_log_odds(rate: Column) -> Column:
    rate = least(greatest(rate, lit(_PRIOR_MARGIN)), lit(1 - _PRIOR_MARGIN))
    return log(rate / (1 - rate))


def _estimate_prior_strengths(
    group_stats: DataFrame, parent_key: Column
) -> dict[str, float]:
    """Estimate the strength of each label's beta prior around the parent rate, by the method of moments.

    ``group_stats`` has a document count ``n`` and a probability sum per label. The intraclass correlation is
    derived from how far Pearson's chi-squared statistic over a parent's groups exceeds its degrees of freedom.
    """
    n = col("n").cast("double")
    sums = [F.sum(label).alias(label) for label in LABELS]
    squares = [F.sum(col(label) ** 2 / n).alias(f"{label}_squares") for label in LABELS]
    adjusted_n = F.sum(n) - F.sum(n * n) / F.sum(n)
    size_aggs = [
        F.sum(n).alias("n"),
        (count("*") - 1).alias("freedom"),
        adjusted_n.alias("room"),
    ]
    parent_stats = group_stats.groupBy(parent_key.alias("parent")).agg(
        *size_aggs, *sums, *squares
    )

    def estimate_correlation(label: str) -> Column:
        rate = col(label) / n
        between_group_ss = col(f"{label}_squares") - n * rate**2
        variance = rate * (1 - rate)
        overdispersion = F.sum(between_group_ss - col("freedom") * variance)
        return try_divide(
            overdispersion, F.sum((col("room") - col("freedom")) * variance)
        )

    correlations = parent_stats.agg(*map(estimate_correlation, LABELS)).first()
    return {
        label: max(_WEAKEST, 1 / max(rho or 0, 1 / _STRONGEST) - 1)
        for label, rho in zip(LABELS, correlations)
    }


def _with_site_priors(scored_df: DataFrame) -> DataFrame:
    """Add each label's leave-one-out ``_prior``, based on the row's path and host, and its ``_posterior``."""
    probability_sums = [F.sum(_sigmoid(col(label))).alias(label) for label in LABELS]
    path_stats = (
        scored_df.filter("has_words")
        .groupBy("host", "path")
        .agg(count("*").alias("n"), *probability_sums)
    )
    path_stats = materialize(path_stats)
    sums = [F.sum(name).alias(name) for name in ("n", *LABELS)]
    host_stats = path_stats.groupBy("host").agg(*sums)
    corpus_stats = path_stats.agg(count("*").alias("sites"), *sums).first()
    host_strengths = _estimate_prior_strengths(host_stats, lit("corpus"))
    path_strengths = _estimate_prior_strengths(path_stats, col("host"))

    def prefix_columns(level: str, group_stats: DataFrame) -> DataFrame:
        return group_stats.withColumnsRenamed(
            {name: f"{level}_{name}" for name in ("n", *LABELS)}
        )

    site_stats = lookup_join(
        prefix_columns("path", path_stats), prefix_columns("host", host_stats), "host"
    )
    df = lookup_join(
        scored_df,
        (
            broadcast(site_stats)
            if corpus_stats["sites"] <= _MAX_BROADCAST_SITES
            else site_stats
        ),
        "host",
        "path",
    )
    for label in LABELS:
        doc_prob = _sigmoid(col(label))
        corpus_rate = lit(
            corpus_stats[label] / corpus_stats["n"] if corpus_stats["n"] else 0.5
        )
        prior = corpus_rate
        for level, strength in (
            ("host", host_strengths[label]),
            ("path", path_strengths[label]),
        ):
            prior = (col(f"{level}_{label}") - doc_prob + strength * prior) / (
                col(f"{level}_n") - 1 + strength
            )
        posterior = _sigmoid(
            col(label) - _prior_log_odds(corpus_rate) + _prior_log_odds(prior)
        )
        has_words = col("has_words")
        df = df.withColumn(f"{label}_prior", when(has_words, prior))
        df = df.withColumn(
            f"{label}_posterior", when(has_words, posterior).otherwise(0.0)
        )
    return df


def _score_documents(
    documents: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    passthrough_cols: list[str],
) -> DataFrame:
    """Compute the priors, posteriors and ``keep`` flag, with ``passthrough_cols`` in a ``document`` struct."""

    def classify(texts: pa.Array) -> list:
        predictions = classifier.log_odds(texts)
        log_odds = (
            predictions.get(label, np.full(len(texts), _DEFAULT_LOG_ODDS[label]))
            for label in LABELS
        )
        return [
            split_words(texts, ALPHANUMERIC).counts > 0,
            *(np.clip(logits, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) for logits in log_odds),
        ]

    # Hash the join keys so that the site table has fixed-width rows and nulls join like any other value.
    site_keys = [xxhash64(host).alias("host"), xxhash64(path).alias("path")]
    df = documents.select(
        struct(*map(quoted, passthrough_cols)).alias("document"), *site_keys, "text"
    )
    schema = ", ".join(["has_words boolean", *(f"{label} double" for label in LABELS)])
    with small_batches(documents.sparkSession):
        scored_df = materialize(
            map_text_batches(df, classify, schema, col("text").cast("string")).drop(
                "text"
            )
        )
    return _with_site_priors(scored_df).withColumn(
        "keep", expr("quality_posterior >= 0.5 AND toxic_posterior < 0.5")
    )


def score_quality(
    documents: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Score each full ``text`` for quality and toxicity, given its ``host`` and ``path`` (see ``parse_site``).

    Returns every row without ``text``, adding ``quality_prior`` and ``toxic_prior`` (leave-one-out site rates),
    ``quality_posterior``, ``toxic_posterior``, and ``keep`` (quality posterior >= 0.5 and toxic posterior < 0.5).
    Existing columns with those names are replaced, and all others are preserved.

    A text that is null or has no words gets null priors, posteriors of 0 and a false ``keep``, and is excluded
    from site statistics. A null host or path forms its own site. Duplicate rows are counted separately. Empty
    input returns an empty DataFrame.
    """
    score_cols = [
        *(f"{label}_{suffix}" for suffix in ("prior", "posterior") for label in LABELS),
        "keep",
    ]
    passthrough_cols = columns_except(documents, ["text", *score_cols])
    return _score_documents(documents, classifier, host, path, passthrough_cols).select(
        "document.*", *score_cols
    )


def drop_low_quality(
    documents: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return the input rows, unchanged, that ``score_quality`` would flag as ``keep``."""
    return (
        _score_documents(documents, classifier, host, path, documents.columns)
        .filter("keep")
        .select("document.*")
    )
