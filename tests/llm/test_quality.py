"""Tests for the quality classifier on held-out labels, and for shrinkage of site priors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr, lit

from shopsignal.llm.corpus import document_site, read_table
from shopsignal.llm.quality import (
    drop_low_quality,
    fit_quality_classifier,
    score_quality,
    parse_site,
)
from tests.llm.corpora import create_corpus_df, edge_case_rows, random_words

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_separates_clean_from_junk_and_toxic_on_held_out_documents(spark, samples):
    documents_df, labels_df = (
        read_table(spark, samples / "sf0.1", name) for name in ("documents", "labels")
    )
    classifier = fit_quality_classifier(
        documents_df, labels_df.filter("doc_id % 3 > 0"), max_examples=2000
    )
    held_out_df = documents_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id")
    category = expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    scored_df = score_quality(held_out_df, classifier, *document_site())
    keep_rates = dict(
        scored_df.groupBy(category).agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates["clean"] > 0.99
        and keep_rates["junk"] < 0.03
        and keep_rates["toxic"] < 0.02
    )


def test_generalizes_to_unseen_variants_of_toxic_stem(spark):
    rng = random.Random(13)

    def generate_text(doc_id, is_toxic):
        # "grobble" is a synthetic toxic stem that never appears twice with the same suffix.
        return " ".join(
            random_words(rng, 40, 300)
            + [f"grobble{doc_id}a", f"grobble{doc_id}b"] * is_toxic
        )

    documents_df = create_corpus_df(
        spark,
        [(doc_id, generate_text(doc_id, doc_id % 5 == 0)) for doc_id in range(400)],
    )
    labels_df = create_corpus_df(
        spark,
        [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)],
        LABEL_SCHEMA,
    )
    scored_df = score_quality(
        documents_df,
        fit_quality_classifier(documents_df, labels_df),
        lit("host"),
        lit("path"),
    )
    assert all(row.keep == (row.doc_id % 5 > 0) for row in scored_df.collect())


def test_site_priors_decide_borderline_documents_and_shrink_most_for_sparse_sites(
    spark,
):
    class StubClassifier:
        """Classifier stub that parses each text as its quality log-odds."""

        def log_odds(self, texts):
            return {"quality": np.array(texts.to_pylist(), float)}

    counts_by_url = {
        "https://good.example/a/1": (95, 5),
        "http://WWW.good.example/forum?page=2": (5, 45),
        "good.example/b": (95, 5),
        "good.example/new": (0, 0),
        "bad.example": (5, 95),
        "sparse.example": (0, 2),
        None: (0, 0),
    }
    rows = [
        (url, text)
        for url, (n_good, n_bad) in counts_by_url.items()
        for text in ["9"] * n_good + ["-9"] * n_bad + ["0"]
    ]
    documents_df = create_corpus_df(spark, rows, "url string, text string").withColumn(
        "odds", col("text")
    )
    scored_rows = score_quality(
        documents_df, StubClassifier(), *parse_site(col("url"))
    ).collect()
    assert all(row.keep == (row.odds == "9") for row in scored_rows if row.odds != "0")
    borderline_by_url = {row.url: row for row in scored_rows if row.odds == "0"}
    good, forum, _, new, bad, sparse, unknown = (
        borderline_by_url[url] for url in counts_by_url
    )
    assert [row.keep for row in (good, new, forum, bad)] == [True, True, False, False]
    priors = [row.quality_prior for row in (bad, sparse, unknown, new, good)]
    assert priors == sorted(priors)
    assert unknown.quality_prior == pytest.approx((200 + 7 / 2) / len(rows), abs=1e-3)


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [
            (10_003, 1, 0),
            (10_003, 1, None),
            (10_005, 0, 0),
            (10_000, 1, 1),
            (None, 0, 1),
            (77, 0, 0),
        ],
    ],
)
def test_handles_edge_case_rows_and_labels(spark, labels):
    rows = edge_case_rows()
    documents_df = create_corpus_df(spark, rows)
    site_columns = (col("host"), lit(None).cast("string"))
    classifier = fit_quality_classifier(
        documents_df, create_corpus_df(spark, labels, LABEL_SCHEMA)
    )
    scored_rows = score_quality(
        documents_df.withColumn("copy", col("text")), classifier, *site_columns
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        has_words = bool((row.copy or "").strip())
        assert (
            0 <= row.quality_posterior <= 1
            and (row.quality_prior is not None) == has_words
        )
        assert row.keep <= has_words if labels else row.keep == has_words
    filtered_df = drop_low_quality(documents_df, classifier, *site_columns)
    assert (filtered_df.columns, filtered_df.count()) == (
        documents_df.columns,
        sum(row.keep for row in scored_rows),
    )
