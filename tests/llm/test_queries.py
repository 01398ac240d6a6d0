"""Tests for the corpus queries and pipeline on sample, edge-case and empty corpora."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopsignal.llm import queries, sql
from shopsignal.llm.corpus import read_table
from shopsignal.llm.tokens import Vocabulary
from shopsignal.session import materialize
from tests.llm.corpora import CONFLICTING_COLUMNS, edge_case_rows, reference_token_ids

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")

QUERIES_WITH_SQL = [
    (queries.near_duplicate_documents, sql.NEAR_DUPLICATE_COMPONENTS),
    (queries.benchmark_contamination, sql.BENCHMARK_HITS),
    (queries.nearest_embeddings, sql.TOP_INNER_PRODUCTS),
    (queries.archived_pages, sql.RESPONSES_AND_REVISITS),
    (queries.repeated_passages, sql.DEDUPLICATED_WORDS),
]
QUERIES_WITHOUT_SQL = [
    queries.page_main_texts,
    queries.stored_token_ids,
    queries.packed_sequences,
    queries.document_languages,
    queries.document_quality,
    corpus_pipeline.run,
]


def read_sample_table(sample_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{sample_dir}/{name}.parquet")


@pytest.mark.parametrize(
    ("query", "statement"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.register(name, read_sample_table(sample_dir, name))
        expected = connection.sql(statement)
        actual_df = query(spark, sample_dir)
        assert actual_df.columns == expected.columns
        assert Counter(map(tuple, actual_df.collect())) == Counter(expected.fetchall())


def test_stored_token_offsets_and_checksums_match_reference(spark, sample_dir):
    texts = (
        read_sample_table(sample_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    )
    encoded = reference_token_ids(Vocabulary.load("word_bpe_49k.json", end_id=2), texts)
    offsets = np.cumsum([0, *map(len, encoded)]).tolist()
    expected = [
        (offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for offset, ids in zip(offsets, encoded)
    ]
    assert [
        tuple(row)[1:]
        for row in sorted(queries.stored_token_ids(spark, sample_dir).collect())
    ] == expected


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    rows = predictions_df.selectExpr(
        "doc_id", "held_out", "lang = lang_pred AS is_right"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.is_right for row in rows if row.held_out]) > 0.99


@pytest.mark.parametrize(
    "query",
    [*(query for query, _ in QUERIES_WITH_SQL), *QUERIES_WITHOUT_SQL],
    ids=lambda query: query.__name__,
)
def test_query_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path, query):
    for name in TABLES:
        pq.write_table(
            read_sample_table(sample_dir, name)[:0], tmp_path / f"{name}.parquet"
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_output_decodes_to_subsequence_of_original_words(spark, samples):
    corpus_dir = str(samples / "sf0.001")
    token_ids_by_doc = defaultdict(list)
    for seq in (
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "start").collect()
    ):
        token_ids_by_doc[seq.doc_id] += np.frombuffer(seq.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_str(
        Vocabulary.load("byte_bpe_50k.json", end_id=1).definition
    )
    original_texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_table(corpus_dir, "documents").to_pylist()
    }
    assert len(original_texts) / 2 < len(token_ids_by_doc) < len(original_texts)
    for doc_id, (*token_ids, end_id) in token_ids_by_doc.items():
        original_words = iter(original_texts[doc_id].split())
        assert end_id == 1 and all(
            word in original_words for word in tokenizer.decode(token_ids).split()
        )


def test_each_stage_removes_injected_defects_and_handles_edge_case_rows(
    spark, sample_dir
):
    documents_table = read_sample_table(sample_dir, "documents")
    source_docs = documents_table.join(
        read_sample_table(sample_dir, "labels"), "doc_id"
    ).to_pylist()
    source_docs = sorted(
        row["text"]
        for row in source_docs
        if (row["quality"], row["toxic"], row["lang"]) == (1, 0, "en")
    )
    rng = random.Random(12)
    clean_words = " ".join(source_docs).split(" ")
    text_a, text_b, text_c, text_d, text_e = (
        " ".join(rng.choices(clean_words, k=300)) for _ in range(5)
    )
    shared_passage = " ".join(text_a.split()[100:160])
    benchmark_text = read_sample_table(sample_dir, "benchmark")["text"][0].as_py()
    # Synthetic documents with at most one defect each.
    injected_docs = {
        5000: text_a,
        5001: "BUY!! NOW!! " * 150,
        5002: f"{text_b} idiot moron worthless loser",
        5003: text_a,
        5004: f"{text_a} and so on",
        5005: f"{text_c}\n{shared_passage}",
        5006: f"{text_d} {' '.join(benchmark_text.split()[:11])}",
        5007: text_e,
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected_docs.items(), (5007, text_e), *edge_case_rows()]
    ]
    rows = [
        row | dict.fromkeys(CONFLICTING_COLUMNS, 7)
        for row in documents_table.to_pylist() + rows
    ]
    documents_df = spark.createDataFrame(pa.Table.from_pylist(rows))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents_df.filter("source IS NULL"), sample_dir).collect()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, documents_df, sample_dir))
        assert result_df.dtypes == documents_df.dtypes
        documents_df = result_df
        stage_outputs.append(
            sorted(documents_df.filter("doc_id BETWEEN 5000 AND 5999").collect())
        )
    assert [[row.doc_id - 5000 for row in rows] for rows in stage_outputs] == [
        [0, 3, 4, 5, 6, 7, 7],
        [0, 5, 6, 7],
        [0, 5, 6, 7],
        [0, 5, 7],
    ]
    assert [(row.text, row.n_chars) for row in stage_outputs[-1]] == [
        (text_a, None),
        (text_c, len(text_c)),
        (text_e, None),
    ]

    sequences_df = corpus_pipeline.STAGES[-1][1](spark, documents_df, sample_dir)
    encoded = reference_token_ids(
        Vocabulary.load("byte_bpe_50k.json", end_id=1),
        [row.text for row in documents_df.collect()],
    )
    assert sequences_df.groupBy().sum("length").first()[0] == sum(map(len, encoded))
