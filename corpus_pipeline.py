"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, including any extra ones.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from shopsignal.llm.corpus import document_site, read_table
from shopsignal.llm.decontamination import drop_contaminated
from shopsignal.llm.frames import columns_except, quoted
from shopsignal.llm.jaccard_join import drop_near_duplicates
from shopsignal.llm.quality import drop_low_quality, fit_quality_classifier
from shopsignal.llm.queries import training_sequences
from shopsignal.llm.substring_dedup import remove_repeated_passages
from shopsignal.session import (
    new_scratch_path,
    short_lived_steps,
    ensure_min_partitions,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality or toxic documents and those with no words, using a classifier trained on ``labels``.

    Duplicate rows get the same prediction. A null id, language or source does not cause a row to be dropped.
    """
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(ensure_min_partitions(docs), classifier, *document_site())


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate rows and keep the smallest id in each cluster of exact and near-duplicate documents.

    Rows with null or blank text, or a null id, are excluded from clustering and retained.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and drop documents emptied as a result.

    ``n_chars`` is recomputed for modified text. Other rows, such as those with a null id or text, are unchanged.
    """
    nested = docs.select(
        "doc_id",
        "text",
        struct(*map(quoted, columns_except(docs, ["text"]))).alias("document"),
    )
    cleaned = remove_repeated_passages(nested).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    length = when(col("n_removed") > 0, F.length("text")).otherwise(
        col("document.n_chars")
    )
    updated_cols = {"text": col("text"), "n_chars": length}
    return cleaned.select(
        *(
            updated_cols.get(name, col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps the corpus's ``benchmark`` table. Null or empty text never matches."""
    return drop_contaminated(
        ensure_min_partitions(docs), read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into token id sequences of power-of-two length. Null or empty text yields only the EOS token."""
    return training_sequences(spark, docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. Each stage's output is written to Parquet and read back.

    A stage's intermediate results are released as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with short_lived_steps():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
