"""Queries that run each corpus operator on a full table, returning digests in place of large outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    current_timestamp,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from shopsignal.llm.capture_index import build_capture_index, resolve_revisits
from shopsignal.llm.corpus import document_site, read_table
from shopsignal.llm.decontamination import find_contamination
from shopsignal.llm.html_text import extract_main_text
from shopsignal.llm.jaccard_join import find_near_duplicate_groups
from shopsignal.llm.language_id import fit_language_model, identify_languages
from shopsignal.llm.maxscore import quantize_vectors, top_inner_products
from shopsignal.llm.packing import pack_documents
from shopsignal.llm.quality import fit_quality_classifier, score_quality
from shopsignal.llm.substring_dedup import remove_repeated_passages
from shopsignal.llm.token_store import write_token_store
from shopsignal.llm.tokens import Vocabulary
from shopsignal.llm.warc import write_archives
from shopsignal.session import new_scratch_path, ensure_min_partitions


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(
        ensure_min_partitions(read_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text", "n_chars")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2)
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        vocabulary,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def training_sequences(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences of up to 2,048 tokens and return each chunk's position, ``ids`` and checksum.

    Each chunk is a whole sequence, so its ``offset`` within the sequence is always 0.
    """
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=1)
    chunks = pack_documents(
        ensure_min_partitions(documents),
        new_scratch_path(spark, "sequences"),
        vocabulary,
    )
    document_exprs = (
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    )
    return chunks.selectExpr(
        *document_exprs, "sequence_id", "0L AS offset", "batch", "ids"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``training_sequences`` of all documents, without the token ids."""
    return training_sequences(spark, read_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents = ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by integer inner product for each id divisible by 50."""
    vectors = quantize_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    return top_inner_products(vectors.filter("id % 50 = 0"), vectors).withColumnRenamed(
        "id", "vec_id"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are held out of training so that accuracy can be measured."""
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    documents = ensure_min_partitions(documents)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", size("spans").alias("n_spans")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's site-adjusted quality and toxicity probabilities, and its ``keep`` flag."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    classifier = fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels")
    )
    return score_quality(
        ensure_min_partitions(documents), classifier, *document_site()
    ).drop("lang", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with the current timestamp, index them, and return the record metadata."""
    folder = new_scratch_path(spark, "warc")
    write_archives(
        ensure_min_partitions(read_table(spark, data_dir, "pages")),
        folder,
        captured_at=current_timestamp(),
    )
    captures = resolve_revisits(build_capture_index(spark, folder))
    return captures.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents, and return word counts and a hash of the remaining text."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
