"""Round-trip tests for the token store and packed sequences."""

from __future__ import annotations

from collections import Counter
from hashlib import md5
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from shopsignal.llm.packing import decompose_documents, pack_documents, read_sequences
from shopsignal.llm.token_store import TokenStore, write_token_store
from shopsignal.llm.tokens import Vocabulary
from tests.llm.corpora import (
    corpus_with_duplicates,
    create_corpus_df,
    reference_token_ids,
    unpack_token_ids,
)

ROWS = sorted(
    corpus_with_duplicates(seed=6),
    key=lambda row: (
        row[0] is not None,
        row[0] or 0,
        b"" if row[1] is None else md5(row[1].encode()).digest(),
    ),
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


@pytest.fixture(scope="module")
def expected(vocabulary):
    return reference_token_ids(vocabulary, [text for _, text in ROWS])


@pytest.fixture(scope="module")
def store(spark, vocabulary, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    return (
        write_token_store(
            create_corpus_df(spark, ROWS[::-1]),
            store_dir,
            vocabulary,
            200_000,
            dictionary_bytes=4096,
        ),
        store_dir,
    )


def test_store_returns_all_documents_in_id_order(spark, store, expected):
    actual = sorted(
        TokenStore(spark, store[1]).read().collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in ROWS]
    assert [unpack_token_ids(row.ids) for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )


def test_files_contain_ordered_zstd_frames_and_dictionary_improves_compression(
    store, expected
):
    store_dir = store[1]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    )
    files = sorted((store_dir / "frames").iterdir())
    decompressed = b"".join(
        decompressor.stream_reader(file.read_bytes(), read_across_frames=True).read()
        for file in files
    )
    assert len(files) > 1
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for ids in expected for token in ids
    ]
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_size = sum(
        len(baseline_compressor.compress(np.array(ids, "<u2")))
        for ids in expected
        if len(ids) < 500
    )
    assert (
        store[0].index.filter("n_tokens < 500").groupBy().sum("size").first()[0]
        < 0.9 * baseline_size
    )


def test_reads_requested_documents_by_offset(spark, store, expected):
    requested_ids_df = spark.createDataFrame(
        [(3,), (3,), (50,), (10_000,), (777_777,), (None,)], "doc_id long"
    )
    expected_by_id = dict(zip((doc_id for doc_id, _ in ROWS), expected))
    actual = sorted(
        (row.doc_id, unpack_token_ids(row.ids))
        for row in store[0].read(requested_ids_df).collect()
    )
    assert actual == [(doc_id, expected_by_id[doc_id]) for doc_id in (3, 50, 10_000)]


def test_store_supports_32_bit_ids_and_rejects_overwrite_and_corrupt_dictionary(
    spark, tmp_path
):
    documents_df = create_corpus_df(spark, [(1, None)])
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=70_000)
    assert unpack_token_ids(
        write_token_store(documents_df, tmp_path / "store", vocabulary)
        .read()
        .first()
        .ids
    ) == [70_000]
    with pytest.raises(FileExistsError):
        write_token_store(documents_df, tmp_path / "store", vocabulary)
    (tmp_path / "store" / "dictionary").write_bytes(
        b"corrupted on purpose for this test"
    )
    with pytest.raises(ValueError, match="recorded hash"):
        TokenStore(spark, tmp_path / "store")


def test_decomposes_documents_into_full_sequences_and_power_of_two_remainders():
    doc_indices, lengths = decompose_documents(np.array([1, 8, 23]), max_length=8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 2),
        (2, 1),
    ]


def test_packs_each_token_once_and_buckets_sequences_by_length(
    spark, vocabulary, expected, tmp_path
):
    pack_documents(
        create_corpus_df(spark, ROWS), tmp_path / "packed", vocabulary, max_length=256
    )
    sequences = sorted(
        read_sequences(spark, tmp_path / "packed", batch_tokens=512).collect()
    )
    expected_sequences = Counter()
    for (doc_id, _), ids in zip(ROWS, expected):
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected_sequences[
                doc_id, start, length, len(ids), tuple(ids[start : start + length])
            ] += 1
            start += length
    assert (
        Counter(
            (
                seq.doc_id,
                seq.start,
                seq.length,
                seq.doc_tokens,
                tuple(unpack_token_ids(seq.ids)),
            )
            for seq in sequences
        )
        == expected_sequences
    )
    assert [seq.sequence_id for seq in sequences] == list(range(len(sequences)))
    assert [seq.length for seq in sequences] == sorted(
        (seq.length for seq in sequences), reverse=True
    )
    batch_sizes = Counter((seq.length, seq.batch) for seq in sequences)
    assert all(
        size * length == 512
        for (length, batch), size in batch_sizes.items()
        if (length, batch + 1) in batch_sizes
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            create_corpus_df(spark, []), tmp_path / "other", vocabulary, max_length=1000
        )
