"""Tests for WARC archive round trips and the sort order of the merged capture index."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import timestamp_seconds

from shopsignal.llm.capture_index import (
    build_capture_index,
    capture_history,
    merge_runs,
    resolve_revisits,
    url_key,
)
from shopsignal.llm.warc import read_records, write_archives
from tests.llm.corpora import create_corpus_df

# Synthetic pages, some of which contain text that looks like WARC syntax.
RNG = random.Random(11)
PAYLOADS = [
    None,
    "",
    "é" * 500,
    "x" * 999,
    "\r\n\r\nWARC/1.1\r\n" * 99,
    RNG.randbytes(200_000).hex(),
]
URLS = ["https://www.shop.example/hot"] * 4 + [
    "http://shop.example/hot/",
    "http://b.example/é\r\nX: y",
    "",
    None,
]
PAGES = [
    (
        page_id,
        RNG.choice(URLS),
        RNG.choice([*PAYLOADS, *[f"page {page_id}"] * 40]),
        RNG.randrange(20),
    )
    for page_id in range(400)
]
PAGES += [(500, "a.example", "é" * 500, None)] * 2 + [
    (None, "a.example", "é" * 500, 1),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("warc") / "crawl"
    pages_df = create_corpus_df(
        spark, PAGES, "page_id long, url string, html string, seconds long"
    )
    write_archives(
        pages_df, crawl_dir, timestamp_seconds("seconds"), archive_bytes=20_000
    )
    captures = resolve_revisits(
        build_capture_index(spark, crawl_dir, run_length=30)
    ).collect()
    return crawl_dir, sorted(captures, key=lambda row: (row.range, row.position))


def test_loser_tree_merges_any_number_of_sorted_runs():
    for num_runs in range(12):
        runs = [
            sorted((RNG.randrange(9),) for _ in range(RNG.randrange(7)))
            for _ in range(num_runs)
        ]
        assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_url_key_canonicalizes_urls():
    assert (
        url_key("https://www.Shop.example:443/a/?y=2&x=1#top")
        == "example,shop)/a?x=1&y=2"
    )
    assert url_key("http://me@shop.example:81") == "example,shop:81)/"
    assert url_key("http://[::1") == "[::1)/"


def test_large_payloads_are_deduplicated_to_max_page_id(collection):
    expected = Counter()
    for page_id, _, html, _ in PAGES:
        payload = (html or "").encode()
        max_id = max(
            other_id
            for other_id, _, other_html, _ in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        refers_to = max_id if len(payload) >= 1000 and page_id != max_id else None
        record_type = "response" if refers_to is None else "revisit"
        expected[
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            record_type,
            refers_to,
        ] += 1
    actual = Counter(
        (c.page_id, c.payload_bytes, c.payload_digest, c.record_type, c.refers_to)
        for c in collection[1]
    )
    assert actual == expected


def test_index_is_globally_sorted_and_hot_url_spans_range_partitions(collection):
    keys = [
        (row.url_key, row.captured_at, row.file, row.offset) for row in collection[1]
    ]
    assert keys == sorted(keys)
    assert {row.captured_at for row in collection[1]} == {
        datetime(1970, 1, 1, second=second) for second in range(20)
    }
    assert (
        len({row.range for row in collection[1] if row.url_key == "example,shop)/hot"})
        > 3
    )


def test_capture_history_returns_all_captures_of_url_in_time_order(spark, collection):
    index_df = spark.read.parquet(str(collection[0] / "index"))
    history = capture_history(index_df, "shop.example/hot#top").collect()
    assert [row.captured_at.second for row in history] == sorted(
        seconds for _, url, _, seconds in PAGES if "hot" in (url or "")
    )


def test_capture_offsets_resolve_to_record_and_payload(collection):
    crawl_dir, captures = collection
    archives = {
        file.name: file.read_bytes() for file in (crawl_dir / "archives").iterdir()
    }
    html_by_id = {
        page_id: html or "" for page_id, _, html, _ in PAGES if page_id is not None
    }
    for capture in (row for row in captures if row.page_id is not None):
        record_bytes = gzip.decompress(
            archives[capture.file][capture.offset :][: capture.size]
        )
        response = next(
            read_records(
                io.BytesIO(archives[capture.payload_file][capture.payload_offset :])
            )
        )
        assert record_bytes.startswith(
            f"WARC/1.1\r\nWARC-Type: {capture.record_type}\r\n".encode()
        )
        assert response.payload.decode() == html_by_id[capture.page_id]
        assert response.fields["warc-record-id"].encode() in record_bytes
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(io.BytesIO(archives[captures[0].file][:-3])))
