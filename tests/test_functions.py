"""Test column expressions against hand-computed values and plain Python. Chat messages and secrets are synthetic."""

from __future__ import annotations

import hmac
import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_distinct, col, size, to_json, unix_seconds

from shopsignal.functions import chat, intent, parsing, privacy, text, times, vectors
from shopsignal.search.embedders import TokenCountEmbedder
from tests.helpers import assert_same_rows

few_large_batches = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.parametrize(
    "other",
    [[(1, 2.0)], [(1, 2.0), (1, 2.00001)], [(1, 2.0), (1, None)], [(1, 2.0)] * 3],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0), (1, 2.0)], other)


def test_intent_score(spark):
    cases = {
        ("add_to_cart", 9): 5,
        ("wishlist", None): 4,
        ("search", 0): 3,
        ("click", 0): 2,
        ("view", 30): 1.5,
        ("view", -120): -1,
        ("view", 2147483647): 2147483707 / 60,
        ("view", None): None,
        ("View", 30): 1,
        (None, 30): 1,
    }
    scores = evaluate(
        spark,
        lambda e: intent.intent_score(e["kind"], e["n"]),
        cases,
        "struct<kind string, n int>",
    )
    assert scores == list(cases.values())


def test_parse_event_time_enforces_format_at_every_position(spark):
    valid = "2024-02-29 23:50:09"
    texts = [
        valid[:i] + char + valid[i + 1 :]
        for i in range(len(valid))
        for char in [*"0169 -+:.TZé\n", ""]
    ]

    def parse_strict(value):
        try:
            parsed = datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
        return (
            int((parsed - datetime(1970, 1, 1)).total_seconds())
            if parsed.isoformat(" ") == value
            else None
        )

    assert evaluate(
        spark, lambda value: unix_seconds(times.parse_event_time(value)), texts
    ) == [*map(parse_strict, texts)]


def test_format_score_matches_python_rounding(spark):
    scores = [points / 60 for points in range(-200, 3000)] + [35791395.05]
    assert evaluate(spark, text.format_score, scores, "double") == [
        f"{score:.1f}" for score in scores
    ]


def test_price_amount_and_similarity_formatting(spark):
    amounts = [1234.5, 20.0, 0.125, 2.675, 12345678.99, None]
    expected_prices = ["$1,234.50", "$20.00", "$0.12", "$2.67", "$12,345,678.99", "$"]
    expected_amounts = ["1234.5", "20.0", "0.12", "2.67", "12345678.99", None]
    assert evaluate(spark, text.format_price, amounts, "double") == expected_prices
    assert evaluate(spark, text.format_amount, amounts, "double") == expected_amounts
    assert evaluate(spark, text.format_similarity, [0.0, 0.25, 1e-6], "double") == [
        "0.0",
        "0.25",
        "0.000001",
    ]


def test_join_text_skips_nulls_but_keeps_empty_strings(spark):
    assert evaluate(
        spark, lambda value: text.join_text(" ", "a", value, "b"), [None, ""]
    ) == ["a b", "a  b"]


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    rendered = evaluate(
        spark, lambda value: text.fill_template("{a}|{b}", lambda _: value), ["{b} %s"]
    )
    assert rendered == ["{b} %s|{b} %s"]


@few_large_batches
@given(st.lists(st.text("abAB01 ,.$İKé雨\n", max_size=40), min_size=40, max_size=60))
def test_token_counts_match_python_counter(spark, texts):
    embedded = TokenCountEmbedder().embed_text(
        spark.createDataFrame([(value,) for value in texts], "text string"), "text"
    )
    for row in embedded.collect():
        expected = Counter(
            word.lower() for word in re.findall("[A-Za-z0-9]+", row.text)
        )
        assert list(zip(row.tokens, row.counts)) == sorted(expected.items())


def test_long_text_is_embedded_without_truncation(spark):
    long_text = spark.createDataFrame(
        [(" ".join(f"w{n % 50_000}" for n in range(150_000)),)], "text string"
    )
    embedded = (
        TokenCountEmbedder()
        .embed_text(long_text, "text")
        .select(size("tokens"), array_distinct("counts"))
    )
    assert tuple(embedded.first()) == (50_000, [3])


def test_extract_customer_id(spark):
    messages = ["abc_1234567x", "C_00001", "c_1234 then c_00002 and c_00003", ""]
    assert evaluate(spark, chat.extract_customer_id, messages) == [
        "c_1234567",
        None,
        "c_00002",
        None,
    ]


def test_last_message_ignores_role_and_defaults_to_empty_string(spark):
    chats = [
        [("user", "first"), ("assistant", "last")],
        [("user", "first"), None],
        [("user", None)],
        [],
        None,
    ]
    actual = evaluate(
        spark, chat.last_message, chats, "array<struct<role string, content string>>"
    )
    assert actual == ["last", "", "", "", ""]


def test_chat_response_has_one_assistant_choice(spark):
    (response,) = evaluate(
        spark, lambda reply: to_json(chat.chat_response(reply)), ["hi"]
    )
    assert response == '[{"index":0,"message":{"role":"assistant","content":"hi"}}]'


def test_parse_json_object_accepts_only_a_single_valid_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\n']
    invalid = [
        '{"a": 1} x',
        "{}]",
        '{}, "x"]',
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "',
        "[{}]",
        "",
        None,
    ]
    parsed = evaluate(
        spark,
        lambda value: parsing.parse_json_object(value).isNotNull(),
        valid + invalid,
    )
    assert parsed == [True] * len(valid) + [False] * len(invalid)


@pytest.mark.parametrize("secret", ["pepper", "longer than a block " * 9])
def test_tokens_are_hmac_sha256(spark, secret):
    (token,) = evaluate(
        spark, lambda value: privacy.hmac_token(value, secret), ["éva@a.example"]
    )
    digest = hmac.new(secret.encode(), "éva@a.example".encode(), "sha256").hexdigest()
    assert token == "".join(chr(ord("A") + int(digit, 16)) for digit in digest)


def test_unit_vectors(spark):
    assert evaluate(spark, vectors.unit, [[3.0, -4.0], [0.0, 0.0]], "array<float>") == [
        [0.6, -0.8],
        [0.0, 0.0],
    ]
