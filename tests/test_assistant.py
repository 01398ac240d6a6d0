"""Tests for prompt and reply content and for caller-supplied models. All model responses are synthetic."""

from __future__ import annotations

import json

import pytest

from shopsignal import schemas, tables
from shopsignal.assistant import queries
from shopsignal.assistant.context import ShopperTables, build_customer_context
from shopsignal.assistant.models import ChatModel, extract_replies, generate_replies
from shopsignal.assistant.price_audit import audit_prices
from shopsignal.assistant.recommend import RESPONSES_TABLE, recommend
from shopsignal.assistant.reply_log import stale_offers
from shopsignal.assistant.sql import EXTRACTED_REPLIES, IDENTIFIED_REQUESTS
from shopsignal.browsing.enrichment import enrich_clickstream
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.catalog.history import build_catalog_history
from shopsignal.customers.sql import CURRENT_PROFILES
from shopsignal.interest.scores import category_interest
from shopsignal.search.index import build_index
from shopsignal.sources.replay import Replay
from shopsignal.streaming.queries import recommend_stream
from shopsignal.streaming.serving import answer_requests
from tests.helpers import assert_same_rows, at, raw_events, collect_sorted_rows, run_sql


def query_rows_by_id(data_dir: str, sql: str) -> dict:
    return {next(iter(row.values())): row for row in run_sql(data_dir, sql).to_pylist()}


@pytest.mark.parametrize(
    "query", [queries.recommend_batch, recommend_stream], ids=["batch", "stream"]
)
def test_offline_replies_satisfy_validation_rules(spark, data_dir, query):
    profiles = query_rows_by_id(data_dir, CURRENT_PROFILES)
    products = query_rows_by_id(data_dir, "FROM products_catalog")
    for response in query(spark, data_dir).collect():
        assert 3 <= len(response.recommended) <= 5
        assert response.recommended == response.retrieved[: len(response.recommended)]
        assert response.reply.count(", because ") == len(response.recommended)
        for product in map(products.get, response.recommended):
            assert (product["product_name"] or "") in response.reply
            assert (
                product["price"] is None or f"${product['price']:.2f}" in response.reply
            )
        profile = profiles.get(response.customer_id, {})
        assert (profile.get("first_name") or "") in response.reply
        assert (profile.get("loyalty_tier") or "") in response.reply
        assert ("perks" in response.reply) == (
            profile.get("loyalty_tier") in ("gold", "platinum")
        )
        assert "@" not in response.reply


def test_system_messages_share_one_template_for_four_context_blocks(spark, odd_dir):
    templates = set()
    for prompt in queries.assistant_prompts(spark, odd_dir).collect():
        remainder = prompt.system_message
        template_parts = []
        for block in (
            prompt.profile_text,
            prompt.categories_text,
            prompt.activity_text,
            prompt.products_text,
        ):
            prefix, remainder = remainder.split(block, 1)
            template_parts.append(prefix)
        templates.add((*template_parts, remainder))
        assert "@" not in prompt.system_message
    ((instructions, *_),) = templates
    assert all(
        rule in instructions
        for rule in ("3 to 5", "price", "reason", "first name", "tier", "perks")
    )


def make_failing_echo_model() -> ChatModel:
    """Return a stub model that echoes each request but times out on any batch that mentions customer c_00001."""

    def complete(requests):
        if any("c_00001" in request["messages"][1]["content"] for request in requests):
            raise TimeoutError("busy")
        return [
            {"choices": [{"message": {"content": json.dumps(request)}}]}
            for request in requests
        ]

    return ChatModel(lambda: complete)


def test_model_receives_all_prompts_and_only_failed_calls_go_to_retry_table(
    spark, odd_dir, warehouse
):
    messages = {
        request_id: row["message"]
        for request_id, row in query_rows_by_id(odd_dir, IDENTIFIED_REQUESTS).items()
    }
    calls = queries.model_replies_generate(
        spark, odd_dir, warehouse.root, model=make_failing_echo_model()
    ).collect()
    assert sorted(call.request_id for call in calls) == sorted(messages)
    for call in (call for call in calls if call.status == "ok"):
        request = json.loads(call.reply)
        assert (request["max_tokens"], request["temperature"]) == (1024, 0.7)
        assert request["messages"][0]["role"] == "system"
        assert request["messages"][1] == {
            "role": "user",
            "content": messages[call.request_id],
        }
    expected_retries = [
        (request_id,)
        for request_id, message in messages.items()
        if "c_00001" in message
    ]
    assert expected_retries
    assert_same_rows(
        warehouse.read("model_retries").select("request_id"), expected_retries
    )


def test_failed_call_falls_back_to_offline_reply(spark, odd_dir, warehouse):
    responses_df = queries.recommend_batch(
        spark, odd_dir, warehouse.root, model=make_failing_echo_model()
    )
    assert_same_rows(responses_df, queries.recommend_batch(spark, odd_dir))
    for row in warehouse.read(RESPONSES_TABLE).collect():
        assert row.origin == "offline"
        assert (row.broken_rule == "no_reply") == ("c_00001" in row.user_message)


def test_model_outage_fails_job(spark):
    prompts_df = spark.range(400).selectExpr(
        "'' AS system_message", "'c_00001' AS user_message"
    )
    with pytest.raises(Exception, match="20 calls in a row"):
        generate_replies(prompts_df, make_failing_echo_model())


PRODUCT_PRICES = [
    *(("Polo", 10.0), ("Polo", 20.0), ("Polo (new)", 1234.5), ("Boots", None)),
    *(("Cap", 5.0), ("Belt", 6.0), ("Hat", 7.0), ("Tie", 8.0)),
]
GREETING = "Hi Ann, gold members get perks! "
THREE = "Polo (new) at $1,234.50, Polo at $20 and Boots."
# Synthetic replies, each paired with its recommended product IDs or the validation rule it violates.
REPLIES = [
    (GREETING + THREE, ["p_2", "p_1", "p_3"]),
    (
        GREETING + "Polo $20.00 or Polo $10, with the Hat ($7); the Hat suits Polos.",
        ["p_1", "p_0", "p_6"],
    ),
    ("Sorry.", "product_count"),
    (GREETING + "Hat $7, Tie $8", "product_count"),
    (
        GREETING
        + ", ".join(f"{name} ${price or ''}" for name, price in PRODUCT_PRICES),
        "product_count",
    ),
    (GREETING + THREE.replace("$20", "$15"), "price"),
    (GREETING + THREE + " Or a Cape for $99.", "other_product"),
    (GREETING.replace("Ann", "you") + THREE, "first_name"),
    (GREETING.replace("gold", "our") + THREE, "tier"),
    (GREETING.replace("perks", "nothing") + THREE, "perks"),
    (None, "no_reply"),
]


@pytest.mark.parametrize("streamed", [False, True], ids=["batch", "stream"])
def test_model_reply_is_used_only_if_it_passes_validation(spark, warehouse, streamed):
    replies_by_message = {f"c_00001 {i}": text for i, (text, _) in enumerate(REPLIES)}

    def complete(requests):
        return [
            {
                "choices": [
                    {
                        "message": {
                            "content": replies_by_message[
                                request["messages"][1]["content"]
                            ]
                        }
                    }
                ]
            }
            for request in requests
        ]

    product_rows = [
        (f"p_{i}", name, "tops", None, None, price)
        for i, (name, price) in enumerate(PRODUCT_PRICES)
    ]
    products_df = spark.createDataFrame(product_rows, schemas.PRODUCT)
    profile = {"customer_id": "c_00001", "first_name": "Ann", "loyalty_tier": "gold"}
    events_df = enrich_clickstream(raw_events(spark, []), products_df)
    sources = ShopperTables(
        spark.createDataFrame([profile], schemas.PROFILE),
        category_interest(events_df),
        events_df,
    )
    request_rows = [
        (i, at(f"30 23:{i:02d}"), [("user", message)])
        for i, message in enumerate(replies_by_message)
    ]
    requests_df = spark.createDataFrame(request_rows, schemas.CHAT_REQUEST)
    model = ChatModel(lambda: complete)
    index = build_index(warehouse, with_descriptions(products_df))
    if streamed:
        warehouse.replace(
            tables.CUSTOMER_CONTEXT,
            build_customer_context(sources.profiles.select("customer_id"), sources),
        )
        replay = Replay(requests_df, "requested_at")
        responses_df = answer_requests(warehouse, replay.stream, model=model).follow(
            replay
        )
    else:
        responses_df = recommend(requests_df, sources, index, model)

    for response, (text, expected) in zip(
        sorted(responses_df.collect()), REPLIES, strict=True
    ):
        if isinstance(expected, list):
            assert (response.origin, response.reply, response.recommended) == (
                "model",
                text,
                expected,
            )
        else:
            assert (response.origin, response.broken_rule) == ("offline", expected)
            assert response.recommended == response.retrieved[
                :3
            ] and response.reply.startswith("Hello Ann!")


def test_extract_replies_tolerates_duplicate_keys_in_unused_fields(spark):
    response = (
        '{"usage": {"n": 1, "n": 2}, "choices": [{"message": {"content": "hi"}}]}'
    )
    extracted_df = extract_replies(
        spark.createDataFrame([(response,)], "response string")
    )
    assert collect_sorted_rows(extracted_df.select("status", "reply")) == [("ok", "hi")]


@pytest.fixture
def changing_catalog(spark):
    before = [
        ("p_1", "Polo", 10.0),
        ("p_2", "Polo", 20.0),
        ("p_3", "Polo Neck", None),
        ("p_4", "Hat", 7.0),
    ]
    after = [("p_1", "Shirt", 1200.0), *before[1:3]]
    products = [
        (product_id, name, None, None, None, price)
        for product_id, name, price in before
    ]
    uploads = [
        (product_id, name, None, None, None, price, at("20 00:00"))
        for product_id, name, price in after
    ]
    return spark.createDataFrame(products, schemas.PRODUCT), spark.createDataFrame(
        uploads, schemas.UPLOADED_PRODUCT
    )


def test_stale_offers_includes_anonymous_shoppers(spark, changing_catalog):
    rows = [
        (1, at("21 10:00"), None, ["p_4", "p_1"], None),
        (2, at("21 11:00"), "c_00001", ["p_2", "p_3"], None),
    ]
    report_df = stale_offers(
        spark.createDataFrame(rows, schemas.SERVED_REPLY),
        build_catalog_history(*changing_catalog),
    )
    assert collect_sorted_rows(report_df) == [(at("21 00:00").date(), 4, 1, 0.25)]


def test_quoted_prices_are_audited_against_point_in_time_catalog(
    spark, changing_catalog
):
    text = "Polo $20.00, Polo $10. Polo Neck $5\nHat\n$7 Hat $7 Shirt $1,200.004"
    response = json.dumps({"choices": [{"message": {"content": text}}]})
    rows = [
        (day, at(f"{day} 00:00"), None, ["p_1", "p_2", "p_3", "p_4"], response)
        for day in (19, 20)
    ]
    audit_rows = collect_sorted_rows(
        audit_prices(
            spark.createDataFrame(rows, schemas.SERVED_REPLY), *changing_catalog
        )
    )
    assert [
        f"{product_id} {status}" for _, _, product_id, _, _, status in audit_rows
    ] == [
        *(
            "p_2 correct",
            "p_1 correct",
            "p_3 unpriced",
            "None unidentified",
            "p_4 correct",
            "None unidentified",
        ),
        *(
            "p_2 correct",
            "p_1 wrong",
            "p_3 unpriced",
            "None unidentified",
            "p_4 unlisted",
            "p_1 correct",
        ),
    ]


def test_dry_run_model_answers_every_request(spark, sample_dir):
    calls = queries.model_replies_generate(spark, sample_dir).collect()
    assert len(calls) == len(run_sql(sample_dir, IDENTIFIED_REQUESTS))
    assert all(call.reply.count("match:") == 3 for call in calls)


def test_failed_logged_calls_go_to_retry_table_with_response(spark, odd_dir, warehouse):
    queries.model_reply_extract(spark, odd_dir, warehouse.root)
    failed_calls_sql = f"""
        SELECT DISTINCT reply_id, response FROM ({EXTRACTED_REPLIES}) JOIN served_replies USING (reply_id)
        WHERE status <> 'ok'
    """
    assert_same_rows(
        warehouse.read(queries.RETRY_TABLE).select("reply_id", "response"),
        run_sql(odd_dir, failed_calls_sql),
    )
