"""Tests for batch job side outputs: quarantined rows, merged tables and masked data. Secrets are dummy values."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import raise_error

from shopsignal import schemas
from shopsignal.browsing.quality import find_invalid_events
from shopsignal.browsing.visits import sessionize_by_end_event
from shopsignal.customers.profiles import lookup_profile
from shopsignal.customers.queries import profiles_masked
from shopsignal.customers.sql import CLEANED_ADDRESSES, CURRENT_PROFILES
from shopsignal.functions.intent import is_event_type
from shopsignal.interest.merge import MERGED_INTEREST_TABLE, merge_event_batch
from shopsignal.sources.archive import Archive
from tests.helpers import (
    assert_same_rows,
    make_event,
    to_pandas,
    collect_sorted_rows,
    run_sql,
    timed_events,
)


def test_invalid_event_is_quarantined_once_with_all_violated_rules(spark):
    products = spark.createDataFrame(
        [{"product_id": "p_00001", "category": "denim"}], schemas.PRODUCT
    )
    profiles = spark.createDataFrame([{"customer_id": "c_00001"}] * 2, schemas.PROFILE)
    events = [
        make_event(1),
        make_event(2),
        make_event(2),
        make_event(3, customer_id=None, event_time="junk", category="tops"),
    ]
    invalid_events = find_invalid_events(
        timed_events(spark, events), products, profiles
    )
    assert collect_sorted_rows(invalid_events.select("event_id", "broken_rules")) == [
        ("e_000002", ("repeated_id",)),
        ("e_000002", ("repeated_id",)),
        ("e_000003", ("no_customer", "category_mismatch", "bad_time")),
    ]


def test_merge_is_atomic_and_idempotent(spark, warehouse):
    monday_batch = timed_events(spark, [make_event(1)])
    tuesday_batch = timed_events(
        spark, [make_event(2, category="tops", event_type="wishlist")]
    )
    initial_rows = collect_sorted_rows(
        merge_event_batch(warehouse, monday_batch, "monday")
    )
    with pytest.raises(Exception, match="stopped"):
        merge_event_batch(
            warehouse,
            tuesday_batch.withColumn("category", raise_error("stopped").cast("string")),
            "tuesday",
        )
    assert (
        collect_sorted_rows(warehouse.read(MERGED_INTEREST_TABLE).drop("points"))
        == initial_rows
    )

    for events, batch_id in (
        (tuesday_batch, "tuesday"),
        (tuesday_batch, "tuesday"),
        (monday_batch, "monday"),
    ):
        merged_df = merge_event_batch(warehouse, events, batch_id)
        assert collect_sorted_rows(
            merged_df.select(
                "category", "interest_score", "rank", "change", "previous_rank"
            )
        ) == [
            ("denim", 2.0, 2, "kept", 1),
            ("tops", 4.0, 1, "inserted", None),
        ]


def test_email_tokens_are_determined_by_address_and_secret(spark, odd_dir):
    def get_email_tokens(secret):
        return (
            to_pandas(profiles_masked(spark, odd_dir, secret=secret))
            .set_index("customer_id")
            .email_token.sort_index()
        )

    addresses = (
        to_pandas(run_sql(odd_dir, CLEANED_ADDRESSES))
        .set_index("customer_id")
        .address.sort_index()
    )
    tokens = get_email_tokens("pepper")
    assert list(tokens.isna()) == list(addresses.isna())
    address_token_pairs = set(zip(addresses.dropna(), tokens.dropna()))
    assert len(address_token_pairs) == addresses.nunique() == tokens.nunique()
    assert not any(address in token for address, token in address_token_pairs)
    assert tokens.equals(get_email_tokens("pepper"))
    assert set(tokens.dropna()).isdisjoint(get_email_tokens("salt"))


def test_publishing_masked_profiles_requires_secret(spark, odd_dir, warehouse):
    with pytest.raises(ValueError, match="secret"):
        profiles_masked(spark, odd_dir, warehouse.root)


def test_lookup_profile_returns_current_profile_and_prevents_sql_injection(
    spark, odd_dir
):
    profiles = Archive(spark, odd_dir).profiles()
    (expected,) = run_sql(
        odd_dir, f"FROM ({CURRENT_PROFILES}) ORDER BY customer_id LIMIT 1"
    ).to_pylist()
    assert_same_rows(lookup_profile(profiles, expected["customer_id"]), [expected])
    assert lookup_profile(profiles, "' OR '1' = '1").isEmpty()


def test_duplicate_events_share_session_and_duplicate_cart_event_ends_it_once(spark):
    cart_event = make_event(2, "30 12:01", event_type="add_to_cart")
    events = timed_events(
        spark,
        [
            make_event(1),
            make_event(1),
            cart_event,
            cart_event,
            make_event(3, "30 12:02", event_type=None),
        ],
    )
    sessionized_df = sessionize_by_end_event(
        events,
        is_event_type("add_to_cart"),
        ["event_timestamp", "event_id", "event_type"],
    )
    assert [
        session_no
        for _, session_no in collect_sorted_rows(
            sessionized_df.select("event_id", "session_no")
        )
    ] == [0, 0, 0, 0, 1]
