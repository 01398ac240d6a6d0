"""Loyalty profiles: deduplication and PII masking for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, trunc

from shopsignal.functions.privacy import clean_email, email_domain, hmac_token
from shopsignal.operators.topk import first_per_key


def current_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate to one profile per customer, keeping the latest signup, so that joins never fan out."""
    return first_per_key(
        profiles, ["customer_id"], prefer=[desc_nulls_last("signup_date")]
    )


def lookup_profile(profiles: DataFrame, customer_id: str) -> DataFrame:
    """Return one customer's current profile, or an empty DataFrame. The filter is pushed down to the scan."""
    return current_profiles(profiles.filter(col("customer_id") == customer_id))


def known_customers(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Return the distinct non-null customer ids found in profiles or events."""
    return (
        profiles.select("customer_id")
        .union(events.select("customer_id"))
        .dropna()
        .distinct()
    )


def mask_profiles(profiles: DataFrame, secret: str) -> DataFrame:
    """Return current profiles with names dropped, signup dates truncated to the month and emails tokenized.

    Tokens are deterministic for a given ``secret``, so analysts can still count and join on them.
    """
    email = col("email")
    cleaned = current_profiles(profiles).withColumn("email", clean_email(email))
    return cleaned.select(
        "customer_id",
        hmac_token(email, secret).alias("email_token"),
        email_domain(email).alias("email_domain"),
        trunc("signup_date", "month").alias("signup_month"),
        "loyalty_tier",
        "total_purchases",
        "ltv",
        "last_purchase_date",
    )
