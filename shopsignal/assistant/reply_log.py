"""Analyze the online assistant's reply log for rule compliance, stale offers and conversions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    nullif,
    size,
    struct,
    trim,
)

from shopsignal.assistant.models import extract_replies
from shopsignal.assistant.template_reply import FEWEST_PICKS, MOST_PICKS
from shopsignal.catalog.history import is_valid_at
from shopsignal.customers.profiles import current_profiles
from shopsignal.functions.intent import is_event_type
from shopsignal.functions.text import has_text
from shopsignal.functions.times import seconds_between, utc_day
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.ordered import MAX, as_of_join
from shopsignal.session import materialize

OFFER_KEY = ("customer_id", "product_id")


def offers(replies: DataFrame) -> DataFrame:
    """Deduplicate replies and return one row per reply and offered product, with the product's first ``position``."""
    deduped = replies.select(
        "reply_id", "served_at", "customer_id", "offered"
    ).dropDuplicates(["reply_id"])
    exploded = deduped.withColumn(
        "product_id", explode(array_distinct(array_compact("offered")))
    )
    return exploded.withColumn(
        "position", array_position("offered", col("product_id")).cast("int")
    ).drop("offered")


def signed_in_offers(replies: DataFrame) -> DataFrame:
    """Return the ``offers`` with a non-null ``customer_id``, which is required for attribution."""
    return offers(replies.dropna(subset="customer_id"))


def cart_additions(events: DataFrame) -> DataFrame:
    """Return ``(event_id, customer_id, product_id, carted_at)`` for add-to-cart events, dropping rows with nulls."""
    cart_adds = events.filter(is_event_type("add_to_cart"))
    return cart_adds.select(
        "event_id", *OFFER_KEY, col("event_timestamp").alias("carted_at")
    ).dropna()


def attribute_offer_conversions(
    replies: DataFrame, events: DataFrame, window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Compute conversion rates by day and list position, using last-touch attribution within ``window``.

    An as-of join (a running maximum over the combined timeline) matches each cart addition to its product's
    latest offer, which avoids joining it to every earlier offer.
    """
    served_offers = signed_in_offers(replies)
    offer_events = served_offers.select(
        *OFFER_KEY,
        col("served_at").alias("time"),
        struct("served_at", "reply_id", "position").alias("offer"),
    )
    cart_adds = lookup_join(
        cart_additions(events).distinct(),
        served_offers.select(*OFFER_KEY).distinct(),
        *OFFER_KEY,
        how="inner",
    )
    conversions = (
        as_of_join(
            cart_adds.withColumnRenamed("carted_at", "time"),
            offer_events,
            OFFER_KEY,
            "time",
            MAX,
        )
        .filter(
            seconds_between(col("offer.served_at"), col("time"))
            <= window.total_seconds()
        )
        .groupBy("offer.reply_id", "offer.position")
        .agg(count("*").alias("carts"))
    )
    outcomes = served_offers.join(conversions, ["reply_id", "position"], "left")
    report = outcomes.groupBy(
        utc_day(col("served_at")).alias("served_day"), "position"
    ).agg(
        count("*").alias("offers"),
        count("carts").alias("converted_offers"),
        coalesce(F.sum("carts"), lit(0)).alias("carts"),
    )
    return report.withColumn("conversion_rate", col("converted_offers") / col("offers"))


def stale_offers(replies: DataFrame, history: DataFrame) -> DataFrame:
    """Count daily offers of products that were unlisted at serving time, according to ``build_catalog_history``.

    Stale offers come from a search index that lags the catalog, so their share indicates how often to sync it.
    Offers to anonymous customers are included because they are served from the same index.
    """
    served_offers = offers(replies)
    day = utc_day(col("served_at")).alias("served_day")
    listed_offers = lookup_join(
        served_offers, history, "product_id", how="inner"
    ).filter(is_valid_at(col("served_at")))
    listed_counts = listed_offers.groupBy(day).agg(count("*").alias("listed"))
    daily_counts = (
        served_offers.groupBy(day)
        .agg(count("*").alias("offers"))
        .join(listed_counts, "served_day", "left")
    )
    stale_count = col("offers") - coalesce("listed", lit(0))
    return daily_counts.withColumns(
        {"stale_offers": stale_count, "stale_share": stale_count / col("offers")}
    ).drop("listed")


def audit_replies(
    replies: DataFrame, products: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Check that successful replies mention 3-5 offered products and the customer's name and tier, but not email.

    A check is null when the corresponding profile field is missing or blank.
    """
    parsed = extract_replies(replies.dropDuplicates(["reply_id"]))
    successful = materialize(
        parsed.select("reply_id", "customer_id", "offered", "reply")
    ).dropna(subset="reply")
    names = products.select("product_id", "product_name").filter(
        has_text(col("product_name"))
    )
    offered = successful.select("reply_id", explode("offered").alias("product_id"))
    offered_names = (
        lookup_join(offered, names, "product_id", how="inner")
        .groupBy("reply_id")
        .agg(collect_set("product_name").alias("names"))
    )
    replies_with_names = successful.join(offered_names, "reply_id", "left")

    def mentions(field: str) -> Column:
        return col("reply").contains(nullif(trim(field), lit("")))

    mentioned_count = size(
        F.filter(coalesce("names", array()), lambda name: col("reply").contains(name))
    )
    return lookup_join(
        replies_with_names, current_profiles(profiles), "customer_id"
    ).select(
        "reply_id",
        mentioned_count.alias("named_products"),
        mentioned_count.between(FEWEST_PICKS, MOST_PICKS).alias("count_ok"),
        mentions("first_name").alias("greets_by_name"),
        mentions("loyalty_tier").alias("mentions_tier"),
        mentions("email").alias("exposes_email"),
    )
