"""Validate the prices quoted in logged replies against the catalog as of serving time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    length,
    lit,
    posexplode,
    split,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from shopsignal.assistant.models import extract_replies
from shopsignal.assistant.reply_log import offers
from shopsignal.catalog.history import build_catalog_history, is_valid_at
from shopsignal.functions.text import (
    PRICE_PATTERN,
    has_text,
    extract_prices,
    is_same_price,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.session import materialize


def _build_product_candidates(
    served_offers: DataFrame, products: DataFrame, uploads: DataFrame
) -> DataFrame:
    """For each reply, collect the offered products' current and former names with their listings as of serving time."""
    listings = products.unionByName(uploads, allowMissingColumns=True).filter(
        has_text(col("product_name"))
    )
    # Wrap in a struct so that min treats the base catalog's null timestamp as the earliest.
    names = listings.groupBy("product_id", "product_name").agg(
        F.min(struct("uploaded_at")).alias("first")
    )
    offer_versions = lookup_join(
        served_offers,
        build_catalog_history(products, uploads),
        "product_id",
        how="inner",
    )
    active_listings = offer_versions.filter(is_valid_at(col("served_at"))).select(
        "reply_id", "position", "price", lit(True).alias("is_listed")
    )
    return (
        lookup_join(served_offers, names, "product_id", how="inner")
        .filter("first.uploaded_at IS NULL OR first.uploaded_at <= served_at")
        .join(active_listings, ["reply_id", "position"], "left")
        .groupBy("reply_id")
        .agg(
            collect_list(
                struct("position", "product_id", "product_name", "price", "is_listed")
            ).alias("offers")
        )
    )


def _best_matching_offer(
    candidates: Column, preceding_text: Column, price: Column
) -> Column:
    def with_sort_key(offer: Column) -> Column:
        neg_name_length = -length(offer["product_name"])
        price_mismatch = ~is_same_price(offer["price"], price)
        return struct(
            neg_name_length.alias("shortness"),
            price_mismatch.alias("disagrees"),
            offer.alias("offer"),
        )

    matches = F.filter(
        candidates, lambda offer: preceding_text.contains(offer["product_name"])
    )
    return array_min(transform(matches, with_sort_key))["offer"]


def audit_prices(
    replies: DataFrame, products: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Return one row per dollar amount in a successful reply, with the matched offered product and an audit status.

    Each amount is matched to the longest current or former product name that precedes it on the same line,
    after the previous amount. Ties are broken by matching price, then by earliest position.
    """
    parsed = extract_replies(replies.dropDuplicates(["reply_id"])).drop(
        "response", "choices"
    )
    parsed = materialize(parsed).dropna(subset="reply")
    quotes = zip_with(
        extract_prices(col("reply")),
        split("reply", PRICE_PATTERN),
        lambda price, preceding_text: struct(
            price.alias("price"),
            _best_matching_offer(
                col("offers"), substring_index(preceding_text, "\n", -1), price
            ).alias("offer"),
        ),
    )
    with_candidates = parsed.join(
        _build_product_candidates(offers(parsed), products, uploads), "reply_id", "left"
    )
    exploded = with_candidates.select(
        "reply_id", posexplode(quotes).alias("place", "quote")
    ).filter("quote.price IS NOT NULL")
    quoted_price = col("quote.price")
    offer = col("quote.offer")
    status = (
        when(offer.isNull(), "unidentified")
        .when(offer["is_listed"].isNull(), "unlisted")
        .when(offer["price"].isNull(), "unpriced")
        .when(is_same_price(offer["price"], quoted_price), "correct")
        .otherwise("wrong")
    )
    report = exploded.select(
        "reply_id",
        col("place") + 1,
        offer["product_id"],
        quoted_price,
        offer["price"],
        status,
    )
    return report.toDF(
        "reply_id", "quote_no", "product_id", "quoted_price", "catalog_price", "status"
    )
