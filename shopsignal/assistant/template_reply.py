"""Render offline replies from a fixed template and the top search hits, using only column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    lit,
    size,
    transform,
    when,
)

from shopsignal.functions.text import format_cents, has_text, join_text

PERK_TIERS = ("gold", "platinum")
FEWEST_PICKS, MOST_PICKS = 3, 5


def has_perks(profile: Column) -> Column:
    """Return whether the customer's loyalty tier includes perks, or false if the profile is null."""
    return coalesce(profile["loyalty_tier"].isin(*PERK_TIERS), lit(False))


def select_recommendations(hits: Column) -> Column:
    """Select the top three hits, plus up to two more with a positive score."""
    return F.filter(
        F.slice(hits, 1, MOST_PICKS),
        lambda hit, i: (i < FEWEST_PICKS) | (hit["score"] > 0),
    )


def _recommendation_reason(
    pick: Column, categories: Column, activity: Column
) -> Column:
    def matches_any(records: Column, field: str) -> Column:
        return has_text(pick[field]) & array_contains(records[field], pick[field])

    return (
        when(matches_any(activity, "product_id"), "it caught your eye recently")
        .when(
            matches_any(activity, "brand"),
            "it is by a brand that you have been browsing",
        )
        .when(
            matches_any(activity, "subcategory"),
            "it is in a style that you have been browsing",
        )
        .when(
            matches_any(categories, "category"),
            "it is from one of your favourite categories",
        )
        .when(pick["score"] > 0, "it is close to what you asked for")
        .otherwise("it is a good place to start")
    )


def render_reply(
    picks: Column, profile: Column, categories: Column, activity: Column
) -> Column:
    """Render a greeting, one line per pick with its price and reason, and a perks note for eligible tiers."""

    def format_offer(pick: Column) -> Column:
        name = when(has_text(pick["product_name"]), pick["product_name"]).otherwise(
            pick["product_id"]
        )
        label = join_text(" at $", name, format_cents(pick["price"]))
        return join_text(
            "",
            "- ",
            label,
            ", because ",
            _recommendation_reason(pick, categories, activity),
            ".",
        )

    greeting = join_text(
        " ",
        concat(join_text(" ", "Hello", profile["first_name"]), lit("!")),
        concat(lit("Thank you for being a "), profile["loyalty_tier"], lit(" member.")),
    )
    offer_lines = join_text(
        "\n", "Here is what I suggest:", transform(picks, format_offer)
    )
    body = when(size(picks) > 0, offer_lines).otherwise(
        "I have nothing to suggest just now."
    )
    perks_note = when(
        has_perks(profile), "Your member perks include early access to new arrivals."
    )
    return join_text("\n", greeting, body, perks_note)
