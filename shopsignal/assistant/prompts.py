"""Render a request's context and search hits into a language model prompt."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, col, lit, size, transform, when

from shopsignal.browsing.activity import MAX_PREFERENCE_EVENTS
from shopsignal.functions.text import (
    fill_template,
    format_amount,
    format_score,
    format_similarity,
)

# Entry templates for each prompt section, and fallback text for empty sections.
PROFILE_TEMPLATE = (
    "Name: {first_name} {last_name}\nLoyalty tier: {loyalty_tier}\nTotal purchases: {total_purchases}\n"
    "Lifetime value: ${ltv}\nLast purchase: {last_purchase_date}"
)
CATEGORY_TEMPLATE = "- {category}: score {interest_score} ({event_count} events)"
ACTIVITY_TEMPLATE = "- {event_type} {product_name} ({brand}, ${price})"
PRODUCT_TEMPLATE = (
    "- {product_name} by {brand} — ${price} ({category}/{subcategory}, match: {score})"
)
NO_PROFILE = "No profile found."
NO_CATEGORIES = "No category data."
NO_ACTIVITY = "No recent activity."
NO_PRODUCTS = "No matching products found."
NO_VALUE = "None"
NO_SCORE = "N/A"

PRODUCTS_HEADING = "## Products you may offer"
SYSTEM_TEMPLATE = f"""\
You help the members of a clothing shop's loyalty scheme decide what to buy.

Rules for your answer:
- Open with a greeting that uses the shopper's first name and loyalty tier, where they are known.
- Offer 3 to 5 of the products listed in the last section, and no others.
- Give each one's exact name, its price, and a reason drawn from what you know of the shopper.
- Tell gold and platinum members about their perks or early access.
- Be friendly and brief.

## Who is asking
{{profile_text}}

## Categories they favour
{{categories_text}}

## What they browsed lately
{{activity_text}}

{PRODUCTS_HEADING}
{{products_text}}"""

_NUMBER_FORMATS: dict[str, Callable[[Column], Column]] = {
    "ltv": format_amount,
    "price": format_amount,
    "interest_score": format_score,
    "score": lambda score: coalesce(format_similarity(score), lit(NO_SCORE)),
}


def _render_record(record: Column, layout: str) -> Column:
    def format_field(name: str) -> Column:
        value = (
            _NUMBER_FORMATS[name](record[name])
            if name in _NUMBER_FORMATS
            else record[name].cast("string")
        )
        return coalesce(value, lit(NO_VALUE))

    return fill_template(layout, format_field)


def _render_list(records: Column, layout: str, fallback: str) -> Column:
    lines = transform(records, lambda record: _render_record(record, layout))
    return when(size(records) > 0, array_join(lines, "\n")).otherwise(fallback)


def render_profile(profile: Column) -> Column:
    """Render the customer profile as five lines of text."""
    return when(
        profile.isNotNull(), _render_record(profile, PROFILE_TEMPLATE)
    ).otherwise(NO_PROFILE)


def render_categories(categories: Column) -> Column:
    """Render one line per top category."""
    return _render_list(categories, CATEGORY_TEMPLATE, NO_CATEGORIES)


def render_activity(activity: Column) -> Column:
    """Render the most recent events, one per line."""
    return _render_list(
        F.slice(activity, 1, MAX_PREFERENCE_EVENTS), ACTIVITY_TEMPLATE, NO_ACTIVITY
    )


def render_products(hits: Column) -> Column:
    """Render one line per search hit."""
    return _render_list(hits, PRODUCT_TEMPLATE, NO_PRODUCTS)


def build_prompts(requests: DataFrame, template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """Add the four prompt sections, ``system_message`` and ``user_message`` to requests with context and hits.

    The user message is the customer's original text; the expanded query is used only for retrieval.
    """
    sections = {
        "profile_text": render_profile(col("profile")),
        "categories_text": render_categories(col("categories")),
        "activity_text": render_activity(col("activity")),
        "products_text": render_products(col("hits")),
    }
    messages = {
        "system_message": fill_template(template, col),
        "user_message": col("message"),
    }
    return requests.withColumns(sections).withColumns(messages)
