"""Expressions for string concatenation, normalisation, tokenization and number formatting."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    format_number,
    lit,
    regexp_extract_all,
    transform,
    translate,
)

# Matches a dollar amount in free text, such as $19.9 or $1,234.50.
PRICE_PATTERN = r"\$([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?)"


def join_text(separator: str, *parts: Column | str) -> Column:
    """Concatenate columns and string literals with ``separator``, skipping nulls but keeping empty strings."""
    return concat_ws(separator, *(lit(part) for part in parts))


def fill_template(template: str, resolve_field: Callable[[str], Column]) -> Column:
    """Replace each ``{name}`` in ``template`` with ``resolve_field(name)``. Braces in the data are preserved."""
    parts = []
    for literal, name, _, _ in string.Formatter().parse(template):
        parts.append(lit(literal))
        if name is not None:
            parts.append(resolve_field(name))
    return concat(*parts)


def has_text(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase ASCII alphanumeric tokens, in order. Null input returns an empty array."""
    return regexp_extract_all(ascii_lower(coalesce(text, lit(""))), lit("[a-z0-9]+"), 0)


def _format_decimal(number: Column, pattern: str) -> Column:
    # Unlike printf, this applies half-even rounding to the double's exact binary value.
    return call_function("format_number", number, lit(pattern))


def extract_prices(text: Column) -> Column:
    """Extract the dollar amounts in ``text`` as doubles, in order of appearance."""
    amounts = regexp_extract_all(text, lit(PRICE_PATTERN), 1)
    return transform(amounts, lambda amount: translate(amount, ",", "").cast("double"))


def is_same_price(left: Column, right: Column) -> Column:
    """Check whether two prices differ by less than half a cent. Returns false if either is null."""
    return coalesce(F.abs(left - right) < 0.005, lit(False))


def format_price(price: Column) -> Column:
    """Format a price for display, such as ``$1,234.50``. Null input returns just ``$``."""
    return join_text("", "$", format_number(price, 2))


def format_cents(amount: Column) -> Column:
    """Format an amount with exactly two decimal places and no thousands separators: ``1234.50``."""
    return _format_decimal(amount, "0.00")


def format_amount(amount: Column) -> Column:
    """Format an amount with one or two decimal places and no thousands separators: ``19.9``, ``20.0``, ``19.99``."""
    return _format_decimal(amount, "0.0#")


def format_score(score: Column) -> Column:
    """Format an interest score with exactly one decimal place."""
    return _format_decimal(score, "0.0")


def format_similarity(similarity: Column) -> Column:
    """Format a similarity with one to six decimal places, without scientific notation."""
    return _format_decimal(similarity, "0.0#####")
