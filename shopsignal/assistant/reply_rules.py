"""Extract the recommended products from model replies and validate the replies against the prompt's rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    get,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from shopsignal.assistant.template_reply import FEWEST_PICKS, MOST_PICKS, has_perks
from shopsignal.functions.text import has_text, extract_prices, is_same_price


def _product_name_pattern(hits: Column) -> Column:
    """Build a whole-word regex for the hits' product names, ordered so longer names match before their prefixes."""
    names = sort_array(F.filter(hits["product_name"], has_text), asc=False)
    escaped_names = transform(
        names, lambda name: regexp_replace(name, r"\p{Punct}", r"\\$0")
    )
    alternation = array_join(array_append(escaped_names, "(?!)"), "|")
    return concat(lit(r"(?<![\p{L}\p{N}])(?:"), alternation, lit(r")(?![\p{L}\p{N}])"))


def _matches_any_price(price: Column, prices: Column) -> Column:
    return exists(prices, lambda other: is_same_price(price, other))


def _resolve_product_mention(
    hits: Column, name: Column, following_text: Column
) -> Column:
    """Return the first hit named ``name`` whose price is quoted in ``following_text``, else the first unpriced one."""
    name_matches = F.filter(hits, lambda hit: hit["product_name"] == name)
    price_matches = F.filter(
        name_matches,
        lambda hit: _matches_any_price(hit["price"], extract_prices(following_text)),
    )
    return get(
        concat(
            price_matches, F.filter(name_matches, lambda hit: hit["price"].isNull())
        ),
        0,
    )


def validate_replies(calls: DataFrame) -> DataFrame:
    """Add ``picks`` (the distinct ``hits`` each ``reply`` recommends) and ``broken_rule`` (null for valid replies).

    A price that matches no pick and is not in the user's message is treated as recommending another product.
    """
    hits, reply, profile, picks = map(col, ("hits", "reply", "profile", "picks"))
    mentions = regexp_extract_all(reply, _product_name_pattern(hits), 0)
    parsed = calls.withColumns(
        {"_names": mentions, "_gaps": split(reply, _product_name_pattern(hits))}
    )
    resolved_hits = transform(
        "_names",
        lambda name, i: _resolve_product_mention(hits, name, col("_gaps")[i + 1]),
    )
    known_prices = concat(picks["price"], extract_prices(col("user_message")))
    violations = {
        "no_reply": reply.isNull(),
        "price": size(array_except("_names", picks["product_name"])) > 0,
        "product_count": ~size(picks).between(
            least(size(hits), lit(FEWEST_PICKS)), MOST_PICKS
        ),
        "other_product": exists(
            extract_prices(reply),
            lambda price: ~_matches_any_price(price, known_prices),
        ),
        "first_name": ~reply.contains(profile["first_name"]),
        "tier": ~reply.contains(profile["loyalty_tier"]),
        "perks": has_perks(profile) & ~reply.rlike("(?i)perks|early access"),
    }
    broken_rule = coalesce(
        *(when(is_violated, rule) for rule, is_violated in violations.items())
    )
    with_picks = parsed.withColumn(
        "picks", array_distinct(array_compact(resolved_hits))
    )
    return with_picks.withColumn("broken_rule", broken_rule).drop("_names", "_gaps")
