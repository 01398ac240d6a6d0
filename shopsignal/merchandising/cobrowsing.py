"""Product co-occurrence within browsing sessions.

Pair counting is quadratic in session length, and a crawler's session can contain the whole catalog, so pairs
are only enumerated for sessions of bounded length. Long sessions are still fully counted: a product's top
neighbours either share a short session with it, or are its top neighbours over long sessions alone. The latter
come from a top-k search that does not enumerate pairs. All candidate pairs are then counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    stack,
)

from shopsignal.browsing.sessions import distinct_session_products
from shopsignal.operators.joins import (
    count_shared_elements,
    lookup_join,
    with_group_size,
)
from shopsignal.operators.sparse_search import sparse_topk
from shopsignal.operators.topk import top_per_key
from shopsignal.session import materialize, repartition_across_cores

MAX_SHORT_SESSION_PRODUCTS = 256
MAX_LISTED_SESSIONS = 10_000


def _count_short_session_pairs(session_products: DataFrame) -> DataFrame:
    """Return ``(left, right, shared)`` counts with ``left < right``, aggregated map-side before the shuffle."""
    baskets = (
        repartition_across_cores(session_products, "session_id")
        .groupBy("session_id")
        .agg(sort_array(collect_list("product_id")))
    )
    exploded = baskets.toDF("session_id", "basket").select(
        "basket", posexplode("basket").alias("place", "left")
    )
    pairs = exploded.select(
        "left",
        explode(F.slice("basket", col("place") + 2, size("basket"))).alias("right"),
    )
    return pairs.groupBy("left", "right").agg(count("*").alias("shared"))


def _find_long_session_candidates(
    memberships: DataFrame, n: int, min_shared: int
) -> DataFrame:
    """Return candidate pairs, smaller id first, covering each product's top ``n`` neighbours over long sessions alone."""
    eligible = materialize(
        with_group_size(memberships, "owner", "sessions").filter(
            col("sessions") >= min_shared
        )
    )
    is_within_limit = col("sessions") <= MAX_LISTED_SESSIONS
    vectors = materialize(
        eligible.filter(is_within_limit)
        .groupBy(col("owner").alias("item"))
        .agg(collect_list("element").alias("tokens"))
        .withColumns({"counts": array_repeat(lit(1), size("tokens")), "norm": lit(1.0)})
    )
    candidates = sparse_topk(
        vectors.withColumnRenamed("item", "query"), vectors, n + 1
    ).select("query", "item")
    # A few hot products have too many sessions for collect_list. Count their pairs with a join and rank both directions.
    hot_product_sessions = eligible.filter(~is_within_limit).select(
        col("owner").alias("query"), "element"
    )
    hot_pair_counts = (
        lookup_join(eligible, hot_product_sessions, "element", how="inner")
        .groupBy("query", "owner")
        .count()
    )
    for key_col, other_col in (("query", "owner"), ("owner", "query")):
        candidates = candidates.union(
            top_per_key(
                hot_pair_counts, [key_col], [desc("count"), other_col], n + 1
            ).select(key_col, other_col)
        )
    return candidates.filter("query <> item").select(
        least("query", "item"), greatest("query", "item")
    )


def _add_long_session_counts(
    counts: DataFrame, session_products: DataFrame, n: int, min_shared: int
) -> DataFrame:
    memberships = session_products.select("product_id", "session_id").toDF(
        "owner", "element"
    )
    counts = materialize(counts)
    long_session_pairs = _find_long_session_candidates(memberships, n, min_shared)
    candidates = counts.select("left", "right").union(long_session_pairs).distinct()
    combined_counts = counts.union(count_shared_elements(candidates, memberships))
    return combined_counts.groupBy("left", "right").agg(F.sum("shared").alias("shared"))


def cobrowsed_products(
    events: DataFrame,
    n: int = 10,
    min_shared: int = 2,
    short_session: int = MAX_SHORT_SESSION_PRODUCTS,
) -> DataFrame:
    """Return each product's top ``n`` co-browsed products by shared session count, with confidence and lift.

    ``short_session`` only selects the counting strategy for each session; the result is exact for any value.
    """
    session_products = materialize(
        with_group_size(distinct_session_products(events), "session_id", "length")
    )
    num_sessions, max_length = session_products.agg(
        count_distinct("session_id"), F.max("length")
    ).first()
    counts = _count_short_session_pairs(
        session_products.filter(col("length").between(2, short_session))
    )
    if num_sessions and max_length > short_session:
        counts = _add_long_session_counts(
            counts,
            session_products.filter(col("length") > short_session),
            n,
            min_shared,
        )

    symmetric_pairs = counts.filter(col("shared") >= min_shared).select(
        stack(lit(2), "left", "right", "right", "left").alias("product_id", "other_id"),
        col("shared").alias("shared_sessions"),
    )
    top_pairs = top_per_key(
        symmetric_pairs, ["product_id"], [desc("shared_sessions"), "other_id"], n
    )
    session_counts = session_products.groupBy("product_id").count()
    pair_stats = lookup_join(
        top_pairs.join(session_counts, "product_id"),
        session_counts.toDF("other_id", "other_count"),
        "other_id",
    )
    confidence = col("shared_sessions") / col("count")
    lift = confidence / (col("other_count") / num_sessions)
    return pair_stats.select(
        "product_id",
        "position",
        "other_id",
        "shared_sessions",
        confidence.alias("confidence"),
        lift.alias("lift"),
    )
