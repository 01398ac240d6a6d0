"""Recent browsing activity per customer."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, desc

from shopsignal.browsing.enrichment import enrich_clickstream
from shopsignal.browsing.silver import EVENT_DATE
from shopsignal.functions.text import has_text
from shopsignal.functions.times import timestamp_literal, utc_day
from shopsignal.operators.topk import ascending, collect_ranked, top_per_key

RECENT_WINDOW = timedelta(hours=48)
MAX_RECENT_EVENTS = 20

# Number of most recent events used for query expansion or included in a prompt.
MAX_PREFERENCE_EVENTS = 10

ACTIVITY_FIELDS = (
    "event_type",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "event_timestamp",
)


def filter_recent(
    events: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Filter to signed-in events at or after ``as_of - lookback``. ``as_of`` defaults to the current time.

    There is no upper bound, so events with future timestamps from device clock skew are kept. When reading the
    silver table, older date partitions are pruned.
    """
    start = timestamp_literal((as_of or datetime.now(UTC)) - lookback)
    if EVENT_DATE in events.columns:
        events = events.filter(
            col(EVENT_DATE).isNull() | (col(EVENT_DATE) >= utc_day(start))
        )
    return events.filter(
        col("customer_id").isNotNull() & (col("event_timestamp") >= start)
    )


def get_latest_events(events: DataFrame, n: int = MAX_RECENT_EVENTS) -> DataFrame:
    """Return the latest ``n`` events per customer with their ``position``, breaking ties deterministically."""
    newest_first = [desc("event_timestamp"), desc("event_id")]
    order_by = newest_first + ascending(["event_type", "product_id", "category"])
    return top_per_key(events, ["customer_id"], order_by, n)


def recent_activity(
    enriched: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = RECENT_WINDOW,
    n: int = MAX_RECENT_EVENTS,
) -> DataFrame:
    """Return the latest ``n`` enriched events per customer within the ``lookback`` window."""
    latest_events = get_latest_events(filter_recent(enriched, as_of, lookback), n)
    return latest_events.select("customer_id", "position", *ACTIVITY_FIELDS)


def enrich_recent(
    events: DataFrame,
    products: DataFrame,
    as_of: datetime | None = None,
    lookback: timedelta = RECENT_WINDOW,
) -> DataFrame:
    """Enrich only the events ``recent_activity`` needs. Filtering first limits join input from high-volume accounts."""
    return enrich_clickstream(
        get_latest_events(filter_recent(events, as_of, lookback)), products
    )


def latest_distinct_values(
    activity: Column, field: str, max_events: int = MAX_PREFERENCE_EVENTS, n: int = 5
) -> Column:
    """Return up to ``n`` distinct non-empty values of ``field`` from the first ``max_events`` records, newest first."""
    values = F.filter(F.slice(activity[field], 1, max_events), has_text)
    return F.slice(array_distinct(values), 1, n)


def recent_brands_styles(
    activity: DataFrame, max_events: int = MAX_PREFERENCE_EVENTS, n: int = 5
) -> DataFrame:
    """Return the ``brands`` and ``styles`` from each customer's latest ``recent_activity`` rows."""
    activity_by_customer = collect_ranked(
        activity, "customer_id", ["brand", "subcategory"], "activity"
    )
    return activity_by_customer.select(
        "customer_id",
        latest_distinct_values(col("activity"), "brand", max_events, n).alias("brands"),
        latest_distinct_values(col("activity"), "subcategory", max_events, n).alias(
            "styles"
        ),
    )
