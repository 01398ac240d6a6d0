"""Identify the customer in each request and build their context: profile, top categories and recent activity."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    lit,
    size,
    struct,
    when,
)

from shopsignal import tables
from shopsignal.browsing.activity import (
    ACTIVITY_FIELDS,
    enrich_recent,
    latest_distinct_values,
    recent_activity,
)
from shopsignal.customers.profiles import current_profiles
from shopsignal.functions.chat import (
    CUSTOMER_ID_PATTERN,
    extract_customer_id,
    last_message,
)
from shopsignal.functions.text import join_text
from shopsignal.interest.scores import (
    INTEREST_FIELDS,
    category_interest,
    top_categories,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.operators.topk import collect_ranked
from shopsignal.sources.archive import Archive
from shopsignal.sources.warehouse import Warehouse

# Email address and signup date are excluded so they cannot leak into a prompt or reply.
PROFILE_FIELDS = (
    "first_name",
    "last_name",
    "loyalty_tier",
    "total_purchases",
    "ltv",
    "last_purchase_date",
)

_ARRAY_COLUMNS = ("categories", "activity")


@dataclass(frozen=True)
class Depths:
    """Limits on the number of top categories, hours of activity and retrieved products."""

    top_n: int = 5
    hours: int = 48
    num_results: int = 10

    @property
    def period(self) -> timedelta:
        """The activity lookback window."""
        return timedelta(hours=self.hours)


@dataclass(frozen=True)
class ShopperTables:
    """Source tables for customer context. Omitting a table omits the corresponding context column."""

    profiles: DataFrame | None = None
    interest: DataFrame | None = None
    enriched: DataFrame | None = None
    as_of: datetime | None = None

    @classmethod
    def stored_in(
        cls, warehouse: Warehouse, as_of: datetime | None = None
    ) -> ShopperTables:
        """Read the profile, interest and enriched event tables maintained by the scheduled jobs."""
        table_names = (
            tables.BRONZE_PROFILES,
            tables.GOLD_INTEREST,
            tables.SILVER_EVENTS,
        )
        return cls(*(warehouse.read(name) for name in table_names), as_of)

    @classmethod
    def browsing_in(
        cls, archive: Archive, as_of: datetime, limits: Depths = Depths()
    ) -> ShopperTables:
        """Compute interest and enriched events from an archive's raw events, omitting profiles."""
        enriched = enrich_recent(
            archive.events(as_of - limits.period),
            archive.products(),
            as_of,
            limits.period,
        )
        return cls(None, category_interest(archive.events()), enriched, as_of)

    @classmethod
    def derived_from(
        cls, archive: Archive, as_of: datetime, limits: Depths = Depths()
    ) -> ShopperTables:
        """Compute all three source tables from an archive."""
        return replace(
            cls.browsing_in(archive, as_of, limits), profiles=archive.profiles()
        )


def identify_customers(
    requests: DataFrame, pattern: str = CUSTOMER_ID_PATTERN
) -> DataFrame:
    """Deduplicate retried requests and extract each one's last ``message`` and the ``customer_id`` it contains."""
    last_messages = requests.select(
        "request_id", last_message(col("messages")).alias("message")
    )
    customer_id = extract_customer_id(col("message"), pattern)
    return last_messages.dropDuplicates(["request_id"]).withColumn(
        "customer_id", customer_id
    )


def _fill_null_arrays(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: coalesce(name, array()) for name in _ARRAY_COLUMNS if name in df.columns}
    )


def build_customer_context(
    customers: DataFrame, sources: ShopperTables, limits: Depths = Depths()
) -> DataFrame:
    """Add a ``profile`` struct and ``categories`` and ``activity`` arrays for each distinct ``customer_id``.

    The three are joined independently, so a customer without a profile can still have activity.
    """
    context_dfs = []
    if sources.profiles is not None:
        profiles = current_profiles(sources.profiles)
        context_dfs.append(
            profiles.select("customer_id", struct(*PROFILE_FIELDS).alias("profile"))
        )
    if sources.interest is not None:
        categories = top_categories(sources.interest, limits.top_n)
        context_dfs.append(
            collect_ranked(categories, "customer_id", INTEREST_FIELDS, "categories")
        )
    if sources.enriched is not None:
        activity = recent_activity(sources.enriched, sources.as_of, limits.period)
        context_dfs.append(
            collect_ranked(activity, "customer_id", ACTIVITY_FIELDS, "activity")
        )
    for context_df in context_dfs:
        customers = customers.join(context_df, "customer_id", "left")
    return _fill_null_arrays(customers)


def get_context_for_customer(
    customer_id: str, sources: ShopperTables, limits: Depths = Depths()
) -> DataFrame:
    """Build the context row for one customer. Predicate pushdown lets the scans skip most of the stored data."""
    source_dfs = {
        name: df for name, df in vars(sources).items() if isinstance(df, DataFrame)
    }
    filtered_dfs = {
        name: df.filter(col("customer_id") == customer_id)
        for name, df in source_dfs.items()
    }
    customer = (
        next(iter(source_dfs.values()))
        .sparkSession.range(1)
        .select(lit(customer_id).alias("customer_id"))
    )
    return build_customer_context(customer, replace(sources, **filtered_dfs), limits)


def get_context_for_requests(
    requests: DataFrame, sources: ShopperTables, limits: Depths = Depths()
) -> DataFrame:
    """Build context only for the customers identified in ``requests``.

    Events and profiles are not pre-filtered to these customers: that would shuffle a hot key's rows before
    the per-customer limit is applied.
    """
    customer_ids = requests.select("customer_id").dropna().distinct()
    if sources.interest is not None:
        # Use an inner join: Spark would push a semi join below a derived table's aggregation and shuffle every event.
        sources = replace(
            sources, interest=sources.interest.join(customer_ids, "customer_id")
        )
    return build_customer_context(customer_ids, sources, limits)


def attach_context(requests: DataFrame, context: DataFrame) -> DataFrame:
    """Left join customer context onto requests. Anonymous or unknown customers get empty context."""
    return _fill_null_arrays(lookup_join(requests, context, "customer_id"))


def expand_query(message: Column, categories: Column, activity: Column) -> Column:
    """Append the customer's top categories, brands and styles to the message to personalize the search."""
    expansion_terms = {
        "Interests": array_compact(F.slice(categories["category"], 1, 3)),
        "Brands": latest_distinct_values(activity, "brand"),
        "Styles": latest_distinct_values(activity, "subcategory"),
    }
    sections = (
        when(size(values) > 0, join_text(": ", label, array_join(values, ", ")))
        for label, values in expansion_terms.items()
    )
    return join_text(". ", message, *sections)


def with_search_text(requests: DataFrame) -> DataFrame:
    """Add the expanded query as ``search_text`` to requests that already have context columns."""
    return requests.withColumn(
        "search_text", expand_query(col("message"), col("categories"), col("activity"))
    )
