"""Data quality and freshness checks for ingested events."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    unix_seconds,
    when,
)

from shopsignal.functions.intent import INTENT_WEIGHTS, is_event_type
from shopsignal.functions.times import HOUR_SECONDS, utc_day
from shopsignal.operators.joins import lookup_join
from shopsignal.schemas import LANDED_EVENT
from shopsignal.session import materialize


def _validation_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true for rows violating it."""
    return {
        "no_customer": col("customer_id").isNull(),
        "unknown_customer": col("lacks_profile").isNotNull(),
        "unknown_product": col("product_id").isNotNull() & col("in_catalog").isNull(),
        "unknown_type": col("event_type").isNull() | ~is_event_type(*INTENT_WEIGHTS),
        "no_category": col("category").isNull(),
        "category_mismatch": col("category") != col("product_category"),
        "bad_time": col("event_timestamp").isNull(),
        "bad_duration": is_event_type("view")
        & (coalesce("duration_seconds", lit(-1)) < 0),
        "repeated_id": col("copies").isNotNull(),
    }


def find_invalid_events(
    events: DataFrame, products: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each event row that would distort interest scores once, with its violations in ``broken_rules``.

    Unknown customers and duplicate ids are materialized first. Both are usually small enough to broadcast,
    which avoids shuffling the events for those joins.
    """
    event_customers = events.select("customer_id", lit(True).alias("lacks_profile"))
    by_customer = (
        event_customers.union(profiles.select("customer_id", lit(False)))
        .dropna()
        .groupBy("customer_id")
    )
    unknown_customers = materialize(
        by_customer.agg(bool_and("lacks_profile").alias("lacks_profile")).filter(
            "lacks_profile"
        )
    )
    catalog = products.select(
        "product_id",
        col("category").alias("product_category"),
        lit(True).alias("in_catalog"),
    )
    duplicate_ids = materialize(
        events.groupBy("event_id").agg(count("*").alias("copies")).filter("copies > 1")
    )
    joined = lookup_join(
        lookup_join(
            lookup_join(events, unknown_customers, "customer_id"), catalog, "product_id"
        ),
        duplicate_ids,
        "event_id",
    )
    violations = array_compact(
        array(
            *(
                when(is_violated, name)
                for name, is_violated in _validation_rules().items()
            )
        )
    )
    return joined.filter(reduce(or_, _validation_rules().values())).select(
        *LANDED_EVENT.names, violations.alias("broken_rules")
    )


def validation_report(events: DataFrame, invalid_events: DataFrame) -> DataFrame:
    """Count total events and validation failures per landing day and rule."""
    day = utc_day(col("landed_at")).alias("landed_day")
    daily_counts = events.groupBy(day).agg(count("*").alias("row_count"))
    failures = invalid_events.select(day, explode("broken_rules").alias("rule"))
    failure_counts = failures.groupBy("landed_day", "rule").agg(
        count("*").alias("failed_rows")
    )
    checks = daily_counts.withColumn("rule", explode(lit(list(_validation_rules()))))
    return checks.join(failure_counts, ["landed_day", "rule"], "left").fillna(
        0, ["failed_rows"]
    )


def lateness_report(events: DataFrame) -> DataFrame:
    """Count events per landing day and delay bucket: within 1h, within 48h, later, future-dated or no timestamp."""
    delay = col("delay")
    bucket = (
        when(delay.isNull(), "no_time")
        .when(delay < 0, "future")
        .when(delay <= HOUR_SECONDS, "within_1h")
        .when(delay <= 48 * HOUR_SECONDS, "within_48h")
        .otherwise("later")
    )
    bucket_stats = (
        events.withColumn(
            "delay", unix_seconds("landed_at") - unix_seconds("event_timestamp")
        )
        .groupBy(utc_day(col("landed_at")).alias("landed_day"), bucket.alias("band"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            F.max(delay).alias("max_delay_seconds"),
        )
    )
    day_total = F.sum("row_count").over(Window.partitionBy("landed_day"))
    return bucket_stats.withColumn("day_share", col("row_count") / day_total)
