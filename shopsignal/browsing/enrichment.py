"""Enrich events with product details. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopsignal.operators.joins import lookup_join
from shopsignal.sources.archive import with_event_timestamp

# Category is excluded because an event keeps the category of the page where it occurred.
PRODUCT_DETAILS = ("product_name", "subcategory", "brand", "price")

ENRICHED_COLUMNS = (
    "event_id",
    "customer_id",
    "event_type",
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "brand",
    "price",
    "event_timestamp",
    "duration_seconds",
    "session_id",
)


def project_enriched(joined: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the silver table's columns from raw events already joined with product details."""
    return with_event_timestamp(joined).select(*ENRICHED_COLUMNS, *extra_cols)


def enrich_clickstream(events: DataFrame, products: DataFrame) -> DataFrame:
    """Add a parsed timestamp and product details to raw events.

    Events with no matching product are kept with null details. Duplicate ids in ``products`` fan out their events.
    """
    return project_enriched(
        lookup_join(
            events, products.select("product_id", *PRODUCT_DETAILS), "product_id"
        )
    )
