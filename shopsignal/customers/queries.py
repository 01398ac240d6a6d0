"""Customer jobs that run over an archive directory. Tables are written to ``target`` or a temporary directory."""

from __future__ import annotations

import logging
import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopsignal.browsing.activity import RECENT_WINDOW
from shopsignal.customers import audiences, identity, lookalikes, profiles, segments
from shopsignal.sources.archive import SNAPSHOT_TIME, Archive
from shopsignal.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SECRET_CONFIG_KEY = "spark.shopsignal.masking.secret"
_FALLBACK_SECRET = secrets.token_hex(32)


def profiles_masked(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write a masked profile table for analysts, without names or email addresses.

    Email tokens are keyed by ``secret``, falling back to the ``spark.shopsignal.masking.secret`` config. Only a
    dry run (no ``target``) may omit both; it uses a random secret generated once per process.
    """
    secret = secret or spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        if target:
            raise ValueError(
                f"Pass a secret or set {SECRET_CONFIG_KEY} to publish masked profiles."
            )
        log.warning(
            "No masking secret is set, so these tokens will not match those of another run."
        )
    masked = profiles.mask_profiles(
        Archive(spark, data_dir).profiles(), secret or _FALLBACK_SECRET
    )
    return Warehouse(spark, target).replace("analyst_customer_profiles", masked)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into households by shared email addresses and sessions."""
    archive = Archive(spark, data_dir)
    return identity.resolve_identities(archive.profiles(), archive.raw_events())


def category_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10% of each category's customers by interest score."""
    return audiences.category_audiences(Archive(spark, data_dir).events())


def winback_audience(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return members who browsed recently but last purchased at least 180 days ago."""
    archive = Archive(spark, data_dir)
    return audiences.winback_audience(
        archive.profiles(), archive.events(as_of - RECENT_WINDOW), as_of
    )


def loyalty_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every member from 1 to 5 on purchase recency, frequency and monetary value (RFM)."""
    return audiences.compute_rfm_scores(Archive(spark, data_dir).profiles())


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by the distribution of categories they browse."""
    return segments.customer_segments(Archive(spark, data_dir).raw_events())


def lookalike_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's approximate top five lookalikes by Jaccard similarity of browsed products."""
    return lookalikes.find_lookalike_customers(Archive(spark, data_dir).raw_events())
