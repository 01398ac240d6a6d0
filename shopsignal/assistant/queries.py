"""Run each assistant stage on an archive directory. Tables are written under ``target``, or to scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from itertools import product, starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal import tables
from shopsignal.assistant import (
    backtest,
    context,
    models,
    price_audit,
    prompts,
    recommend,
    reply_log,
)
from shopsignal.assistant.context import Depths, ShopperTables
from shopsignal.assistant.models import DRY_RUN_MODEL, ChatModel
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.catalog.history import build_catalog_history
from shopsignal.customers.profiles import current_profiles, known_customers
from shopsignal.functions.chat import FIVE_DIGIT_ID_PATTERN, extract_customer_id
from shopsignal.interest.scores import category_interest
from shopsignal.operators.joins import lookup_join
from shopsignal.schemas import PROFILE
from shopsignal.search.embedders import Embedder, TokenCountEmbedder
from shopsignal.search.index import ProductIndex, build_index, build_transient_index
from shopsignal.search.text_search import attach_hits, search_products
from shopsignal.session import materialize
from shopsignal.sources.archive import SNAPSHOT_TIME, TRAINING_CUTOFF, Archive
from shopsignal.sources.warehouse import Warehouse

RETRY_TABLE = "assistant_retries"
BACKTEST_PARAM_GRID = tuple(starmap(Depths, product((1, 5), (48, 168), (5, 10, 20))))


def _index(archive: Archive) -> ProductIndex:
    return build_transient_index(with_descriptions(archive.products()))


def _build_all_customer_context(archive: Archive, sources: ShopperTables) -> DataFrame:
    return context.build_customer_context(
        known_customers(archive.profiles(), archive.raw_events()), sources
    )


def _load_requests_with_context(archive: Archive, sources: ShopperTables) -> DataFrame:
    requests = context.identify_customers(archive.requests())
    return context.attach_context(
        requests, context.get_context_for_requests(requests, sources)
    )


def request_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each request's last message and its customer id, both in full and truncated to five digits."""
    requests = context.identify_customers(Archive(spark, data_dir).requests())
    return requests.withColumn(
        "five_digit_id", extract_customer_id(col("customer_id"), FIVE_DIGIT_ID_PATTERN)
    )


def profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current customer profile for each request, dropping requests with no match."""
    archive = Archive(spark, data_dir)
    requests = context.identify_customers(archive.requests())
    profiles = current_profiles(archive.profiles())
    return lookup_join(requests, profiles, "customer_id", how="inner").select(
        "request_id", *PROFILE.names
    )


def customer_context(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Publish one precomputed context record per customer, so serving needs only a single lookup."""
    archive = Archive(spark, data_dir)
    records = _build_all_customer_context(
        archive, ShopperTables.derived_from(archive, as_of)
    )
    stored = Warehouse(spark, target).replace(tables.CUSTOMER_CONTEXT, records)
    return stored.select(
        "customer_id",
        "profile.first_name",
        "profile.loyalty_tier",
        "categories",
        "activity",
    )


def request_context(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each request with its customer's profile, top categories and recently browsed products."""
    archive = Archive(spark, data_dir)
    return _load_requests_with_context(
        archive, ShopperTables.derived_from(archive, as_of)
    ).select(
        "request_id",
        "customer_id",
        col("profile").isNotNull().alias("has_profile"),
        "profile.first_name",
        "profile.loyalty_tier",
        "profile.ltv",
        col("categories.category").alias("categories"),
        col("activity.product_id").alias("recent_ids"),
        col("activity.product_name").alias("recent_names"),
    )


def expanded_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Expand each request's message with its customer's categories, brands and styles."""
    archive = Archive(spark, data_dir)
    requests = _load_requests_with_context(
        archive, ShopperTables.browsing_in(archive, as_of)
    )
    return context.with_search_text(requests).select(
        "request_id", "customer_id", "search_text"
    )


def personalized_search(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the top ten products for each request, based on its message and the customer's browsing history."""
    searches = materialize(expanded_queries(spark, data_dir, as_of).drop("customer_id"))
    return search_products(
        searches, "search_text", _index(Archive(spark, data_dir))
    ).drop("search_text")


def profile_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each customer's profile as prompt text."""
    archive = Archive(spark, data_dir)
    customers = _build_all_customer_context(
        archive, ShopperTables(profiles=archive.profiles())
    )
    return customers.select(
        "customer_id", prompts.render_profile(col("profile")).alias("profile_text")
    )


def category_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each customer's top categories as prompt text."""
    archive = Archive(spark, data_dir)
    customers = _build_all_customer_context(
        archive, ShopperTables(interest=category_interest(archive.events()))
    )
    return customers.select(
        "customer_id",
        prompts.render_categories(col("categories")).alias("categories_text"),
    )


def activity_texts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Render each customer's recent browsing activity as prompt text."""
    archive = Archive(spark, data_dir)
    customers = _build_all_customer_context(
        archive, replace(ShopperTables.browsing_in(archive, as_of), interest=None)
    )
    return customers.select(
        "customer_id", prompts.render_activity(col("activity")).alias("activity_text")
    )


def product_match_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the hits for each pending search as prompt text."""
    archive = Archive(spark, data_dir)
    searches = attach_hits(archive.searches(), "query_text", _index(archive))
    return searches.select(
        "query_id", prompts.render_products(col("hits")).alias("products_text")
    )


def assistant_prompts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Build model-agnostic system and user messages for each request."""
    archive = Archive(spark, data_dir)
    requests = context.identify_customers(archive.requests())
    context_df = context.get_context_for_requests(
        requests, ShopperTables.derived_from(archive, as_of)
    )
    return recommend.build_grounded_prompts(
        requests, context_df, _index(archive)
    ).select(
        "request_id",
        "profile_text",
        "categories_text",
        "activity_text",
        "products_text",
        "system_message",
        "user_message",
    )


def recommend_batch(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    model: ChatModel | None = None,
    embedder: Embedder = TokenCountEmbedder(),
    top_n: int = Depths.top_n,
    hours: int = Depths.hours,
    num_results: int = Depths.num_results,
) -> DataFrame:
    """Generate and store one response per pending request, using the offline template unless ``model`` is given."""
    archive = Archive(spark, data_dir)
    warehouse = Warehouse(spark, target)
    limits = Depths(top_n, hours, num_results)
    index = build_index(warehouse, with_descriptions(archive.products()), embedder)
    sources = ShopperTables.derived_from(archive, as_of, limits)
    responses = recommend.recommend(archive.requests(), sources, index, model, limits)
    return warehouse.replace(recommend.RESPONSES_TABLE, responses).drop(
        *recommend.AUDIT_COLUMNS
    )


def retrieval_depth_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[Depths] = BACKTEST_PARAM_GRID,
    cutoff: datetime = TRAINING_CUTOFF,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Measure retrieval recall on post-cutoff cart additions for several context and search limits."""
    archive = Archive(spark, data_dir)
    return backtest.retrieval_backtest(
        archive.events(), _index(archive), cutoff, as_of, settings
    )


def model_replies_generate(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    model: ChatModel = DRY_RUN_MODEL,
) -> DataFrame:
    """Run ``model`` on every prompt and store its first choice; failed calls are also written to a retry table.

    Pass a ``ChatModel`` that wraps your language model. The default is a dry-run stub that quotes the prompt.
    """
    warehouse = Warehouse(spark, target)
    prompts_df = assistant_prompts(spark, data_dir, as_of).select(
        "request_id", "system_message", "user_message"
    )
    responses = models.generate_replies(prompts_df, model, "request_id")
    parsed = warehouse.replace("model_replies", models.extract_replies(responses))
    warehouse.replace(
        "model_retries", parsed.filter("status <> 'ok'").drop("reply", "choices")
    )
    return parsed.select("request_id", "status", "reply")


def model_reply_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse logged raw responses into chat responses and write failed calls to a retry table."""
    responses = Archive(spark, data_dir).replies().dropDuplicates(["reply_id"])
    parsed = materialize(models.extract_replies(responses))
    Warehouse(spark, target).replace(
        RETRY_TABLE, parsed.filter("status <> 'ok'").drop("reply", "choices")
    )
    return parsed.select("reply_id", "status", "choices")


def reply_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each logged reply against the assistant's rules."""
    archive = Archive(spark, data_dir)
    return reply_log.audit_replies(
        archive.replies(), archive.products(), archive.profiles()
    )


def reply_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each price in a logged reply against the product's catalog price as of serving time."""
    archive = Archive(spark, data_dir)
    return price_audit.audit_prices(
        archive.replies(), archive.products(), archive.uploads()
    )


def offer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 24-hour add-to-cart conversion rate of offered products, by serving day and list position."""
    archive = Archive(spark, data_dir)
    return reply_log.attribute_offer_conversions(archive.replies(), archive.events())


def stale_offer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily count and share of offers for products that were not in the catalog at serving time."""
    archive = Archive(spark, data_dir)
    return reply_log.stale_offers(
        archive.replies(), build_catalog_history(archive.products(), archive.uploads())
    )
