"""Streaming jobs for the assistant: request serving, index sync and conversion attribution."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, col, explode, lit, sequence, struct

from shopsignal import tables
from shopsignal.assistant.context import identify_customers
from shopsignal.assistant.models import ChatModel
from shopsignal.assistant.recommend import answer
from shopsignal.assistant.reply_log import OFFER_KEY, cart_additions, signed_in_offers
from shopsignal.catalog.descriptions import with_descriptions
from shopsignal.catalog.uploads import each_upload, resolve_repeats
from shopsignal.functions.times import (
    seconds_between,
    shift_timestamp,
    time_bucket,
    utc_day,
)
from shopsignal.operators.joins import lookup_join
from shopsignal.search.embedders import Embedder, TokenCountEmbedder
from shopsignal.search.index import LiveIndex, sync_index, get_synced_catalog_time
from shopsignal.session import materialize
from shopsignal.sources.archive import with_event_timestamp
from shopsignal.sources.layouts import Plain, partition_day
from shopsignal.sources.warehouse import Warehouse
from shopsignal.streaming.jobs import (
    StreamJob,
    append_batches,
    deduplicate_new_keys,
    for_each_batch,
    with_key_counts,
    make_idempotent_writer,
)

LIVE_RESPONSES = "live_assistant_responses"
OFFER_CARTS = "live_offer_carts"
OFFER_CART_HISTORY = "past_offers_and_carts"


def answer_requests(
    warehouse: Warehouse,
    requests: DataFrame,
    embedder: Embedder = TokenCountEmbedder(),
    model: ChatModel | None = None,
    num_results: int = 10,
) -> StreamJob:
    """Append one response per ``request_id``. Retries are deduplicated before processing, however late they arrive.

    Each batch uses the current versions of the warehouse's context table and product index.
    """
    index = LiveIndex(warehouse, embedder, num_results)

    def generate_responses(batch: DataFrame) -> DataFrame:
        new_requests = identify_customers(
            deduplicate_new_keys(materialize(batch), "request_id")
        )
        return answer(
            new_requests,
            warehouse.read(tables.CUSTOMER_CONTEXT),
            index.current(),
            model,
            num_results,
        )

    return append_batches(
        warehouse,
        LIVE_RESPONSES,
        with_key_counts(requests, "request_id"),
        generate_responses,
    )


def sync_index_with_uploads(
    warehouse: Warehouse, uploads: DataFrame, embedder: Embedder = TokenCountEmbedder()
) -> StreamJob:
    """Sync the stored index to each upload in turn. Uploads must arrive in time order and not span micro-batches.

    The index records the last upload applied, so none is skipped or applied twice after a restart.
    """

    def apply_uploads(batch: DataFrame, _: int) -> None:
        for uploaded_at, upload in each_upload(
            batch, after=get_synced_catalog_time(warehouse)
        ):
            sync_index(
                warehouse,
                with_descriptions(resolve_repeats(upload)),
                embedder,
                uploaded_at,
            )

    return for_each_batch(warehouse, [tables.PRODUCT_INDEX], uploads, apply_uploads)


def _union_with_history(
    new_rows: DataFrame, history: DataFrame, window: timedelta
) -> DataFrame:
    """Union new offers and carts with history rows they may match or duplicate, then deduplicate and flag ``is_new``."""
    time = col("time")
    window_days = explode(
        sequence(
            utc_day(shift_timestamp(time, -window)),
            utc_day(shift_timestamp(time, window)),
        )
    )
    days = [day for (day,) in new_rows.select(window_days).distinct().collect()]
    pruned_history = history.filter(col("day").isin(days) | col("day").isNull())
    matching_history = lookup_join(
        pruned_history,
        new_rows.select(*OFFER_KEY).distinct(),
        *OFFER_KEY,
        how="left_semi",
    )
    combined = new_rows.withColumn("is_new", lit(True)).union(
        matching_history.select(*new_rows.columns, lit(False))
    )
    return materialize(
        combined.groupBy(*new_rows.columns).agg(bool_and("is_new").alias("is_new"))
    )


def _find_new_matches(offers_and_carts: DataFrame, window: timedelta) -> DataFrame:
    """Return new offer-cart matches. Window-sized time buckets in the join key limit each cart to two buckets."""
    window_seconds = int(window.total_seconds())
    bucket = time_bucket(col("time"), window_seconds)
    offer = struct("reply_id", "time", "position", "is_new")
    offers = offers_and_carts.dropna(subset="reply_id").select(
        *OFFER_KEY, bucket.alias("slot"), offer.alias("offer")
    )
    carts = offers_and_carts.dropna(subset="event_id").withColumn(
        "slot", explode(array(bucket - 1, bucket))
    )
    return (
        lookup_join(carts, offers, *OFFER_KEY, "slot", how="inner")
        .filter(
            seconds_between(col("offer.time"), col("time")).between(0, window_seconds)
        )
        .filter("is_new OR offer.is_new")
        .select(
            "offer.reply_id",
            "event_id",
            "product_id",
            "time",
            "customer_id",
            "offer.time",
            "offer.position",
        )
        .toDF(
            "reply_id",
            "event_id",
            "product_id",
            "carted_at",
            "customer_id",
            "served_at",
            "position",
        )
    )


def match_offers_to_carts(
    warehouse: Warehouse,
    replies: DataFrame,
    events: DataFrame,
    window: timedelta = timedelta(hours=1),
) -> StreamJob:
    """Append each offered product that the customer added to the cart within ``window``.

    Late data on either side must still match, so a stream-stream join would need unbounded state. Instead, both
    sides are appended to a table partitioned by day, and each batch is joined only with the relevant partitions.
    """

    def find_matches(new_rows: DataFrame) -> DataFrame:
        if not warehouse.exists(OFFER_CART_HISTORY):
            return _find_new_matches(new_rows.withColumn("is_new", lit(True)), window)
        return _find_new_matches(
            _union_with_history(new_rows, warehouse.read(OFFER_CART_HISTORY), window),
            window,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch_offers = signed_in_offers(
            batch.dropna(subset="reply_id")
        ).withColumnRenamed("served_at", "time")
        batch_carts = (
            batch.select(*carts.columns)
            .dropna()
            .distinct()
            .withColumnRenamed("carted_at", "time")
        )
        new_rows = materialize(
            batch_offers.unionByName(batch_carts, allowMissingColumns=True)
        )
        # Write matches first, so a retried batch is never matched against its own rows in the history table.
        make_idempotent_writer(warehouse, OFFER_CARTS, warehouse.append, find_matches)(
            new_rows, batch_id
        )
        append_history = make_idempotent_writer(
            warehouse,
            OFFER_CART_HISTORY,
            partial(warehouse.append, layout=history_layout),
        )
        append_history(
            new_rows.withColumn("day", partition_day(new_rows, "time")), batch_id
        )

    carts = cart_additions(with_event_timestamp(events))
    history_layout = Plain(["day"], [*OFFER_KEY, "time"])
    replies_and_carts = replies.drop("response").unionByName(
        carts, allowMissingColumns=True
    )
    return for_each_batch(
        warehouse, [OFFER_CARTS, OFFER_CART_HISTORY], replies_and_carts, process_batch
    )
