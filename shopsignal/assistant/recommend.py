"""Answer a table of chat requests, using joins for per-request lookups and a single batch search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shopsignal.assistant.context import (
    Depths,
    ShopperTables,
    attach_context,
    get_context_for_requests,
    identify_customers,
    with_search_text,
)
from shopsignal.assistant.models import ChatModel, extract_replies, generate_replies
from shopsignal.assistant.prompts import build_prompts
from shopsignal.assistant.reply_rules import validate_replies
from shopsignal.assistant.template_reply import (
    select_recommendations,
    has_perks,
    render_reply,
)
from shopsignal.functions.chat import chat_response
from shopsignal.search.index import ProductIndex
from shopsignal.search.text_search import attach_hits
from shopsignal.session import materialize

RESPONSES_TABLE = "assistant_responses"

# Audit metadata stored alongside each response.
AUDIT_COLUMNS = (
    "search_text",
    "origin",
    "broken_rule",
    "system_message",
    "user_message",
)


def build_grounded_prompts(
    requests: DataFrame, context: DataFrame, index: ProductIndex, k: int = 10
) -> DataFrame:
    """Add context, the top ``k`` ``hits`` for the expanded query, and a prompt built from both to each request."""
    expanded = materialize(with_search_text(attach_context(requests, context)))
    return build_prompts(attach_hits(expanded, "search_text", index, k))


def _with_replies(prompts: DataFrame, model: ChatModel | None) -> DataFrame:
    recommendations = select_recommendations(col("hits"))
    reply = render_reply(
        recommendations, col("profile"), col("categories"), col("activity")
    )
    fallback = {"picks": recommendations, "reply": reply, "origin": lit("offline")}
    if model is None:
        return prompts.withColumns(
            {**fallback, "broken_rule": lit(None).cast("string")}
        )
    replies = extract_replies(generate_replies(prompts, model, "request_id"))
    validated = validate_replies(replies).withColumn("origin", lit("model"))
    is_valid = col("broken_rule").isNull()
    return validated.withColumns(
        {name: when(is_valid, col(name)).otherwise(fallback[name]) for name in fallback}
    )


def answer(
    requests: DataFrame,
    context: DataFrame,
    index: ProductIndex,
    model: ChatModel | None = None,
    k: int = 10,
) -> DataFrame:
    """Return exactly one response per request from ``identify_customers``, using precomputed customer context.

    ``retrieved`` lists the top ``k`` search hits and ``recommended`` lists those offered in the reply. The ``model``
    reply is used only if it passes ``validate_replies``. Otherwise the template reply is used, ``origin`` is
    ``offline`` and ``broken_rule`` gives the reason.
    """
    choice = chat_response(col("reply"))[0]
    return _with_replies(
        build_grounded_prompts(requests, context, index, k), model
    ).select(
        "request_id",
        "customer_id",
        col("hits.product_id").alias("retrieved"),
        col("picks.product_id").alias("recommended"),
        has_perks(col("profile")).alias("perks"),
        choice["index"].alias("choice_index"),
        choice["message"]["role"].alias("role"),
        "reply",
        *AUDIT_COLUMNS,
    )


def recommend(
    requests: DataFrame,
    sources: ShopperTables,
    index: ProductIndex,
    model: ChatModel | None = None,
    limits: Depths = Depths(),
) -> DataFrame:
    """Run ``answer`` on raw ``(request_id, messages)`` rows, including anonymous and empty requests."""
    identified = identify_customers(requests)
    return answer(
        identified,
        get_context_for_requests(identified, sources, limits),
        index,
        model,
        limits.num_results,
    )
