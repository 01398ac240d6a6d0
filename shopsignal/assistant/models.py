"""Run batch inference on a table of prompts with a user-supplied language model, and parse the raw responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, try_variant_get, when

from shopsignal.assistant.prompts import PRODUCTS_HEADING
from shopsignal.assistant.template_reply import FEWEST_PICKS
from shopsignal.functions.chat import chat_message, chat_response
from shopsignal.functions.parsing import json_type, with_json_object
from shopsignal.session import materialize, repartition_across_cores

# Takes a batch of requests, each with ``messages``, ``max_tokens`` and ``temperature``, and returns a
# chat-completion response for each: JSON text, or a dict such as {"choices": [{"message": {"content": ...}}]}.
CompletionFn = Callable[[list[dict[str, Any]]], list[str | dict[str, Any]]]

_FIRST_CHOICE_CONTENT_PATH = "$.choices[0].message.content"


@dataclass(frozen=True)
class ChatModel:
    """A language model and its settings. ``load`` is called once per task and returns the model.

    After ``max_failures`` consecutive calls raise, the model is considered unavailable and the task fails.
    """

    load: Callable[[], CompletionFn]
    max_tokens: int = 1024
    temperature: float = 0.7
    batch_size: int = 32
    max_failures: int = 20


class _ModelClient:
    """Per-task model client that distinguishes bad requests from an outage."""

    def __init__(self, model: ChatModel) -> None:
        self._complete = model.load()
        self._max_failures = model.max_failures
        self._failures = 0

    def responses(self, requests: list[dict[str, Any]]) -> list[str]:
        """Return raw responses to ``requests``. A failed batch is bisected and retried to isolate bad requests."""
        try:
            responses = self._complete(requests)
        except Exception as error:
            self._failures += 1
            if self._failures >= self._max_failures:
                raise RuntimeError(
                    f"The model failed {self._failures} calls in a row."
                ) from error
            if len(requests) == 1:
                return [
                    json.dumps(
                        {"error": {"type": type(error).__name__, "detail": str(error)}}
                    )
                ]
            middle = len(requests) // 2
            return self.responses(requests[:middle]) + self.responses(requests[middle:])
        if len(responses) != len(requests):
            raise ValueError("The model must return one response per request.")
        self._failures = 0
        return [
            response if isinstance(response, str) else json.dumps(response)
            for response in responses
        ]


def generate_replies(prompts: DataFrame, model: ChatModel, *keys: str) -> DataFrame:
    """Add the model's raw ``response`` to rows with a ``system_message`` and a ``user_message``.

    Model calls cost money and are nondeterministic, so responses are eagerly materialized to scratch space. Rows are
    repartitioned by their identifying ``keys``. Without keys, Spark has to sort the full prompts to repartition them.
    """
    batch_size = model.batch_size
    settings = {"max_tokens": model.max_tokens, "temperature": model.temperature}

    @arrow_udf("string")
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        client = _ModelClient(model)
        for chats in batches:
            for start in range(0, len(chats), batch_size):
                requests = [
                    {"messages": chat, **settings}
                    for chat in chats[start : start + batch_size].to_pylist()
                ]
                yield pa.array(client.responses(requests), pa.string())

    messages = array(
        chat_message("system", col("system_message")),
        chat_message("user", col("user_message")),
    )
    return materialize(
        repartition_across_cores(prompts, *keys).withColumn(
            "response", call_model(messages)
        )
    )


def extract_replies(responses: DataFrame) -> DataFrame:
    """Parse each raw ``response`` into ``status``, ``reply`` and ``choices``. Invalid responses never fail the job.

    The status is ``ok`` if the first choice has text, ``missing`` if the response is null, ``malformed`` if it
    isn't a single JSON object, and ``no_content`` otherwise. Only ``ok`` rows have a reply and a choice.
    """
    document = col("_document")
    reply = col("reply")
    content = when(
        json_type(document, _FIRST_CHOICE_CONTENT_PATH) == "STRING",
        try_variant_get(document, _FIRST_CHOICE_CONTENT_PATH, "string"),
    )
    status = (
        when(reply.isNotNull(), "ok")
        .when(col("response").isNull(), "missing")
        .when(document.isNull(), "malformed")
        .otherwise("no_content")
    )
    choices = when(reply.isNotNull(), chat_response(reply)).otherwise(array())
    parsed = with_json_object(responses, "response", "_document").withColumn(
        "reply", content
    )
    return parsed.withColumns({"status": status, "choices": choices}).drop("_document")


def _stub_completions(requests: list[dict[str, Any]]) -> list[dict[str, Any]]:
    listings = (
        request["messages"][0]["content"].rpartition(PRODUCTS_HEADING)[2].strip()
        for request in requests
    )
    replies = (
        "\n".join(["You might like:", *listing.split("\n")[:FEWEST_PICKS]])
        for listing in listings
    )
    return [
        {"choices": [{"index": 0, "message": {"role": "assistant", "content": reply}}]}
        for reply in replies
    ]


# Offline stub model for dry runs: echoes the first few products listed in the prompt.
DRY_RUN_MODEL = ChatModel(lambda: _stub_completions)
