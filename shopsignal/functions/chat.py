"""Column expressions for parsing and building chat messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_substr,
    struct,
    try_element_at,
)

# The default pattern matches ids of five or more digits; the stricter one is for shops whose ids never exceed five.
CUSTOMER_ID_PATTERN = "c_[0-9]{5,}"
FIVE_DIGIT_ID_PATTERN = "c_[0-9]{5}"


def last_message(messages: Column) -> Column:
    """Return the content of the last message regardless of role, or an empty string if there is none."""
    return coalesce(try_element_at(messages, lit(-1))["content"], lit(""))


def extract_customer_id(message: Column, pattern: str = CUSTOMER_ID_PATTERN) -> Column:
    """Return the first customer id in ``message``, or null if there is no match."""
    return regexp_substr(message, lit(pattern))


def chat_message(role: str, content: Column) -> Column:
    """Build a ``(role, content)`` struct."""
    return struct(lit(role).alias("role"), content.alias("content"))


def chat_response(reply: Column) -> Column:
    """Build the choices array that a chat client expects: one assistant message with index 0."""
    return array(
        struct(lit(0).alias("index"), chat_message("assistant", reply).alias("message"))
    )
