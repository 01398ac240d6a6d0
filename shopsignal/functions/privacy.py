"""Normalisation and pseudonymisation of personal data (PII)."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    sha2,
    substring_index,
    translate,
    trim,
    unhex,
    when,
)

from shopsignal.functions.text import ascii_lower

# Block size and the two padding bytes of HMAC-SHA256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def clean_email(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return nullif(ascii_lower(trim(email)), lit(""))


def email_domain(email: Column) -> Column:
    """Return the domain after the last ``@``, or null if there is no ``@``."""
    return when(email.contains("@"), substring_index(email, "@", -1))


def hmac_token(value: Column, secret: str) -> Column:
    """Compute the HMAC-SHA256 of ``value``, so checking a guessed value against the token requires ``secret``.

    The digest is encoded as uppercase A-P so it cannot accidentally contain a normalised email address.
    """
    if not secret:
        raise ValueError("The secret must not be empty.")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def digest(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return sha2(concat(lit(padded_key), message), 256)

    signature = digest(_OUTER_PAD, unhex(digest(_INNER_PAD, value.cast("binary"))))
    return translate(signature, "0123456789abcdef", "ABCDEFGHIJKLMNOP")
