"""Strict parsers for untrusted text. Malformed input returns null instead of failing the job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    md5,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType

# Patterns a field must match before casting; a cast alone also accepts padding, suffixes and partial dates.
_FIELD_PATTERNS = {
    IntegralType: r"[+-]?\d+",
    FractionalType: r"[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|Infinity)|NaN",
    DateType: r"(?!0000)\d{4}-\d\d-\d\d",
}


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null unless the entire string is valid."""
    for base_type, pattern in _FIELD_PATTERNS.items():
        if isinstance(data_type, base_type):
            return when(text.rlike(rf"\A({pattern})\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_json_object(text: Column) -> Column:
    """Parse ``text`` as a variant, returning null unless it is exactly one valid JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is wrapped in
    an array with its own digest appended as a sentinel. The digest is at index 1 only if there is none.
    """
    digest = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), digest, lit('"]')))

    def unwrap(pair: Column) -> Column:
        is_fully_parsed = try_variant_get(pair, "$[1]", "string") == digest
        return when(is_fully_parsed, json_value(pair, "$[0]"))

    return when(text.rlike(r"\A[ \t\r\n]*\{"), transform(array(wrapped), unwrap)[0])


def with_json_object(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Parse ``input_col`` into ``output_col`` with ``parse_json_object``. Duplicate keys keep the last value.

    Spark rejects duplicate keys by default, so this enables the session setting that allows them.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(output_col, parse_json_object(col(input_col)))


def json_value(document: Column, path: str) -> Column:
    """Return the variant at ``path``, or null if the path is missing."""
    return try_variant_get(document, path, "variant")


def json_type(document: Column, path: str) -> Column:
    """Return the SQL type name of the value at ``path``, or ``VOID`` if it is missing or JSON null."""
    return coalesce(schema_of_variant(json_value(document, path)), lit("VOID"))
