"""Columns of the shop's tables and files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def make_struct(**fields: DataType) -> StructType:
    """A struct type with the given nullable fields, in order."""
    return StructType([StructField(name, kind) for name, kind in fields.items()])


def _extend_struct(base: StructType, **fields: DataType) -> StructType:
    return StructType(base.fields + make_struct(**fields).fields)


_STRING = StringType()
_TIMESTAMP = TimestampType()
_VECTOR = ArrayType(FloatType())

EMBEDDING_SIZE = 64

EVENT = make_struct(
    event_id=_STRING,
    customer_id=_STRING,
    session_id=_STRING,
    event_type=_STRING,
    product_id=_STRING,
    category=_STRING,
    event_time=_STRING,
    duration_seconds=IntegerType(),
)
LANDED_EVENT = _extend_struct(EVENT, landed_at=_TIMESTAMP)

# Event columns that go by another name in CSV headers and JSON objects.
EVENT_SOURCE_COLUMN_NAMES = {"event_time": "timestamp"}

PRODUCT = make_struct(
    product_id=_STRING,
    product_name=_STRING,
    category=_STRING,
    subcategory=_STRING,
    brand=_STRING,
    price=DoubleType(),
)
UPLOADED_PRODUCT = _extend_struct(PRODUCT, uploaded_at=_TIMESTAMP)
PRODUCT_COLUMNS = tuple(PRODUCT.names)
PRODUCT_ATTRIBUTES = PRODUCT_COLUMNS[1:]

PROFILE = make_struct(
    customer_id=_STRING,
    email=_STRING,
    first_name=_STRING,
    last_name=_STRING,
    signup_date=DateType(),
    loyalty_tier=_STRING,
    total_purchases=IntegerType(),
    ltv=DoubleType(),
    last_purchase_date=DateType(),
)

PRODUCT_VECTOR = make_struct(product_id=_STRING, embedding=_VECTOR)
SEARCH = make_struct(query_id=LongType(), query_text=_STRING, embedding=_VECTOR)
CHAT_REQUEST = make_struct(
    request_id=LongType(),
    requested_at=_TIMESTAMP,
    messages=ArrayType(make_struct(role=_STRING, content=_STRING)),
)
SERVED_REPLY = make_struct(
    reply_id=LongType(),
    served_at=_TIMESTAMP,
    customer_id=_STRING,
    offered=ArrayType(_STRING),
    response=_STRING,
)
LANDING_LINE = make_struct(file_name=_STRING, line_no=LongType(), line_text=_STRING)
