"""Build descriptions for embedding and display names from product attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shopsignal import tables
from shopsignal.functions.text import format_price, join_text
from shopsignal.operators.ordered import with_row_number
from shopsignal.operators.topk import Order
from shopsignal.schemas import PRODUCT_COLUMNS
from shopsignal.sources.inspection import log_sample_rows
from shopsignal.sources.warehouse import Warehouse


def with_descriptions(products: DataFrame) -> DataFrame:
    """Add a ``description`` column. It excludes the product name, so a rename never triggers re-embedding."""
    brand = col("brand")
    subcategory = col("subcategory")
    category = col("category")
    attributes = {
        "Category": category,
        "Subcategory": subcategory,
        "Brand": brand,
        "Price": format_price(col("price")),
    }
    sentences = (
        join_text(" ", f"{label}:", value) for label, value in attributes.items()
    )
    description = join_text(
        ". ", join_text(" ", brand, subcategory, category), *sentences
    )
    return products.select(*PRODUCT_COLUMNS, description.alias("description"))


def publish_catalog(warehouse: Warehouse, products: DataFrame) -> DataFrame:
    """Overwrite the gold catalog with products and their descriptions, log sample rows, and return the table."""
    published = warehouse.replace(tables.GOLD_CATALOG, with_descriptions(products))
    log_sample_rows(tables.GOLD_CATALOG, published)
    return published


def disambiguate_names(df: DataFrame, name: Column, order_by: Order) -> DataFrame:
    """Add ``base_name``, ``repeat_no`` and ``display_name``, suffixing duplicate names with `` #1``, `` #2``, etc."""
    numbered = with_row_number(
        df.withColumn("base_name", name), ["base_name"], order_by, "repeat_no"
    )
    duplicate_index = (col("repeat_no") - 1).cast("int")
    display_name = join_text(
        " #",
        col("base_name"),
        when(duplicate_index > 0, duplicate_index.cast("string")),
    )
    return numbered.withColumns(
        {"repeat_no": duplicate_index, "display_name": display_name}
    )
