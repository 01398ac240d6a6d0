"""Catalog jobs that run over an archive directory. Tables are written to ``target`` or a temporary directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopsignal.catalog import descriptions, history
from shopsignal.functions.text import join_text
from shopsignal.sources.archive import Archive
from shopsignal.sources.warehouse import Warehouse


def product_catalog_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the catalog with a description of each product, ready to be embedded."""
    return descriptions.publish_catalog(
        Warehouse(spark, target), Archive(spark, data_dir).products()
    )


def product_names_disambiguate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's display name from its brand and subcategory, numbering duplicates."""
    products = (
        Archive(spark, data_dir).products().select("product_id", "brand", "subcategory")
    )
    name = join_text(" ", col("brand"), col("subcategory"))
    return descriptions.disambiguate_names(products, name, ["product_id"]).drop(
        "brand", "subcategory"
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that each upload inserted, updated and deleted."""
    archive = Archive(spark, data_dir)
    return history.build_change_feed(
        history.build_catalog_history(archive.products(), archive.uploads())
    )


def catalog_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of every product with its validity period (SCD Type 2)."""
    archive = Archive(spark, data_dir)
    product_history = history.build_catalog_history(
        archive.products(), archive.uploads()
    )
    return Warehouse(spark, target).replace("gold_catalog_history", product_history)
