"""Catalogue views and enrichment of site actions with product attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.catalog import (
    PRODUCT_ATTRIBUTES,
    explode_listings,
    get_latest_products,
    read_catalog_document,
    enrich_with_products,
)
from tillstream.sources.dataset import read_table


def build_category_index(entries: DataFrame) -> DataFrame:
    """Return the product IDs from each category's latest entry, in listing order."""
    category_summary = F.struct(
        "category_name",
        F.coalesce(F.array_size("products"), F.lit(0))
        .cast("bigint")
        .alias("product_count"),
        F.concat_ws(",", "products.id").alias("product_ids"),
    )
    valid_entries = entries.where(F.col("category_id").isNotNull())
    latest = valid_entries.groupBy("category_id").agg(
        F.max_by(category_summary, "entry_no").alias("entry")
    )
    return latest.select("category_id", "entry.*")


def catalog_flatten(
    spark: SparkSession, data_dir: str, document: str | None = None
) -> DataFrame:
    """Flatten the catalogue to one row per listing for use in joins.

    Reads from the JSON ``document`` if provided, otherwise from the catalogue table. Products
    without an ID and duplicate listings are retained.
    """
    if document:
        return explode_listings(read_catalog_document(spark, document))
    return explode_listings(read_table(spark, data_dir, "catalog_entries"))


def catalog_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each category's product IDs in display order.

    Categories are deduplicated by keeping the latest entry.
    """
    return build_category_index(read_table(spark, data_dir, "catalog_entries"))


def denormalise_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich product actions with catalogue attributes so downstream reports can avoid a join.

    Uses each product's latest listing. Every action produces exactly one row; ``matched`` is false
    for non-product event types and unknown products.
    """
    action_cols = ("event_id", "event_type", "timestamp", "user_id", "product_id")
    actions = read_table(spark, data_dir, "site_actions").select(*action_cols, "url")
    enriched = enrich_with_products(
        actions, get_latest_products(read_table(spark, data_dir, "catalog_entries"))
    )
    enriched = enriched.withColumn("price", F.col("price").cast("double"))
    return enriched.select(*action_cols, *PRODUCT_ATTRIBUTES, "matched")
