"""The product catalog: a nested document of categories and their product lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.events import PRODUCT_EVENTS, is_event_type
from tillstream.operators.lookup import lookup_join
from tillstream.schemas import PRODUCT

DOCUMENT_SCHEMA = (
    f"categories array<struct<id: string, name: string, products: array<{PRODUCT}>>>"
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "category_id",
    "category_name",
    "brand",
    "price",
    "url",
)


def read_catalog_document(spark: SparkSession, path: str) -> DataFrame:
    """Read ``{"categories": [{"id", "name", "products": [...]}, ...]}`` as catalog entries."""
    document = spark.read.schema(DOCUMENT_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return document.select(
        F.posexplode("categories").alias("index", "category")
    ).select(
        (F.col("index") + 1).cast("bigint").alias("entry_no"),
        F.col("category.id").alias("category_id"),
        F.col("category.name").alias("category_name"),
        "category.products",
    )


def explode_listings(entries: DataFrame) -> DataFrame:
    """Return one row per product listing, with its category and position in the document."""
    exploded = entries.select("*", F.posexplode("products").alias("index", "product"))
    return exploded.where(F.col("product").isNotNull()).select(
        "entry_no",
        (F.col("index") + 1).alias("list_position"),
        "category_id",
        "category_name",
        F.col("product.id").alias("product_id"),
        F.col("product.name").alias("product_name"),
        "product.brand",
        "product.price",
        "product.url",
    )


def get_latest_products(entries: DataFrame) -> DataFrame:
    """Return the last listing (``listing``) and listing count (``listings``) per product ID."""
    latest = F.max_by(
        F.struct(*PRODUCT_ATTRIBUTES), F.struct("entry_no", "list_position")
    )
    return (
        explode_listings(entries)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(latest.alias("listing"), F.count("*").alias("listings"))
    )


def enrich_with_products(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join attributes from ``get_latest_products`` onto product events and add a ``matched`` flag.

    Unmatched rows keep their url and get nulls for other attributes. ``actions`` may be a stream.
    """
    joined = lookup_join(
        actions, catalog.select("product_id", "listing"), ["product_id"]
    )
    is_matched = is_event_type(*PRODUCT_EVENTS) & F.col("listing").isNotNull()
    attributes = {
        name: F.when(is_matched, F.col("listing")[name]) for name in PRODUCT_ATTRIBUTES
    }
    attributes["url"] = attributes["url"].otherwise(F.col("url"))
    return joined.withColumns({**attributes, "matched": is_matched}).drop("listing")
