"""Catalogue reconciliation and product price history based on stored events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.columns import sum_where
from tillstream.operators.sequences import find_runs
from tillstream.sources.catalog import get_latest_products
from tillstream.sources.dataset import read_table

_MISMATCH_COLUMNS = {
    "other_brand": "brand",
    "other_category": "category_id",
    "other_price": "price",
}


def find_catalog_mismatches(events: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each product's match status and counts of events that differ from its listing.

    Events are pre-aggregated by product and attribute values before the catalogue join.
    """
    product_events = events.where(F.col("product_id").isNotNull())
    attribute_counts = product_events.groupBy(
        "product_id", *_MISMATCH_COLUMNS.values()
    ).count()
    joined = attribute_counts.join(
        get_latest_products(entries), "product_id", "full"
    ).fillna(0, ["count", "listings"])

    def is_mismatch(column: str) -> Column:
        return (F.col("listings") > 0) & ~F.col(column).eqNullSafe(
            F.col("listing")[column]
        )

    listing_count = F.max("listings")
    event_count = F.sum("count")
    status = (
        F.when(listing_count == 0, "not_listed")
        .when(event_count == 0, "never_seen")
        .otherwise("seen")
    )
    return joined.groupBy("product_id").agg(
        status.alias("status"),
        listing_count.alias("listings"),
        event_count.alias("events"),
        *(
            sum_where(is_mismatch(column), "count").alias(name)
            for name, column in _MISMATCH_COLUMNS.items()
        ),
    )


def build_price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from events. Each product's last interval is open-ended."""
    observations = (
        events.where(F.col("product_id").isNotNull() & (F.col("price") > 0))
        .groupBy("product_id", "timestamp")
        .agg(F.max("price").alias("price"))
    )
    return find_runs(observations, ["product_id"], "timestamp", "price").select(
        "product_id",
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        "price",
        F.col("points").alias("observations"),
    )


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between events and the catalogue per product.

    ``status`` is 'seen', 'not_listed' or 'never_seen'. The ``other_`` columns count events whose
    brand, category or price differs from the product's latest listing.
    """
    entries = read_table(spark, data_dir, "catalog_entries")
    return find_catalog_mismatches(read_table(spark, data_dir, "raw_events"), entries)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct price history from events, since the catalogue stores only current prices.

    Returns one row per product and consecutive run of the same positive price. ``valid_to`` is null
    for the current price. If multiple prices share a timestamp, the highest is used.
    """
    return build_price_history(read_table(spark, data_dir, "raw_events"))
