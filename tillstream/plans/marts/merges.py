"""Jobs on unmerged marts, which are stored as one row per key and insert batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import month_key, utc_day
from tillstream.functions.columns import alias_columns
from tillstream.functions.events import ALL
from tillstream.marts import (
    BRAND_STATS,
    CATEGORY_STATS,
    CONVERSION_FUNNEL,
    DAILY_EVENTS,
    sketch_user_lists,
)
from tillstream.schemas import FUNNEL_MEASURES
from tillstream.sources.dataset import read_table
from tillstream.storage.summary import Summary
from tillstream.warehouse import Warehouse


def rollup_monthly_users(daily_mart: DataFrame) -> DataFrame:
    """Roll up stored daily mart rows by month, with subtotals by event type and device.

    HLL sketches are merged, so a user active across several days, types or devices counts once.
    """
    aggs = alias_columns(
        {
            "event_count": F.sum("event_count"),
            "unique_users": F.hll_union_agg("unique_users"),
        }
    )
    keys = ["month_key", "event_type", "device"]
    monthly = (
        daily_mart.withColumn("month_key", month_key("event_date"))
        .groupBy(keys)
        .agg(*aggs)
    )
    grouping_sets = [
        keys,
        ["month_key", "event_type"],
        ["month_key", "device"],
        ["month_key"],
    ]
    rolled_up = monthly.groupingSets(grouping_sets, *keys).agg(*aggs)
    estimates = rolled_up.withColumn(
        "unique_users", F.hll_sketch_estimate("unique_users")
    )
    return estimates.fillna(ALL, ["event_type", "device"])


def compute_daily_conversion(funnel_mart: DataFrame) -> DataFrame:
    """Compute conversion rates from daily totals. Works on both merged and unmerged rows."""
    sums = [F.sum(name).alias(name) for name in FUNNEL_MEASURES]
    daily = funnel_mart.groupBy(utc_day("event_hour").alias("event_date")).agg(*sums)
    return daily.withColumns(
        {
            "view_rate": F.try_divide("product_views", "page_views"),
            "cart_rate": F.try_divide("add_to_cart", "product_views"),
            "checkout_rate": F.try_divide("checkouts", "add_to_cart"),
            "overall_rate": F.try_divide("checkouts", "page_views"),
        }
    )


def merge_daily_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily mart's increments into one row per key to reduce storage and read costs.

    Event counts are summed. Users are combined into an HLL sketch that can still be merged with
    later batches.
    """
    with_user_lists = read_table(spark, data_dir, "daily_increments")
    increments = sketch_user_lists(with_user_lists, "batch_id", *DAILY_EVENTS.key)
    return _store_and_merge(increments, DAILY_EVENTS, drop_zero_rows=False)


def merge_category_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the category mart's increments into one row per day and category.

    A renamed category still produces a single row. Rows whose measures all sum to 0 are removed.
    """
    return _store_and_merge(
        read_table(spark, data_dir, "category_increments"), CATEGORY_STATS
    )


def merge_brand_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the brand mart's increments into one row per day and brand.

    Rows whose measures all sum to 0 are removed.
    """
    return _store_and_merge(
        read_table(spark, data_dir, "brand_increments"), BRAND_STATS
    )


def merge_funnel_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the funnel mart's increments into one row per hour.

    Hours whose counts all sum to 0 are removed.
    """
    return _store_and_merge(
        read_table(spark, data_dir, "funnel_increments"), CONVERSION_FUNNEL
    )


def monthly_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly unique users from the daily mart, which is retained after raw rows expire.

    Each month is aggregated by event type and device, by each dimension alone, and in total;
    '(all)' marks a rolled-up dimension.
    """
    with_user_lists = read_table(spark, data_dir, "daily_increments")
    return rollup_monthly_users(sketch_user_lists(with_user_lists, *DAILY_EVENTS.key))


def funnel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily step-to-step conversion rates from the funnel mart.

    ``overall_rate`` is checkouts per page view. A rate is null if its denominator is 0.
    """
    return compute_daily_conversion(read_table(spark, data_dir, "funnel_increments"))


def _store_and_merge(
    increments: DataFrame, summary: Summary, drop_zero_rows: bool = True
) -> DataFrame:
    """Merge the increments in a scratch mart, since the input folder is never modified."""
    mart = Warehouse(increments.sparkSession).mart(summary)
    mart.table.append(increments)
    mart.compact(drop_zero_rows)
    mart.table.purge()
    return summary.finish(mart.table.read())
