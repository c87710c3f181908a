"""Revenue by period, category, brand and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import month_key, utc_day
from tillstream.functions.events import (
    ALL,
    CHECKOUT,
    NO_CATEGORY,
    count_distinct_users,
    is_event_type,
    price_or_zero,
    sales_measures,
)
from tillstream.marts import BRAND_STATS
from tillstream.operators.ranking import top_n_per_group
from tillstream.schemas import SALES_MEASURES
from tillstream.sources.dataset import read_table


def build_sales_cube(events: DataFrame) -> DataFrame:
    """Aggregate purchases, revenue and exact buyer counts by month, category and device, with all subtotals.

    Checkouts are pre-aggregated per buyer, so the cube expands those rows instead of the raw events.
    """
    dimensions = {
        "event_month": F.substring(utc_day().cast("string"), 1, 7),
        "category_id": F.coalesce("category_id", F.lit(NO_CATEGORY)),
        "device": F.col("device"),
    }
    buyer_totals = (
        events.where(is_event_type(CHECKOUT))
        .withColumns(dimensions)
        .groupBy(*dimensions, "user_id")
        .agg(F.count("*").alias("purchases"), F.sum(price_or_zero()).alias("revenue"))
    )
    cube = buyer_totals.cube(*dimensions).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("revenue").alias("revenue"),
        count_distinct_users().alias("buyers"),
    )
    return cube.where(F.col("purchases") > 0).fillna(ALL, list(dimensions))


def compute_weekly_trend(brand_mart: DataFrame) -> DataFrame:
    """Return each brand's daily revenue, with rolling totals for the current and previous seven days."""
    brand_window = Window.partitionBy("brand").orderBy(F.unix_date("event_date"))
    this_week = F.sum("total_revenue").over(brand_window.rangeBetween(-6, 0))
    last_week = F.coalesce(
        F.sum("total_revenue").over(brand_window.rangeBetween(-13, -7)), F.lit(0.0)
    )
    trend = brand_mart.select(
        "event_date",
        "brand",
        F.col("total_revenue").alias("revenue"),
        this_week.alias("revenue_7d"),
        last_week.alias("previous_7d"),
    )
    previous_revenue = F.col("previous_7d")
    return trend.withColumn(
        "week_ratio",
        F.when(previous_revenue >= 0.01, F.col("revenue_7d") / previous_revenue),
    )


def get_best_sellers(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top products per month and category, ranked by purchases and then by views."""
    group_columns = ["month_key", "category_id"]
    product_sales = (
        events.where(F.col("category_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy(month_key(utc_day()).alias("month_key"), "category_id", "product_id")
        .agg(*sales_measures())
    )
    sort_order = [F.desc("purchases"), F.desc("views_count"), "product_id"]
    top_products = top_n_per_group(product_sales, group_columns, sort_order, top_n)
    return top_products.select(*group_columns, "place", "product_id", *SALES_MEASURES)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over month, category and device, for pivot tables.

    '(all)' marks a subtotal and '(none)' a missing category. ``buyers`` is a distinct count of
    identified users, so it is not additive across rows.
    """
    return build_sales_cube(read_table(spark, data_dir, "raw_events"))


def brand_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's week-over-week revenue trend using rolling seven-day totals.

    Returns one row per brand and day with at least one event. ``week_ratio`` is null if the
    previous week's revenue is below 0.01.
    """
    return compute_weekly_trend(
        BRAND_STATS.of(read_table(spark, data_dir, "raw_events"))
    )


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products per category and month.

    Products are ranked by purchases, with ties broken by views and then by product id. A product
    that appears in two categories is ranked in both.
    """
    return get_best_sellers(read_table(spark, data_dir, "raw_events"))
