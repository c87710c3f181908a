"""Full rebuilds of the marts from raw events. Each overwrites its mart, so it is idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.marts import (
    BRAND_STATS,
    CATEGORY_STATS,
    CONVERSION_FUNNEL,
    DAILY_EVENTS,
)
from tillstream.sources.dataset import read_table
from tillstream.storage.summary import Summary
from tillstream.warehouse import Warehouse


def daily_events_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the daily events mart from all raw events, and return it.

    One row per day, event type and device, with an exact event count and an approximate distinct
    user count. The anonymous user ID '' counts as one user.
    """
    return _build_mart(spark, data_dir, out_dir, DAILY_EVENTS)


def category_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the category mart from all raw events, and return it.

    One row per day and category with any event: product views, cart additions, purchases and
    revenue. If a category has several names, the lexicographically greatest is used.
    """
    return _build_mart(spark, data_dir, out_dir, CATEGORY_STATS)


def brand_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the brand mart from all raw events, and return it.

    One row per day and brand with any event: product views, cart additions, purchases and
    revenue. Brand names are not normalized, and missing prices do not contribute to revenue.
    """
    return _build_mart(spark, data_dir, out_dir, BRAND_STATS)


def conversion_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the hourly funnel mart from all raw events, and return it.

    Page views, product views, cart additions and checkouts are event counts, so a later step can
    exceed an earlier one. See ``ordered_user_funnel`` for a user-level funnel.
    """
    return _build_mart(spark, data_dir, out_dir, CONVERSION_FUNNEL)


def _build_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None, summary: Summary
) -> DataFrame:
    return (
        Warehouse(spark, out_dir)
        .mart(summary)
        .build(read_table(spark, data_dir, "raw_events"))
    )
