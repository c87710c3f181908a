"""Side-by-side daily metrics from a warehouse's stored raw table and marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.marts import (
    BRAND_STATS,
    CATEGORY_STATS,
    CONVERSION_FUNNEL,
    DAILY_EVENTS,
)
from tillstream.operators.totals import union_and_sum
from tillstream.schemas import FUNNEL_MEASURES
from tillstream.sources.dataset import read_table
from tillstream.sources.transfer import STORED_INPUTS, store_inputs
from tillstream.storage.summary import Summary
from tillstream.warehouse import Warehouse, is_warehouse


def read_daily_metrics(
    warehouse: Warehouse,
    metric_names: Sequence[str],
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Read the given metrics for each ``event_date`` in the range that has rows in any table.

    Each metric comes from its own source table and is 0 on dates missing from that table. Only the
    day and month partitions in the range and the columns that the metrics need are read.
    """

    def read_mart(mart: Summary) -> DataFrame:
        return warehouse.mart(mart).table.read_days(first_day, last_day)

    def read_sales(mart: Summary, prefix: str) -> DataFrame:
        purchases = F.col("purchases").alias(f"{prefix}_purchases")
        revenue = F.col("total_revenue").alias(f"{prefix}_revenue")
        return read_mart(mart).select("event_date", purchases, revenue)

    raw_events = warehouse.raw.read_days(first_day, last_day)
    approx_users = F.hll_sketch_estimate(F.hll_union_agg("unique_users"))
    return union_and_sum(
        "event_date",
        raw_events.select("event_date", F.lit(1).alias("raw_rows")),
        read_mart(DAILY_EVENTS)
        .groupBy("event_date")
        .agg(
            F.sum("event_count").alias("summary_events"),
            approx_users.alias("unique_users"),
        ),
        read_sales(CATEGORY_STATS, "category"),
        read_sales(BRAND_STATS, "brand"),
        read_mart(CONVERSION_FUNNEL).select(
            "event_date",
            sum(map(F.col, FUNNEL_MEASURES)).alias("funnel_events"),
            F.col("checkouts").alias("funnel_checkouts"),
        ),
    ).select("event_date", *metric_names)


def read_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Read daily totals from the raw table and each mart, for reconciliation."""
    sales_metrics = [
        "category_purchases",
        "category_revenue",
        "brand_purchases",
        "brand_revenue",
    ]
    return read_daily_metrics(
        warehouse, ["raw_rows", "summary_events", *sales_metrics, "funnel_events"]
    )


def warehouse_period_report(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 1, 20),
    last_day: date = date(2026, 2, 10),
) -> DataFrame:
    """Return one row per day of a dashboard's date range, from the stored raw table and marts.

    Days without data are zero-filled. Marts are never recomputed, so their metrics also cover days
    whose raw rows have expired. If ``data_dir`` is not a warehouse, its tables are first loaded
    into a new one.
    """
    if is_warehouse(spark, data_dir):
        warehouse = Warehouse(spark, data_dir)
    else:
        inputs = {name: read_table(spark, data_dir, name) for name in STORED_INPUTS}
        warehouse = store_inputs(Warehouse(spark), inputs)

    metric_names = "raw_rows summary_events unique_users category_revenue brand_revenue funnel_checkouts"
    event_date = F.date_add(F.lit(first_day), F.col("id").cast("int")).alias(
        "event_date"
    )
    date_spine = spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        event_date
    )
    daily_metrics = read_daily_metrics(
        warehouse, metric_names.split(), first_day, last_day
    )
    return union_and_sum("event_date", date_spine, daily_metrics)
