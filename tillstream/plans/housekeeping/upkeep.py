"""Warehouse-wide jobs: scheduled maintenance and user data erasure."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import AS_OF, METRIC_RETENTION, RAW_RETENTION
from tillstream.functions.clock import MINUTE, time_bucket_index, utc_day
from tillstream.functions.events import CHECKOUT, is_identified, is_event_type
from tillstream.operators.totals import union_and_sum
from tillstream.plans.reports.stored import read_daily_metrics
from tillstream.sources.dataset import read_table
from tillstream.sources.metric_pages import parse_pages
from tillstream.sources.transfer import STORED_INPUTS, store_inputs
from tillstream.warehouse import Warehouse


def detect_crawlers(events: DataFrame, per_minute: int) -> DataFrame:
    """Return identified users with at least ``per_minute`` distinct timestamps in a clock minute."""
    by_minute = events.where(is_identified()).groupBy(
        "user_id", time_bucket_index("timestamp", MINUTE)
    )
    counts = by_minute.agg(F.count_distinct("timestamp").alias("times"))
    flagged = counts.where(F.col("times") >= per_minute)
    return flagged.select("user_id").distinct()


def warehouse_upkeep(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    raw_retention: timedelta = RAW_RETENTION,
    metric_retention: timedelta = METRIC_RETENTION,
    appends: int = 2,
) -> DataFrame:
    """Load a warehouse in several appends, reopen it to simulate a restart, and run maintenance.

    Maintenance expires old events and samples, merges the marts, and compacts small files. For
    each table and day, returns row counts before and after, and the checkouts in the remaining
    rows. The ``maintain`` command runs the same maintenance on an existing warehouse.
    """
    table_names = ("metric_samples", *STORED_INPUTS)
    inputs = {name: read_table(spark, data_dir, name) for name in table_names}
    scraped_samples = parse_pages(read_table(spark, data_dir, "scrape_pages"))
    inputs["metric_samples"] = inputs["metric_samples"].unionByName(
        scraped_samples, True
    )
    warehouse = Warehouse(spark, store_inputs(Warehouse(spark), inputs, appends).root)
    warehouse.maintain(as_of, raw_retention, metric_retention)

    is_checkout = is_event_type(CHECKOUT).cast("long")
    event_date = F.col("event_date")
    # Table name -> (report label, date expression, checkout count expression).
    report_specs = {
        "raw_events": ("raw", utc_day(), is_checkout),
        "metric_samples": ("metrics", utc_day("ts"), F.lit(None)),
        "daily_increments": ("daily", event_date, is_checkout * F.col("event_count")),
        "category_increments": ("category", event_date, F.col("purchases")),
        "brand_increments": ("brand", event_date, F.col("purchases")),
        "funnel_increments": ("funnel", utc_day("event_hour"), F.col("checkouts")),
    }
    labeled_dfs = (
        df.select(F.lit(label), row_date, F.lit(is_after), checkouts * is_after)
        for name, (label, row_date, checkouts) in report_specs.items()
        for is_after, df in enumerate(
            [inputs[name], warehouse.as_inputs()[name].read()]
        )
    )
    return (
        reduce(DataFrame.union, labeled_dfs)
        .toDF("table_name", "row_date", "after", "checkouts")
        .groupBy("table_name", "row_date")
        .agg(
            F.sum(1 - F.col("after")).alias("rows_before"),
            F.sum("after").alias("rows_after"),
            F.sum("checkouts").alias("checkouts"),
        )
    )


def erase_users(spark: SparkSession, data_dir: str, per_minute: int = 20) -> DataFrame:
    """Load a warehouse, erase crawlers from the raw table and the marts, and return daily metrics.

    A crawler is a user with at least ``per_minute`` distinct timestamps in one minute; all of its
    events are deleted. All metrics except ``erased_rows`` are read from storage after the erasure.
    The ``erase`` command does the same for any table of users.
    """
    events = read_table(spark, data_dir, "raw_events")
    warehouse = Warehouse(spark)
    warehouse.insert(events)
    warehouse.erase(detect_crawlers(events, per_minute))
    warehouse.purge()

    metrics = "raw_rows summary_events unique_users category_revenue brand_revenue funnel_events"
    after = read_daily_metrics(warehouse, metrics.split())
    before = events.select(utc_day().alias("event_date"), F.lit(1).alias("loaded"))
    erased_rows = (F.col("loaded") - F.col("raw_rows")).alias("erased_rows")
    totals = union_and_sum("event_date", before, after)
    return totals.select("event_date", erased_rows, *after.columns[1:])
