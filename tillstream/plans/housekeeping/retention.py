"""Retention jobs: write a table, delete its expired rows, and report what remains in storage."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import AS_OF, METRIC_RETENTION, RAW_RETENTION
from tillstream.functions.clock import day_key, month_key, utc_day
from tillstream.functions.events import amount_paid
from tillstream.marts import BRAND_STATS, DAILY_EVENTS
from tillstream.operators.totals import union_and_sum
from tillstream.sources.dataset import read_table
from tillstream.storage.retention import (
    delete_expired_rows,
    event_retention_cutoff,
    sample_retention_cutoff,
)
from tillstream.storage.table import Table
from tillstream.warehouse import Warehouse


def raw_retention_90d(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    keep: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Write the raw events and delete those that are at least ``keep`` old at ``as_of``.

    Returns daily row counts before and after, and the oldest retained timestamp, read back from
    storage to verify the deletion. Age is based on event time in whole seconds.
    """
    events = read_table(spark, data_dir, "raw_events")
    raw = Warehouse(spark).raw
    report = _store_and_apply_retention(
        events, raw, "timestamp", event_retention_cutoff(as_of, keep)
    )
    return report.select(day_key("day").alias("day_key"), *report.columns[1:])


def metrics_retention_15d(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    keep: timedelta = METRIC_RETENTION,
) -> DataFrame:
    """Write the metric samples and delete those older than ``keep`` at ``as_of``.

    For each day and metric, returns row counts before and after, and the oldest retained
    timestamp, read back from storage.
    """
    samples = read_table(spark, data_dir, "metric_samples")
    metrics = Warehouse(spark).metrics
    report = _store_and_apply_retention(
        samples, metrics, "ts", sample_retention_cutoff(as_of, keep), "metric"
    )
    return report.withColumnRenamed("day", "sample_date")


def marts_survive_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    keep: timedelta = RAW_RETENTION,
) -> DataFrame:
    """Load a warehouse, delete expired raw rows, and compare raw and mart totals by month.

    Raw totals cover only the retained rows. The marts' event counts and branded revenue must still
    cover everything that was loaded.
    """
    warehouse = Warehouse(spark)
    warehouse.insert(
        read_table(spark, data_dir, "raw_events"), marts=(DAILY_EVENTS, BRAND_STATS)
    )
    delete_expired_rows(warehouse.raw, "timestamp", event_retention_cutoff(as_of, keep))
    warehouse.raw.purge()

    raw = warehouse.raw.read().select(
        "event_date",
        F.lit(1).alias("raw_rows"),
        F.when(F.col("brand").isNotNull(), amount_paid()).alias("raw_revenue"),
    )
    daily_mart = warehouse.mart(DAILY_EVENTS).table.read()
    brand_mart = warehouse.mart(BRAND_STATS).table.read()
    return union_and_sum(
        month_key("event_date").alias("month_key"),
        raw,
        daily_mart.select("event_date", F.col("event_count").alias("mart_events")),
        brand_mart.select("event_date", F.col("total_revenue").alias("mart_revenue")),
    )


def _store_and_apply_retention(
    df: DataFrame, table: Table, timestamp_col: str, cutoff: datetime, *keys: str
) -> DataFrame:
    table.append(df)
    delete_expired_rows(table, timestamp_col, cutoff)
    table.purge()
    before = df.select(timestamp_col, *keys, F.lit(False).alias("kept"))
    after = table.read().select(timestamp_col, *keys, F.lit(True).alias("kept"))
    combined = before.union(after)
    is_retained = F.col("kept")
    return combined.groupBy(utc_day(timestamp_col).alias("day"), *keys).agg(
        F.count_if(~is_retained).alias("rows_before"),
        F.count_if(is_retained).alias("rows_after"),
        F.min(F.when(is_retained, F.col(timestamp_col))).alias("oldest_kept"),
    )
