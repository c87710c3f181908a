"""Mart corrections: late-event upserts, backfills and reconciliation against raw events."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import AS_OF
from tillstream.functions.clock import utc_day
from tillstream.marts import BRAND_STATS, CATEGORY_STATS, CONVERSION_FUNNEL
from tillstream.schemas import FUNNEL_MEASURES
from tillstream.session import materialize
from tillstream.sources.dataset import read_table
from tillstream.storage.table import Batch
from tillstream.warehouse import Warehouse


def reconcile_funnel(funnel_mart: DataFrame, events: DataFrame) -> DataFrame:
    """Compare the funnel mart with recomputed hourly counts and return a status for each day."""
    stored = funnel_mart.select(
        "event_hour", *FUNNEL_MEASURES, F.lit(True).alias("in_mart")
    )
    recomputed = CONVERSION_FUNNEL.increments(events).withColumn(
        "in_mart", F.lit(False)
    )
    in_mart = F.col("in_mart")
    total = sum(map(F.col, FUNNEL_MEASURES))
    sign = F.when(in_mart, 1).otherwise(-1)
    combined = stored.unionByName(recomputed)
    hourly = combined.groupBy("event_hour").agg(
        F.sum(F.when(in_mart, total)).alias("mart_total"),
        F.sum(F.when(~in_mart, total)).alias("raw_total"),
        F.greatest(*(F.sum(sign * F.col(name)) != 0 for name in FUNNEL_MEASURES)).alias(
            "differs"
        ),
    )
    daily = hourly.groupBy(utc_day("event_hour").alias("event_date")).agg(
        F.sum("mart_total").alias("mart_total"),
        F.sum("raw_total").alias("raw_total"),
        F.count_if("differs").alias("differing_hours"),
    )
    status = (
        F.when(F.col("raw_total").isNull(), "mart_only")
        .when(F.col("mart_total").isNull(), "raw_only")
        .when(F.col("differing_hours") == 0, "equal")
        .otherwise("differs")
    )
    return daily.withColumn("status", status).fillna(0, ["mart_total", "raw_total"])


def upsert_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly inserted events into a stored brand mart, regardless of how late they arrive.

    Only the affected month partitions are rewritten. ``origin`` indicates whether a key was
    already in the mart ('stored'), comes from the new events ('new'), or 'both'.
    """
    mart = Warehouse(spark).mart(BRAND_STATS)
    mart.table.append(
        BRAND_STATS.merge(read_table(spark, data_dir, "brand_increments"))
    )
    existing = mart.table.read()
    late_increments = materialize(
        BRAND_STATS.increments(read_table(spark, data_dir, "raw_events"))
    )
    mart.upsert(late_increments, Batch("late-events", 0))

    key_cols = list(BRAND_STATS.key)
    stored_keys = existing.select(*key_cols, F.lit("stored").alias("origin"))
    all_keys = stored_keys.union(late_increments.select(*key_cols, F.lit("new")))
    origin = F.when(F.count("*") > 1, "both").otherwise(F.max("origin")).alias("origin")
    return mart.read().join(all_keys.groupBy(key_cols).agg(origin), key_cols)


def rebuild_mart_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 2, 1),
    last_day: date = date(2026, 2, 14),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Recompute a date range of a stored category mart and return the whole mart.

    Days whose raw rows are due to expire are skipped, logged and left unchanged.
    """
    warehouse = Warehouse(spark)
    mart = warehouse.mart(CATEGORY_STATS)
    mart.table.append(
        CATEGORY_STATS.merge(read_table(spark, data_dir, "category_increments"))
    )
    events = read_table(spark, data_dir, "raw_events", (first_day, last_day))
    days = warehouse.rebuild(
        CATEGORY_STATS, first_day, last_day, as_of, events=events
    ).rebuilt
    is_rebuilt = (
        F.col("event_date").between(days[0], days[-1]) if days else F.lit(False)
    )
    return mart.read().withColumn("rebuilt", is_rebuilt)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the funnel mart against the raw events and return a status for each day.

    ``status`` is 'equal', 'differs', 'mart_only' or 'raw_only'. Days that differ or are missing
    from the mart should be rebuilt; 'mart_only' is expected once raw rows have expired.
    """
    funnel_mart = read_table(spark, data_dir, "funnel_increments")
    return reconcile_funnel(funnel_mart, read_table(spark, data_dir, "raw_events"))
