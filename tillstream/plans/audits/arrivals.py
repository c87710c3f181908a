"""Ingestion latency and heavy-hitter audits for stored events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.operators.ranking import top_n_per_group
from tillstream.sources.dataset import read_table

QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the day's row count.
QUANTILE_ACCURACY = 2000


def compute_daily_latency(events: DataFrame) -> DataFrame:
    """Compute exact counts, maximum latency and approximate quantiles per processing date."""
    latency_ms = F.unix_millis("processed_at") - F.unix_millis("timestamp")
    daily = events.groupBy(utc_day("processed_at").alias("processed_date")).agg(
        F.count("*").alias("events"),
        F.count_if(utc_day("timestamp") < utc_day("processed_at")).alias("late_events"),
        F.percentile_approx(
            latency_ms, list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max(latency_ms).alias("max_ms"),
    )
    quantiles = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return daily.select("processed_date", "events", "late_events", *quantiles, "max_ms")


def find_heavy_hitters(events: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return users with at least ``min_percent`` percent of a day's events, using exact counts.

    At most ``100 / min_percent`` users can reach the threshold, so only each day's top users are
    compared with the daily total.
    """
    user_counts = events.groupBy(utc_day().alias("event_date"), "user_id").agg(
        F.count("*").alias("events")
    )
    top_users = top_n_per_group(
        user_counts, ["event_date"], [F.desc("events")], math.ceil(100 / min_percent)
    )
    daily_totals = user_counts.groupBy("event_date").agg(
        F.sum("events").alias("day_events")
    )
    is_heavy_hitter = F.col("events") * 100 >= F.col("day_events") * min_percent
    return (
        top_users.join(daily_totals, "event_date").where(is_heavy_hitter).drop("place")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency between event time and processing time per processing date.

    ``late_events`` counts events from an earlier date, which may have changed metrics that were
    already reported. Latency can be negative if a producer's clock runs ahead.
    """
    return compute_daily_latency(read_table(spark, data_dir, "raw_events"))


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List users who account for at least 1% of a day's events. These are usually crawlers.

    Counts are exact, and the result may include the anonymous user ID ''.
    """
    return find_heavy_hitters(read_table(spark, data_dir, "raw_events"))
