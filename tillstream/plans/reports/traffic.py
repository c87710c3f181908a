"""Weekly traffic patterns and hourly anomalies, computed from pre-aggregated hourly event counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import hour_of_day, utc_day, utc_hour
from tillstream.functions.events import CHECKOUT, count_events
from tillstream.operators.calendar import build_date_spine, build_hour_spine
from tillstream.session import materialize
from tillstream.sources.dataset import read_table


def count_hourly_events(events: DataFrame) -> DataFrame:
    """Count ``events`` per ``event_hour`` and materialize the result. Empty hours are omitted."""
    by_hour = events.groupBy(utc_hour().alias("event_hour"))
    return materialize(by_hour.agg(F.count("*").alias("events")))


def build_weekly_profile(events: DataFrame) -> DataFrame:
    """Compute totals, averages and peaks for each of the week's 168 hours, including days with no events."""
    hourly = materialize(
        events.groupBy(
            utc_day().alias("day"), hour_of_day("timestamp").alias("hour_of_day")
        ).agg(F.count("*").alias("events"), count_events(CHECKOUT).alias("checkouts"))
    )
    all_hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day")
    hour_spine = build_date_spine(hourly, "day").select(
        "day", all_hours, F.lit(1).alias("days")
    )
    week_grid = events.sparkSession.range(1, 8, numPartitions=1).select(
        F.col("id").cast("int").alias("day_of_week"), all_hours
    )
    with_weekday = hourly.unionByName(hour_spine, True).withColumn(
        "day_of_week", F.weekday("day") + 1
    )
    zero_filled = with_weekday.unionByName(week_grid, True).fillna(
        0, ["events", "checkouts"]
    )
    return zero_filled.groupBy("day_of_week", "hour_of_day").agg(
        F.sum("events").alias("events"),
        F.sum("checkouts").alias("checkouts"),
        (F.sum("events") / F.sum("days")).alias("avg_events"),
        F.max("events").alias("peak_events"),
    )


def detect_hourly_anomalies(events: DataFrame, factor: float = 3) -> DataFrame:
    """Compare each hour's event count with the median for the same hour over the previous seven days."""
    hourly = count_hourly_events(events)
    hour_spine = build_hour_spine(
        hourly.agg(F.min("event_hour"), F.max("event_hour")), "event_hour"
    )
    zero_filled = hour_spine.join(hourly, "event_hour", "left").fillna(0, ["events"])

    same_hour_window = Window.partitionBy(hour_of_day("event_hour")).orderBy(
        "event_hour"
    )
    past_week = F.sort_array(
        F.collect_list("events").over(same_hour_window.rowsBetween(-7, -1))
    )
    with_history = zero_filled.withColumn("past_week", past_week).where(
        F.size("past_week") == 7
    )
    event_count = F.col("events")
    baseline = F.get("past_week", 3)
    status = (
        F.when(event_count > baseline * factor, "spike")
        .when(event_count * factor < baseline, "dip")
        .otherwise("normal")
    )
    return with_history.withColumns({"baseline": baseline, "status": status}).drop(
        "past_week"
    )


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic by day of week and hour, for capacity and maintenance planning.

    Always returns 168 rows, numbered from Monday (1) at hour 0, with totals, the daily average and
    the single-day peak.
    """
    return build_weekly_profile(read_table(spark, data_dir, "raw_events"))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each hour as 'spike', 'dip' or 'normal', to detect bursts and outages.

    The baseline is the median for the same hour over the previous seven days. A deviation by more
    than a factor of three in either direction is an anomaly. Empty hours count as zero, and the
    first week is excluded.
    """
    return detect_hourly_anomalies(read_table(spark, data_dir, "raw_events"))
