"""Hourly traffic forecast: a weekday level multiplied by an hour-of-day seasonal factor."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import FORECAST_START
from tillstream.functions.clock import (
    HOUR,
    hour_of_day,
    timestamp_literal,
    start_of_day,
    utc_day,
)
from tillstream.operators.calendar import build_hour_spine
from tillstream.plans.reports.traffic import count_hourly_events
from tillstream.sources.dataset import read_table

# Recency weights decay exponentially, halving over this many days.
HALF_LIFE_DAYS = 56
_MAX_RECENCY_WEIGHT = 1_000_000


def forecast_hours(hourly: DataFrame, start: date, days: int) -> DataFrame:
    """Return a ``forecast`` per ``event_hour`` for ``days`` days, using counts before ``start``.

    Levels and seasonal factors are weighted medians, so they are robust to promotions, outages,
    and the years of zero counts introduced by an event timestamped far in the past.
    """
    cutoff = start_of_day(start)
    observed = hourly.where(F.col("event_hour") < cutoff)
    history_range = observed.agg(F.min("event_hour"), timestamp_literal(cutoff - HOUR))
    history = (
        _build_hourly_calendar(history_range)
        .join(observed, "event_hour", "left")
        .fillna(0, ["events"])
    )
    weight = F.ceil(
        _MAX_RECENCY_WEIGHT
        * F.pow(0.5, F.datediff(F.lit(start), "day") / HALF_LIFE_DAYS)
    )

    def weighted_median(value: Column | str) -> Column:
        return F.percentile(value, 0.5, weight)

    daily = history.groupBy("weekday", "day").agg(F.avg("events").alias("mean"))
    levels = daily.groupBy("weekday").agg(weighted_median("mean").alias("level"))
    with_levels = history.join(levels, "weekday")
    seasonality = with_levels.groupBy("hour").agg(
        weighted_median(F.try_divide("events", "level")).alias("factor"),
        weighted_median("events").alias("usual"),
    )

    one_row = hourly.sparkSession.range(1, numPartitions=1)
    horizon = one_row.select(
        timestamp_literal(cutoff), timestamp_literal(cutoff + timedelta(days) - HOUR)
    )
    # With less than a week of history, some weekdays have no level; fall back to the hourly median.
    forecast = F.coalesce(F.col("level") * F.col("factor"), "usual", F.lit(0.0))
    joined = (
        _build_hourly_calendar(horizon)
        .join(levels, "weekday", "left")
        .join(seasonality, "hour", "left")
    )
    return joined.select("event_hour", forecast.alias("forecast"))


def _build_hourly_calendar(time_range: DataFrame) -> DataFrame:
    day = utc_day("event_hour")
    return build_hour_spine(time_range, "event_hour").withColumns(
        {"day": day, "weekday": F.weekday(day), "hour": hour_of_day("event_hour")}
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Forecast hourly event counts for ``days`` days from ``start``, for capacity planning.

    The forecast uses only data before ``start``. ``actual`` is the observed count, for evaluation.
    """
    hourly = count_hourly_events(read_table(spark, data_dir, "raw_events"))
    joined = forecast_hours(hourly, start, days).join(hourly, "event_hour", "left")
    return joined.select(
        "event_hour", "forecast", F.coalesce("events", F.lit(0)).alias("actual")
    )
