"""Date and hour spines for reports that must include periods with no activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, spanned_dates, to_micros, time_bucket_index


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row per date from the minimum to the maximum ``date_col`` in ``df``."""
    date_range_df = df.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days"))
    return date_range_df.select(F.explode("days").alias(date_col))


def build_hour_spine(bounds_df: DataFrame, output_col: str) -> DataFrame:
    """Return the start of each hour overlapping a range, given as one (first, last) timestamp row."""
    days_df = bounds_df.toDF("first", "last").where("first <= last")
    days_df = days_df.withColumn("day", F.explode(spanned_dates("first", "last")))
    first_hour = F.greatest(F.unix_date("day") * 24, time_bucket_index("first", HOUR))
    last_hour = F.least(F.unix_date("day") * 24 + 23, time_bucket_index("last", HOUR))
    hours_df = days_df.select(
        F.explode(F.sequence(first_hour, last_hour)).alias("hour")
    )
    return hours_df.select(
        F.timestamp_micros(F.col("hour") * to_micros(HOUR)).alias(output_col)
    )
