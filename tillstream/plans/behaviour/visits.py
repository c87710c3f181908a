"""Metrics for sessions (defined by client session IDs) and visits (split on inactivity gaps)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import VISIT_GAP
from tillstream.functions.clock import seconds_between, utc_day
from tillstream.functions.events import (
    CHECKOUT,
    amount_paid,
    is_identified,
    is_event_type,
    strip_query_string,
)
from tillstream.operators.sequences import sessionize
from tillstream.sources.dataset import read_table


def compute_daily_session_stats(events: DataFrame) -> DataFrame:
    """Compute daily session counts, mean event count and duration, and conversion rate.

    Clients reuse session IDs, so sessions are keyed by date, user ID and session ID.
    """
    sessions = (
        events.where(F.col("session_id") != "")
        .groupBy(utc_day().alias("event_date"), "user_id", "session_id")
        .agg(
            F.count("*").alias("events"),
            F.bool_or(is_event_type(CHECKOUT)).alias("bought"),
            seconds_between(F.min("timestamp"), F.max("timestamp")).alias("seconds"),
        )
    )
    return sessions.groupBy("event_date").agg(
        F.count("*").alias("sessions"),
        F.count_if("bought").alias("buying_sessions"),
        (F.count_if("bought") / F.count("*")).alias("conversion_rate"),
        F.avg("events").alias("avg_events"),
        F.avg("seconds").alias("avg_seconds"),
    )


def visits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Return each identified user's visits, numbered chronologically, with counts and revenue."""
    measures = {
        "events": F.lit(1),
        "purchases": is_event_type(CHECKOUT).cast("int"),
        "revenue": amount_paid(),
    }
    user_visits = sessionize(
        _to_spans(events, measures), ["user_id"], gap, dict.fromkeys(measures, F.sum)
    )
    return user_visits.withColumnRenamed("session_no", "visit_no")


def count_entries_and_exits(events: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Count landings, exits and bounces (single-hit visits) per page.

    A visit is a bounce when its minimum and maximum hits are equal, so the input does not need to
    be deduplicated first.
    """
    page = strip_query_string("url").alias("page")
    event_micros = F.unix_micros("timestamp")
    hit = F.struct(event_micros.alias("at"), page, "event_type")
    hit_cols = {
        "first_hit": hit,
        "last_hit": hit,
        "exit": F.struct((-event_micros).alias("at"), page),
    }
    spans = _to_spans(events.where(F.col("url").isNotNull()), hit_cols)
    aggregations = {"first_hit": F.min, "last_hit": F.max, "exit": F.min}
    entries_and_exits = sessionize(spans, ["user_id"], gap, aggregations).select(
        F.posexplode(F.array("first_hit.page", "exit.page")).alias("end", "page"),
        (F.col("first_hit") == F.col("last_hit")).alias("bounced"),
    )
    is_landing = F.col("end") == 0
    page_stats = entries_and_exits.groupBy("page").agg(
        F.count_if(is_landing).alias("landings"),
        F.count_if(~is_landing).alias("exits"),
        F.count_if(is_landing & F.col("bounced")).alias("bounces"),
    )
    return page_stats.withColumn("bounce_rate", F.try_divide("bounces", "landings"))


def _to_spans(events: DataFrame, measures: dict[str, Column]) -> DataFrame:
    bounds = dict.fromkeys(("started_at", "ended_at"), F.col("timestamp"))
    return events.where(is_identified()).withColumns(bounds | measures)


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's sessions using client-assigned session IDs.

    Reports session count, mean event count and duration, and the fraction with a checkout. Rows
    without a session ID are excluded.
    """
    return compute_daily_session_stats(read_table(spark, data_dir, "raw_events"))


def sessionize_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by inactivity gap, since clients reuse session IDs.

    An identified user's visit ends after more than 30 minutes of inactivity and can span midnight.
    Each row has the visit number, start and end times, event and purchase counts, and revenue.
    """
    return visits(read_table(spark, data_dir, "raw_events"))


def landing_page_bounces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landings, exits and bounce rate per page.

    A bounce is a single-hit visit. Query strings are stripped from URLs, and timestamp ties resolve
    to the page that sorts first.
    """
    return count_entries_and_exits(read_table(spark, data_dir, "raw_events"))
