"""User profiles, activity and retention. Activity is pre-aggregated by user and day or week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.functions.events import (
    CHECKOUT,
    amount_paid,
    count_events,
    is_identified,
    is_event_type,
)
from tillstream.operators.calendar import build_date_spine
from tillstream.session import materialize
from tillstream.sources.dataset import read_table

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def count_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of new users and rolling 1-, 7- and 30-day active users.

    Each active day contributes to the count until the window expires or the user's next active
    day. Each user therefore counts once per day, so sums can replace distinct counts.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    user_days = (
        events.where(is_identified())
        .select("user_id", utc_day().alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    active_intervals = user_days.select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("lasts"),
        F.lag("day").over(user_window).isNull().alias("is_new"),
    )
    interval_counts = materialize(
        active_intervals.groupBy("day", "lasts", "is_new").count()
    )

    age, user_count = F.col("age"), F.col("count")
    interval_days = interval_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    )
    daily = interval_days.groupBy(F.date_add("day", "age").alias("day")).agg(
        *(
            F.sum(F.when(age < days, user_count)).alias(f"active_{days}d")
            for days in ACTIVE_WINDOW_DAYS
        ),
        F.sum(F.when((age == 0) & F.col("is_new"), user_count)).alias("new_users"),
    )
    gap_filled = (
        build_date_spine(interval_counts, "day").join(daily, "day", "left").fillna(0)
    )
    return gap_filled.withColumnRenamed("day", "event_date")


def build_weekly_cohorts(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first-seen week and count active users and buyers per week."""
    user_weeks = (
        events.where(is_identified())
        .groupBy("user_id", F.trunc(utc_day(), "week").alias("week"))
        .agg(F.bool_or(is_event_type(CHECKOUT)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_activity = user_weeks.groupBy("cohort_week", week_no).agg(
        F.count("*").alias("active_users"), F.count_if("bought").alias("buyers")
    )
    # Every member is active in the cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity.select(
        "cohort_week",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_users",
        "buyers",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Build one profile row per identified user with a single shuffle.

    Per-user aggregation state grows with distinct days, categories and devices, not event count.
    """
    identified_events = events.where(is_identified())
    return identified_events.groupBy("user_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.size(F.collect_set(utc_day())).cast("bigint").alias("active_days"),
        F.count("*").alias("events"),
        count_events(CHECKOUT).alias("purchases"),
        F.sum(amount_paid()).alias("revenue"),
        F.max(F.when(is_event_type(CHECKOUT), F.col("timestamp"))).alias(
            "last_purchase"
        ),
        F.mode("category_id", deterministic=True).alias("top_category"),
        F.mode("device", deterministic=True).alias("top_device"),
    )


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact counts of new users and rolling 1-, 7- and 30-day active users.

    Returns a row for every day from the first event to the last. Anonymous users are excluded.
    """
    return count_rolling_active_users(read_table(spark, data_dir, "raw_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for cohorts of users first seen in the same week.

    Returns one row per cohort and week with activity, with counts of active users and buyers.
    Weeks start on Monday.
    """
    return build_weekly_cohorts(read_table(spark, data_dir, "raw_events"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each identified user's history into one row for marketing and support.

    Includes first and last event times, active days, purchases, revenue, and the most frequent
    category and device. Ties resolve to the smallest value.
    """
    return build_user_profiles(read_table(spark, data_dir, "raw_events"))
