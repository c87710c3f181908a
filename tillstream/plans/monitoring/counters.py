"""Rates and increases of counters that reset when their collector restarts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import SECOND, to_micros, utc_hour
from tillstream.functions.columns import alias_columns, sum_where
from tillstream.functions.labels import get_label_value, series_name
from tillstream.operators.sequences import with_overlapping_slots
from tillstream.plans.monitoring.series import (
    ERRORS_METRIC,
    RATE_WINDOW,
    RECEIVED_METRIC,
    SENT_METRIC,
    SERIES_KEY,
    deduplicate_samples,
    counter_delta,
    filter_valid_samples,
)
from tillstream.sources.dataset import read_table


def compute_counter_rate(
    samples: DataFrame, metric: str, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute the counter's per-second rate over the trailing ``window`` at each sample.

    The rate is the increase divided by the time between the window's first and last sample, or
    null if there is only one. Time is bucketed into window-sized slots, so each window spans the
    tail of one slot and the head of the next. Both parts are running sums, so the cost per sample
    does not depend on the number of samples in its window.
    """
    series_samples = deduplicate_samples(filter_valid_samples(samples, metric)).select(
        F.xxhash64("label_set").alias("series_id"),
        series_name().alias("series"),
        get_label_value("label_set", "component_id").alias("component_id"),
        "ts",
        F.unix_micros("ts").alias("at"),
        "value",
    )
    ts_micros = F.col("at")
    in_previous_slot = F.col("is_context")
    slot_window = Window.partitionBy("series_id", "slot", "series")
    head_window = slot_window.orderBy(ts_micros).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tail_window = slot_window.orderBy(F.desc("offset"))
    running_sums = (
        with_overlapping_slots(series_samples, "ts", -window, width=window)
        .withColumn("offset", F.pmod(ts_micros, F.lit(to_micros(window))))
        .withColumn(
            "next_rise",
            counter_delta(
                F.col("value"), F.lead("value").over(slot_window.orderBy(ts_micros))
            ),
        )
        .withColumn(
            "head_rise", sum_where(~in_previous_slot, "next_rise").over(head_window)
        )
        .withColumn(
            "head_start", F.min(F.when(~in_previous_slot, ts_micros)).over(head_window)
        )
        .withColumn(
            "tail_rise", sum_where(in_previous_slot, "next_rise").over(tail_window)
        )
        .withColumn(
            "tail_start", F.min(F.when(in_previous_slot, ts_micros)).over(tail_window)
        )
    )
    elapsed_seconds = (ts_micros - F.coalesce("tail_start", "head_start")) / to_micros(
        SECOND
    )
    rate = F.try_divide(F.col("tail_rise") + F.col("head_rise"), elapsed_seconds)
    return running_sums.where(~in_previous_slot).select(
        "series", "ts", "component_id", rate.alias("rate")
    )


def compute_hourly_increase(valid_samples: DataFrame) -> DataFrame:
    """Compute each counter's ``increase`` per ``sample_hour``, with no lookback limit on the previous sample."""
    hour_window = Window.partitionBy("sample_hour", *SERIES_KEY).orderBy("ts")
    hourly = (
        deduplicate_samples(valid_samples)
        .withColumn("sample_hour", utc_hour("ts"))
        .withColumn(
            "step", counter_delta(F.lag("value").over(hour_window), F.col("value"))
        )
        .groupBy(*SERIES_KEY, "sample_hour")
        .agg(
            F.coalesce(F.sum("step"), F.lit(0.0)).alias("within"),
            F.min_by("value", "ts").alias("opening"),
            F.max_by("value", "ts").alias("closing"),
        )
    )
    previous_closing = F.lag("closing").over(
        Window.partitionBy(*SERIES_KEY).orderBy("sample_hour")
    )
    increase = F.col("within") + F.coalesce(
        counter_delta(previous_closing, F.col("opening")), F.lit(0.0)
    )
    return hourly.select(*SERIES_KEY, "sample_hour", increase.alias("increase"))


def compute_component_loss(samples: DataFrame) -> DataFrame:
    """Sum received, sent, failed and lost events per hour and component, across all instances."""
    counters = {
        "received": RECEIVED_METRIC,
        "sent": SENT_METRIC,
        "errors": ERRORS_METRIC,
    }
    component = F.coalesce(get_label_value("label_set", "component_id"), F.lit(""))
    aggregations = {
        name: sum_where(F.col("metric") == metric, "increase")
        for name, metric in counters.items()
    }
    increases = compute_hourly_increase(
        filter_valid_samples(samples, *counters.values())
    )
    totals = increases.groupBy("sample_hour", component.alias("component_id")).agg(
        *alias_columns(aggregations)
    )
    return totals.withColumn("lost", F.col("received") - F.col("sent"))


def received_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each collector component receives events.

    Returns one row per series and sample, with events per second over the trailing minute. A
    decrease in value is treated as a counter reset to 0.
    """
    return compute_counter_rate(
        read_table(spark, data_dir, "metric_samples"), RECEIVED_METRIC
    )


def sent_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which each collector component sends events.

    If this diverges from ``received_rate``, the component is dropping events or stalling.
    """
    return compute_counter_rate(
        read_table(spark, data_dir, "metric_samples"), SENT_METRIC
    )


def stage_loss_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly received, sent and error counts per component, to locate event loss.

    Counts are summed across instances. ``lost`` is received minus sent, and is negative while a
    backlog drains.
    """
    return compute_component_loss(read_table(spark, data_dir, "metric_samples"))
