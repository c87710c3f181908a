"""Aggregates across all series, over time and as a point-in-time snapshot."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.defaults import AS_OF
from tillstream.functions.clock import (
    floor_div,
    to_utc,
    timestamp_literal,
    to_micros,
    seconds_between,
    shift_timestamp,
    time_bucket_index,
)
from tillstream.functions.labels import series_name
from tillstream.operators.sequences import with_overlapping_slots
from tillstream.plans.monitoring.series import (
    ERRORS_METRIC,
    EVALUATION_STEP,
    LAG_METRIC,
    LOOKBACK,
    RATE_WINDOW,
    RECEIVED_METRIC,
    SENT_METRIC,
    SERIES_KEY,
    get_latest_samples,
    deduplicate_samples,
    counter_delta,
    filter_valid_samples,
)
from tillstream.sources.dataset import read_table
from tillstream.storage.table import Table


def aggregate_series_by_step(
    samples: DataFrame,
    metric: str,
    step: timedelta = EVALUATION_STEP,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Compute the ``total`` and ``peak`` of the active series' latest values at every ``step``.

    Each sample is forward-filled to the evaluation times at which it is the latest in its series
    (usually just one), which avoids joining the samples to a time grid.
    """
    first_tick = -floor_div(-F.unix_micros("ts"), to_micros(step))
    latest_per_tick = get_latest_samples(
        filter_valid_samples(samples, metric), first_tick.alias("tick")
    )
    slot_window = Window.partitionBy("label_set", "slot").orderBy("tick")
    # ``lead`` is null when there is no next sample in range, and ``least`` ignores nulls.
    last_tick = F.least(
        F.lead("tick").over(slot_window) - 1,
        time_bucket_index(shift_timestamp("ts", lookback), step),
    )
    forward_filled = (
        with_overlapping_slots(latest_per_tick, "ts", lookback + step)
        .withColumn("last_tick", last_tick)
        .where(~F.col("is_context") & (F.col("last_tick") >= F.col("tick")))
        .select(F.explode(F.sequence("tick", "last_tick")).alias("tick"), "value")
    )
    return forward_filled.groupBy(
        F.timestamp_micros(F.col("tick") * to_micros(step)).alias("ts")
    ).agg(
        F.count("*").alias("series_count"),
        F.sum("value").alias("total"),
        F.max("value").alias("peak"),
    )


def build_panels(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the receive and send rate per series, and the error and lag totals, at ``as_of``."""

    def get_recent_samples(period: timedelta, *metrics: str) -> DataFrame:
        in_period = F.col("ts").between(
            timestamp_literal(as_of - period), timestamp_literal(as_of)
        )
        return filter_valid_samples(samples.where(in_period), *metrics)

    previous_value = F.lag("value").over(Window.partitionBy(*SERIES_KEY).orderBy("ts"))
    rate = F.try_divide(F.sum("step"), seconds_between(F.min("ts"), F.max("ts")))
    rates = (
        deduplicate_samples(
            get_recent_samples(RATE_WINDOW, RECEIVED_METRIC, SENT_METRIC)
        )
        .withColumn("step", counter_delta(previous_value, F.col("value")))
        .groupBy(*SERIES_KEY)
        .agg(rate.alias("value"))
        .where(F.col("value").isNotNull())
        .select(
            F.when(F.col("metric") == RECEIVED_METRIC, "received")
            .otherwise("sent")
            .alias("panel"),
            series_name().alias("series"),
            "value",
        )
    )
    sums = [
        F.sum(F.when(F.col("metric") == metric, F.col("value"))).alias(panel)
        for panel, metric in (("errors", ERRORS_METRIC), ("lag", LAG_METRIC))
    ]
    totals = (
        get_latest_samples(get_recent_samples(LOOKBACK, ERRORS_METRIC, LAG_METRIC))
        .agg(*sums)
        .unpivot([], None, "panel", "value")
    )
    return rates.unionByName(totals.withColumn("series", F.lit("")))


def build_panels_from_table(metrics_table: Table, as_of: datetime) -> DataFrame:
    """Run ``build_panels`` on a stored table, reading only the one or two days in the lookback window."""
    return build_panels(metrics_table.read_days(*_lookback_date_range(as_of)), as_of)


def _lookback_date_range(as_of: datetime) -> tuple[date, date]:
    return to_utc(as_of - LOOKBACK).date(), to_utc(as_of).date()


def errors_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all error counters at 15-second intervals.

    Each series contributes its latest value until it goes stale after five minutes without a
    sample, so the sum decreases when a collector restarts or stops.
    """
    totals = aggregate_series_by_step(
        read_table(spark, data_dir, "metric_samples"), ERRORS_METRIC
    )
    return totals.select("ts", "series_count", F.col("total").alias("total_errors"))


def consumer_lag_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total and maximum consumer lag across series at 15-second intervals.

    Each series contributes its latest value until it goes stale after five minutes without a
    sample. A rising total means that the consumers cannot keep up.
    """
    totals = aggregate_series_by_step(
        read_table(spark, data_dir, "metric_samples"), LAG_METRIC
    )
    return totals.withColumnsRenamed({"total": "total_lag", "peak": "max_lag"})


def health_snapshot(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a snapshot of pipeline health at ``as_of``.

    The 'received' and 'sent' panels contain each series' rate over the last minute. The 'errors'
    and 'lag' panels contain one total each, null if there are no samples in the last five minutes.
    """
    return build_panels(
        read_table(spark, data_dir, "metric_samples", _lookback_date_range(as_of)),
        as_of,
    )
