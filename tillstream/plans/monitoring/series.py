"""Shared definitions for the monitoring jobs: metric names, sample filtering and counter deltas.

A series is a metric with one set of labels. Only finite values are valid, and samples with the
same series and timestamp are deduplicated by keeping the maximum value.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.labels import to_label_set
from tillstream.functions.numbers import is_finite

# Metric names of the three counters and the lag gauge that collectors expose.
RECEIVED_METRIC = "vector_component_received_events_total"
SENT_METRIC = "vector_component_sent_events_total"
ERRORS_METRIC = "vector_component_errors_total"
LAG_METRIC = "vector_kafka_consumer_lag"

RATE_WINDOW = timedelta(minutes=1)
EVALUATION_STEP = timedelta(seconds=15)
# A series is stale once its latest sample is older than this.
LOOKBACK = timedelta(minutes=5)

SERIES_KEY = ("metric", "label_set")


def filter_valid_samples(samples: DataFrame, *metrics: str) -> DataFrame:
    """Return the finite samples of ``metrics`` (all metrics by default), with their ``label_set``."""
    selected_samples = (
        samples.where(F.col("metric").isin(*metrics)) if metrics else samples
    )
    valid_samples = selected_samples.where(is_finite(F.col("value")))
    return valid_samples.select(
        "metric", to_label_set().alias("label_set"), "ts", "value"
    )


def deduplicate_samples(valid_samples: DataFrame) -> DataFrame:
    """Keep the maximum value for each series and timestamp."""
    return valid_samples.groupBy(*SERIES_KEY, "ts").agg(F.max("value").alias("value"))


def get_latest_samples(valid_samples: DataFrame, *group_by: Column) -> DataFrame:
    """Return the ``ts`` and ``value`` of each series' latest sample, overall or per ``group_by`` key."""
    latest = valid_samples.groupBy(*group_by, *SERIES_KEY).agg(
        F.max(F.struct("ts", "value")).alias("newest")
    )
    return latest.select(*latest.columns[:-1], "newest.*")


def counter_delta(previous: Column, current: Column) -> Column:
    """Return a counter's increase between two samples, treating a decrease as a reset to zero."""
    return F.when(current >= previous, current - previous).when(
        current < previous, current
    )
