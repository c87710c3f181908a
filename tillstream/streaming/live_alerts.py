"""Streaming table of high consumer lag episodes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import spanned_dates, shift_timestamp
from tillstream.functions.labels import LABEL_SET_TYPE, series_name
from tillstream.operators.lookup import lookup_join
from tillstream.operators.sequences import find_runs, sessionize
from tillstream.plans.monitoring.series import (
    LAG_METRIC,
    LOOKBACK,
    deduplicate_samples,
    filter_valid_samples,
)
from tillstream.session import materialize
from tillstream.sources.dataset import stream_table
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout, partition_by_day, get_partition_names
from tillstream.storage.table import Batch, Table
from tillstream.streaming.live import LiveTable, resolve_paths
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace, start_stream
from tillstream.streaming.spans import SpanPartitioner

_FILING = SpanPartitioner("label_set", buckets=1)
LAG_SAMPLES = Layout(
    {"label_set": LABEL_SET_TYPE, "ts": "timestamp", "value": "double"},
    order=("ts",),
    split=partition_by_day("sample_date", "ts"),
)
EPISODES_LAYOUT = Layout(
    {
        "label_set": LABEL_SET_TYPE,
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "samples": "bigint",
        "peak_lag": "double",
    },
    order=("label_set", "started_at", "ended_at"),
    split=_FILING.split(),
)


@dataclass(frozen=True)
class LagRule:
    """Alert when lag stays above ``threshold`` for ``duration``, with no gap above ``max_gap``."""

    threshold: float = 1000
    duration: timedelta = timedelta(minutes=1)
    max_gap: timedelta = LOOKBACK


DEFAULT_LAG_RULE = LagRule()


def find_high_lag_runs(samples: DataFrame, rule: LagRule) -> DataFrame:
    """Return runs of consecutive samples above the threshold per series, regardless of duration."""
    lags = samples.groupBy("label_set", "ts").agg(F.max("value").alias("peak_lag"))
    flagged = lags.withColumn("high", F.col("peak_lag") > rule.threshold)
    runs = find_runs(
        flagged, ["label_set"], "ts", "high", rule.max_gap, {"peak_lag": F.max}
    )
    return (
        runs.where("high")
        .withColumnRenamed("points", "samples")
        .select(*EPISODES_LAYOUT.columns)
    )


def track_lag_alerts(
    samples: DataFrame,
    root: str | None,
    pace: Pace = CONTINUOUS,
    rule: LagRule = DEFAULT_LAG_RULE,
) -> LiveTable:
    """Incrementally maintain the table of high-lag episodes.

    A late sample can split or extend an episode, so the samples are also persisted. Each
    micro-batch groups its samples into time ranges, merges them with adjacent stored episodes and
    recomputes the merged ranges. Only the date partitions covering those ranges are read.
    """
    spark = samples.sparkSession
    paths = resolve_paths(spark, root, "lag_episodes")
    history = Table(spark, f"{paths.table}_samples", LAG_SAMPLES)
    episodes = KeyedTable(spark, paths.table, EPISODES_LAYOUT)

    def merge_ranges(ranges: DataFrame) -> DataFrame:
        renamed = ranges.toDF(*episodes.key)
        return sessionize(renamed, ["label_set"], rule.max_gap, {}).select(episodes.key)

    def update_episodes(batch_df: DataFrame, batch: Batch) -> None:
        history.append(deduplicate_samples(batch_df), batch)
        batch_ranges = materialize(
            merge_ranges(batch_df.select("label_set", "ts", "ts"))
        )
        existing = materialize(_FILING.around(batch_ranges, episodes, rule.max_gap))
        affected_ranges = merge_ranges(
            batch_ranges.union(existing.select(episodes.key))
        )
        episodes.swap(
            existing,
            find_high_lag_runs(_get_samples_in_ranges(affected_ranges, history), rule),
            batch,
        )

    def read_alerts() -> DataFrame:
        sustained = episodes.read().where(
            F.col("ended_at") >= shift_timestamp("started_at", rule.duration)
        )
        return sustained.select(series_name().alias("series"), *episodes.columns[1:])

    query = start_stream(
        filter_valid_samples(samples, LAG_METRIC),
        update_episodes,
        paths.progress,
        pace,
        cache=True,
    )
    return LiveTable(query, read_alerts, (history, episodes))


def _get_samples_in_ranges(ranges: DataFrame, history: Table) -> DataFrame:
    daily_ranges = materialize(
        ranges.withColumn(
            "sample_date", F.explode(spanned_dates("started_at", "ended_at"))
        )
        .groupBy("label_set", "sample_date")
        .agg(F.collect_list(F.array("started_at", "ended_at")).alias("periods"))
    )
    samples = history.read(
        history.parts(set(get_partition_names(daily_ranges, F.col("sample_date"))))
    )
    in_range = F.exists(
        "periods", lambda period: F.col("ts").between(period[0], period[1])
    )
    return lookup_join(samples, daily_ranges, ["label_set", "sample_date"]).where(
        in_range
    )


def stream_lag_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for consumers whose lag stays above 1,000 for at least a minute.

    An episode ends when a sample is at or below the threshold, or after five minutes with no
    samples. Ongoing episodes are included.
    """
    samples = stream_table(spark, data_dir, "metric_samples")
    return track_lag_alerts(samples, out_dir, UNTIL_DRAINED).result()
