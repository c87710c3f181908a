"""Streaming tables of deduplicated events and sliding-window traffic.

Spark's state store holds the running aggregates, and each batch upserts only the rows it changed.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import KEY_BUCKETS
from tillstream.sources.dataset import stream_table
from tillstream.sources.payloads import get_valid_events, decode
from tillstream.sources.topic import FolderTopic
from tillstream.storage.layout import Layout, partition_by_day, partition_by_hash
from tillstream.streaming.live import LiveTable, resolve_paths, start_upsert_stream
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace

UNIQUE_EVENTS = Layout(
    {
        "event_id": "string",
        "event_type": "string",
        "user_id": "string",
        "timestamp": "timestamp",
        "broker_ts": "timestamp",
        "copies": "bigint",
    },
    order=("event_id",),
    split=partition_by_hash("bucket", ["event_id"], KEY_BUCKETS),
)
TRAFFIC_WINDOWS = Layout(
    {
        "window_start": "timestamp",
        "event_type": "string",
        "events": "bigint",
        "per_second": "double",
    },
    order=("window_start", "event_type"),
    split=partition_by_day("window_date", "window_start"),
)


def track_unique_events(
    messages: DataFrame, root: str | None, pace: Pace = CONTINUOUS
) -> LiveTable:
    """Deduplicate by event ID, keeping the first message received and a count of all copies."""
    arrival_cols = ("broker_ts", "msg_partition", "msg_offset")
    first_message = F.min(
        F.struct(*arrival_cols, "event_type", "user_id", "timestamp")
    ).alias("first")
    updates = (
        get_valid_events(decode(messages), *arrival_cols)
        .where(F.col("event_id") != "")
        .groupBy("event_id")
        .agg(first_message, F.count("*").alias("copies"))
        .select("event_id", "first.*", "copies")
    )
    paths = resolve_paths(messages.sparkSession, root, "unique_events")
    return start_upsert_stream(updates, paths, UNIQUE_EVENTS, pace)


def track_traffic(
    actions: DataFrame,
    root: str | None,
    pace: Pace = CONTINUOUS,
    length: timedelta = timedelta(minutes=5),
    slide: timedelta = timedelta(minutes=1),
) -> LiveTable:
    """Maintain event counts and rates per event type and sliding window."""
    durations = (
        f"{duration.total_seconds():.0f} seconds" for duration in (length, slide)
    )
    counts = actions.groupBy(F.window("timestamp", *durations), "event_type").count()
    updates = counts.select(
        F.col("window.start").alias("window_start"),
        "event_type",
        F.col("count").alias("events"),
        (F.col("count") / length.total_seconds()).alias("per_second"),
    )
    paths = resolve_paths(actions.sparkSession, root, "traffic_windows")
    return start_upsert_stream(updates, paths, TRAFFIC_WINDOWS, pace)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a table with one row per event ID, for consumers that cannot tolerate duplicates.

    Each row comes from the first message the broker received, and ``copies`` counts all messages
    with that ID. Messages without an ID are dropped.
    """
    messages = FolderTopic.of(data_dir).subscribe(spark)
    return track_unique_events(messages, out_dir, UNTIL_DRAINED).result()


def stream_sliding_traffic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain event counts per type over five-minute windows that slide every minute.

    This gives a smoother live chart than per-minute counts. A late action updates all five
    windows that contain it.
    """
    actions = stream_table(spark, data_dir, "site_actions")
    return track_traffic(actions, out_dir, UNTIL_DRAINED).result()
