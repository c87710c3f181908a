"""Streaming sessionization of actions into visits, which late actions can extend or merge."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import KEY_BUCKETS, VISIT_GAP
from tillstream.functions.events import CHECKOUT, is_identified, is_event_type
from tillstream.operators.sequences import sessionize
from tillstream.session import materialize
from tillstream.sources.dataset import stream_table
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch
from tillstream.streaming.live import (
    LiveTable,
    deduplicate_stream,
    once_per_batch,
    resolve_paths,
)
from tillstream.streaming.runner import CONTINUOUS, UNTIL_DRAINED, Pace, start_stream
from tillstream.streaming.spans import SpanPartitioner

VISITS = {
    "user_id": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "events": "bigint",
    "purchases": "bigint",
}
_MEASURES = {"events": F.sum, "purchases": F.sum}


def track_visits(
    actions: DataFrame,
    root: str | None,
    pace: Pace = CONTINUOUS,
    gap: timedelta = VISIT_GAP,
    buckets: int = KEY_BUCKETS,
) -> LiveTable:
    """Incrementally sessionize user actions into visits, deduplicating by event ID.

    A visit is a time span with additive measures, so new actions are merged with adjacent stored
    visits without rereading earlier actions. Visits are partitioned by day and hashed by user into
    ``buckets``. Each micro-batch reads only its users' buckets for the days around their actions.
    """
    paths = resolve_paths(actions.sparkSession, root, "visits")
    partitioner = SpanPartitioner("user_id", buckets)
    layout = Layout(
        VISITS, order=("user_id", "started_at", "ended_at"), split=partitioner.split()
    )
    visits = KeyedTable(actions.sparkSession, paths.table, layout)

    def merge_visits(batch_df: DataFrame, batch: Batch) -> None:
        spans = batch_df.select(
            "user_id",
            F.col("timestamp").alias("started_at"),
            F.col("timestamp").alias("ended_at"),
            F.lit(1).alias("events"),
            is_event_type(CHECKOUT).cast("int").alias("purchases"),
        )
        incoming = materialize(
            sessionize(spans, ["user_id"], gap, _MEASURES).select(visits.columns)
        )
        existing = materialize(partitioner.around(incoming, visits, gap))
        visits.swap(
            existing,
            sessionize(incoming.unionByName(existing), ["user_id"], gap, _MEASURES),
            batch,
        )

    identified = actions.where(is_identified()).select(
        "event_id", "user_id", "timestamp", "event_type"
    )
    sink = once_per_batch(visits.table, merge_visits)
    query = start_stream(
        deduplicate_stream(identified), sink, paths.progress, pace, output_mode="update"
    )
    return LiveTable(query, visits.read, (visits,))


def stream_visits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each identified user's visits as their actions arrive.

    A visit ends after more than 30 minutes of inactivity. Open visits are included, and a late
    action that bridges the gap between two visits merges them.
    """
    actions = stream_table(spark, data_dir, "site_actions")
    return track_visits(actions, out_dir, UNTIL_DRAINED).result()
