"""Shared helpers for live tables: stored tables maintained by a streaming query."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.defaults import READER_GRACE_PERIOD
from tillstream.session import new_scratch_folder
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch, Table
from tillstream.streaming.runner import Pace, Sink, finish, start_stream


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its backing tables. ``read`` returns the current rows at any time."""

    query: StreamingQuery
    read: Callable[[], DataFrame]
    stores: tuple[KeyedTable | Table, ...]

    def result(self) -> DataFrame:
        """Await query termination and return the rows, compacting periodically and at the end."""
        finish(self.query, self.compact)
        # Later runs may not delete this run's files, so purge now without a reader grace period.
        self.compact(timedelta(0))
        return self.read()

    def compact(self, grace: timedelta = READER_GRACE_PERIOD) -> None:
        for store in self.stores:
            store.compact()
            store.purge(grace)


class LiveTablePaths(NamedTuple):
    table: str
    progress: str


def resolve_paths(spark: SparkSession, root: str | None, name: str) -> LiveTablePaths:
    """Return the table and checkpoint paths under ``root`` (default: a new shared directory)."""
    root = root or new_scratch_folder(spark, name)
    return LiveTablePaths(f"{root}/live/{name}", f"{root}/checkpoints/{name}")


def once_per_batch(table: Table, write_batch: Sink) -> Sink:
    """Wrap a stateful stream's sink to skip batches already committed to ``table``."""

    def idempotent_sink(df: DataFrame, batch: Batch) -> None:
        if table.holds(batch):
            # Force evaluation: the state store only advances when the batch is computed.
            df.count()
        else:
            write_batch(df, batch)

    return idempotent_sink


def start_upsert_stream(
    changes_df: DataFrame,
    paths: LiveTablePaths,
    layout: Layout,
    trigger: Pace,
    deleted: Column | None = None,
) -> LiveTable:
    """Upsert a streaming aggregate into a keyed table, deleting keys where ``deleted`` is true."""
    target = KeyedTable(changes_df.sparkSession, paths.table, layout)
    sink = once_per_batch(
        target.table, lambda df, batch: target.upsert(df, batch, deleted)
    )
    query = start_stream(
        changes_df, sink, paths.progress, trigger, output_mode="update"
    )
    return LiveTable(query, target.read, (target,))


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, for a stream in update output mode.

    Using an aggregation combines duplicates before the shuffle. ``current_timestamp`` is constant
    within a micro-batch, so a row is new if and only if its first and last seen times are equal.
    """
    timestamped_df = stream_df.withColumn("_seen", F.current_timestamp())
    is_new = F.min("_seen") == F.max("_seen")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new.alias("_new"))
        .where("_new")
        .drop("_new")
    )


def deduplicate_before_join(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` before a stream-stream join, where Spark disallows aggregation.

    Streaming ``dropDuplicates`` has no map-side combine, so millions of copies of a row would all
    be shuffled to one task. Each Arrow batch is deduplicated first to limit that skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )
