"""Helpers to start streaming queries, retry micro-batch writes and await termination."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream.session import cached, configured, unless_chosen
from tillstream.storage.table import Batch

log = logging.getLogger(__name__)

# Writes one micro-batch. Must be idempotent, since a batch can be replayed.
Sink = Callable[[DataFrame, Batch], None]

# Late rows are never dropped, so state is never evicted and belongs on disk, not on the heap.
# These are defaults; explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SINK_SETTINGS = {
    # Spark disables AQE for stateful streams, but the sinks need it to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    # A batch is only cached for seconds, and compressing it costs half as much as decoding it.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


@dataclass(frozen=True)
class Pace:
    """Micro-batch trigger. With no interval, the query processes all available input and stops."""

    interval: timedelta | None = timedelta(seconds=5)

    def start(self, writer: DataStreamWriter, checkpoint_dir: str) -> StreamingQuery:
        """Start the query, resuming from the checkpoint in ``checkpoint_dir`` if one exists."""
        writer = writer.option("checkpointLocation", checkpoint_dir)
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        interval_ms = self.interval // timedelta(milliseconds=1)
        return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


CONTINUOUS = Pace()
UNTIL_DRAINED = Pace(None)


@dataclass(frozen=True)
class RetryPolicy:
    """Exponential backoff for retrying failed batches. Delays are in seconds."""

    first_wait: float = 1
    longest_wait: float = 30
    attempts: int = 7

    def waits(self) -> list[float]:
        return [
            min(self.first_wait * 2**n, self.longest_wait)
            for n in range(self.attempts - 1)
        ]

    def run(self, action: Callable[[], None]) -> None:
        """Run ``action``, retrying Spark and file system errors. Others propagate immediately."""
        for delay in self.waits():
            try:
                return action()
            except (OSError, Py4JJavaError, PySparkException) as error:
                if _was_stopped(error):
                    raise
                log.warning("batch failed, trying again in %g s: %s", delay, error)
                time.sleep(delay)
        return action()


DEFAULT_RETRY_POLICY = RetryPolicy()


def start_stream(
    stream: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    trigger: Pace = CONTINUOUS,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    *,
    cache: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to ``sink``. Set ``cache`` if the sink reads it more than once."""
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so its batch IDs continue across restarts.
        batch = Batch(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        with configured(batch_df.sparkSession, _SINK_SETTINGS):
            with cached(batch_df) if cache else nullcontext():
                retry.run(lambda: sink(batch_df, batch))

    # A streaming query copies the session configuration at startup.
    with unless_chosen(spark, STATE_SETTINGS):
        writer = stream.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        return trigger.start(writer, checkpoint_dir)


def finish(
    query: StreamingQuery,
    chore: Callable[[], None] = lambda: None,
    every: timedelta = timedelta(minutes=10),
) -> None:
    """Await termination, calling ``chore`` periodically. Stop the query on error or interrupt."""
    try:
        while not query.awaitTermination(every.total_seconds()):
            chore()
    finally:
        query.stop()


def _was_stopped(error: Exception) -> bool:
    """Detect an interrupt or job cancellation from stopping a query, which should not be retried."""
    markers = ("InterruptedException", "InterruptedIOException", "SPARK_JOB_CANCELLED")
    return any(marker in str(error) for marker in markers)
