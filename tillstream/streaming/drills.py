"""Recovery drills: inject a stop or failure into ingestion and report what was stored."""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, MILLISECOND, utc_hour
from tillstream.functions.events import CHECKOUT, is_event_type
from tillstream.marts import CONVERSION_FUNNEL
from tillstream.operators.totals import union_and_sum
from tillstream.schemas import FUNNEL_MEASURES
from tillstream.sources.topic import FolderTopic, Topic
from tillstream.storage.table import Batch
from tillstream.streaming.ingest import (
    drain,
    make_mart_sink,
    make_raw_sink,
    start_ingest,
)
from tillstream.streaming.runner import UNTIL_DRAINED, Pace, Sink, finish
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)


class InjectedFailure(OSError):
    """A simulated write failure."""


def fail_once() -> Sink:
    """Return a sink that writes nothing and fails on its first call."""
    has_failed = threading.Event()

    def sink(_: DataFrame, batch: Batch) -> None:
        if not has_failed.is_set():
            has_failed.set()
            raise InjectedFailure(f"failing batch {batch.number} on purpose")

    return sink


def stop_after_one_batch(
    topic: Topic, warehouse: Warehouse, name: str, sink: Sink
) -> None:
    """Run like ``drain``, but stop the query while it waits for its second micro-batch."""
    messages_df = topic.subscribe(warehouse.spark)
    query = start_ingest(
        messages_df, [[sink]], warehouse.progress_folder(name), Pace(DAY)
    )

    def stop_if_batch_committed() -> None:
        if query.lastProgress is not None:
            log.info(
                "stopping %s after %d messages", name, query.lastProgress.numInputRows
            )
            query.stop()

    finish(query, stop_if_batch_committed, every=50 * MILLISECOND)


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ingestion halfway, resume it, then restart it with no new messages.

    Returns the counts of stored rows and distinct event IDs per date and event type, which must
    match an uninterrupted run.
    """
    topic = FolderTopic.of(data_dir).in_batches(spark, 2)
    initial_warehouse = Warehouse(spark)
    stop_after_one_batch(
        topic, initial_warehouse, "raw_events", make_raw_sink(initial_warehouse)
    )

    # Reopen the warehouse so that recovery relies only on state persisted by the stopped run.
    resumed_warehouse = Warehouse(spark, initial_warehouse.root)
    drain(topic, resumed_warehouse, "raw_events", make_raw_sink(resumed_warehouse))
    expected_manifest = resumed_warehouse.raw.manifest()
    drain(topic, resumed_warehouse, "raw_events", make_raw_sink(resumed_warehouse))
    if resumed_warehouse.raw.manifest() != expected_manifest:
        raise RuntimeError("a start with no new messages changed the raw table")

    distinct_id_count = F.count_distinct(F.nullif(F.col("event_id"), F.lit("")))
    grouped = resumed_warehouse.raw.read().groupBy("event_date", "event_type")
    return grouped.agg(
        F.count("*").alias("stored_rows"), distinct_id_count.alias("event_ids")
    )


def ingest_retry_failed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail one batch between its raw write and its mart write, then recover by retrying.

    Returns hourly counts from the raw table and the funnel mart, which must match.
    """
    warehouse = Warehouse(spark)
    messages_df = FolderTopic.of(data_dir).subscribe(spark)
    steps = [
        [make_raw_sink(warehouse)],
        [fail_once()],
        [make_mart_sink(warehouse, CONVERSION_FUNNEL)],
    ]
    finish(
        start_ingest(
            messages_df, steps, warehouse.progress_folder("warehouse"), UNTIL_DRAINED
        )
    )

    raw_df = warehouse.raw.read().select(
        utc_hour().alias("event_hour"),
        F.lit(1).alias("raw_rows"),
        is_event_type(CHECKOUT).cast("int").alias("raw_checkouts"),
    )
    funnel_df = warehouse.mart(CONVERSION_FUNNEL).table.read()
    mart_df = funnel_df.select(
        "event_hour",
        sum(map(F.col, FUNNEL_MEASURES)).alias("mart_events"),
        F.col("checkouts").alias("mart_checkouts"),
    )
    return union_and_sum("event_hour", raw_df, mart_df)
