"""Streaming ingestion from the event topic into the raw table, quarantine table and marts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream.marts import (
    BRAND_STATS,
    CATEGORY_STATS,
    CONVERSION_FUNNEL,
    DAILY_EVENTS,
    MARTS,
)
from tillstream.plans.reports.stored import read_daily_totals
from tillstream.schemas import RAW_EVENTS
from tillstream.session import run_concurrently
from tillstream.sources.json_lines import format_timestamps
from tillstream.sources.payloads import get_valid_events, decode, refused, stage_counts
from tillstream.sources.topic import FolderTopic, Topic
from tillstream.storage.summary import Summary
from tillstream.storage.table import Batch
from tillstream.streaming.runner import (
    DEFAULT_RETRY_POLICY,
    CONTINUOUS,
    UNTIL_DRAINED,
    Pace,
    RetryPolicy,
    Sink,
    finish,
    start_stream,
)
from tillstream.warehouse import Warehouse

# Name of the observed ``stage_counts`` metrics in each micro-batch's progress report.
OBSERVATION_NAME = "ingest"


def make_raw_sink(warehouse: Warehouse) -> Sink:
    return lambda decoded_df, batch: warehouse.raw.append(
        get_valid_events(decoded_df), batch
    )


def make_quarantine_sink(warehouse: Warehouse) -> Sink:
    return lambda decoded_df, batch: warehouse.quarantine.append(
        refused(decoded_df), batch
    )


def make_mart_sink(warehouse: Warehouse, mart: Summary) -> Sink:
    return lambda decoded_df, batch: warehouse.mart(mart).add(
        get_valid_events(decoded_df), batch
    )


def make_console_sink(num_rows: int) -> Sink:
    """Return a debug sink that prints each batch's first ``num_rows`` cleaned events as JSON."""

    def print_events(decoded_df: DataFrame, _: Batch) -> None:
        json_df = format_timestamps(get_valid_events(decoded_df)).select(
            F.to_json(F.struct("*"))
        )
        for (line,) in json_df.take(num_rows):
            print(line)

    return print_events


def start_ingest(
    messages_df: DataFrame,
    steps: Sequence[Sequence[Sink]],
    checkpoint_dir: str,
    trigger: Pace = CONTINUOUS,
    retry_policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> StreamingQuery:
    """Start a query that decodes each message once and writes every micro-batch to the sinks.

    Steps run sequentially, and the sinks within a step run concurrently. Any failure retries the
    whole batch; tables that have already committed it skip the write.
    """

    def write_batch(decoded_df: DataFrame, batch: Batch) -> None:
        for sinks in steps:
            run_concurrently(
                decoded_df.sparkSession,
                [partial(sink, decoded_df, batch) for sink in sinks],
            )

    stream_df = decode(messages_df).observe(OBSERVATION_NAME, *stage_counts())
    return start_stream(
        stream_df,
        write_batch,
        checkpoint_dir,
        trigger,
        retry_policy,
        cache=sum(map(len, steps)) > 1,
    )


def start_warehouse_ingest(
    topic: Topic, warehouse: Warehouse, trigger: Pace = CONTINUOUS, echo: int = 0
) -> StreamingQuery:
    """Start ingestion for the whole warehouse. Raw rows commit first, so no mart is ever ahead.

    ``echo`` is the number of cleaned events to print per batch.
    """
    warehouse.create()
    downstream_sinks = [make_mart_sink(warehouse, mart) for mart in MARTS]
    downstream_sinks += [make_quarantine_sink(warehouse), warehouse.counters.add]
    if echo:
        downstream_sinks.append(make_console_sink(echo))
    messages_df = topic.subscribe(warehouse.spark)
    steps = [[make_raw_sink(warehouse)], downstream_sinks]
    return start_ingest(
        messages_df, steps, warehouse.progress_folder("warehouse"), trigger
    )


def drain(topic: Topic, warehouse: Warehouse, name: str, sink: Sink) -> None:
    """Write all messages since the last checkpoint of stream ``name`` to ``sink``, then stop."""
    messages_df = topic.subscribe(warehouse.spark)
    finish(
        start_ingest(
            messages_df, [[sink]], warehouse.progress_folder(name), UNTIL_DRAINED
        )
    )


def topic_to_warehouse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, echo: int = 0
) -> DataFrame:
    """Ingest all available topic messages into the warehouse.

    Returns daily totals from the raw table and the four marts side by side, making a lagging
    table easy to spot.
    """
    warehouse = Warehouse(spark, out_dir)
    finish(
        start_warehouse_ingest(FolderTopic.of(data_dir), warehouse, UNTIL_DRAINED, echo)
    )
    return read_daily_totals(warehouse)


def ingest_topic_to_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into the raw table and return its rows.

    Each valid message becomes one cleaned row, including duplicates; invalid messages are
    skipped. Use this for deployments that need the event history but no marts.
    """
    warehouse = Warehouse(spark, out_dir)
    drain(FolderTopic.of(data_dir), warehouse, "raw_events", make_raw_sink(warehouse))
    return warehouse.raw.read().select(*RAW_EVENTS)


def ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the messages that fail validation and return them.

    Each row has the topic partition and offset, original payload and first failed check, so the
    producer can fix it. A message is quarantined if and only if it is excluded from the raw table.
    """
    warehouse = Warehouse(spark, out_dir)
    drain(
        FolderTopic.of(data_dir),
        warehouse,
        "rejected_messages",
        make_quarantine_sink(warehouse),
    )
    return warehouse.quarantine.read().select(
        "msg_partition", "msg_offset", "reason", "payload"
    )


def stream_daily_events_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic directly into the daily events mart and return its rows.

    One row per day, event type and device. Users are stored as HLL sketches, so a user who
    appears in multiple batches is counted once.
    """
    return _stream_mart(Warehouse(spark, out_dir), data_dir, DAILY_EVENTS)


def stream_category_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic directly into the category mart and return its rows.

    One row per day and category. Late events count toward their event date without recomputation.
    """
    return _stream_mart(Warehouse(spark, out_dir), data_dir, CATEGORY_STATS)


def stream_brand_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic directly into the brand mart and return its rows.

    One row per day and brand, as spelled by the producer. Late events count toward their event
    date.
    """
    return _stream_mart(Warehouse(spark, out_dir), data_dir, BRAND_STATS)


def stream_conversion_funnel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream the topic directly into the hourly funnel mart and return its rows.

    Hours are based on event time, not arrival time.
    """
    return _stream_mart(Warehouse(spark, out_dir), data_dir, CONVERSION_FUNNEL)


def _stream_mart(warehouse: Warehouse, data_dir: str, mart: Summary) -> DataFrame:
    drain(
        FolderTopic.of(data_dir), warehouse, mart.name, make_mart_sink(warehouse, mart)
    )
    return warehouse.mart(mart).read()
