"""Ingestion metrics: per-stage message counts, throughput and consumer lag."""

from __future__ import annotations

import json
import threading
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from tillstream.functions.columns import literal_map
from tillstream.functions.labels import to_label_set, series_name
from tillstream.plans.monitoring.series import (
    ERRORS_METRIC,
    LAG_METRIC,
    RECEIVED_METRIC,
    SENT_METRIC,
)
from tillstream.sources.payloads import STAGES
from tillstream.sources.topic import FolderTopic, Topic
from tillstream.storage.table import Batch, Table
from tillstream.streaming.ingest import (
    OBSERVATION_NAME,
    drain,
    make_raw_sink,
    start_ingest,
)
from tillstream.streaming.runner import UNTIL_DRAINED, finish
from tillstream.warehouse import Warehouse

BATCH_DURATION_METRIC = "ingest_batch_duration_seconds"
THROUGHPUT_METRIC = "ingest_messages_per_second"
SAMPLE_INTERVAL = timedelta(seconds=15)
_FINAL_REPORT_TIMEOUT_SECONDS = 60


class ProgressRecorder(StreamingQueryListener):
    """Listener that converts ingest progress events into metric samples for the monitoring jobs.

    Start the query inside the recorder's ``with`` block so every progress event is queued, then
    call ``follow``. Each run has its own ``instance`` label, and its counters start at 0.
    ``consumed`` is the number of messages read by previous runs.
    """

    def __init__(self, topic: Topic, metrics: Table, consumed: int = 0):
        self._topic = topic
        self._metrics = metrics
        self._consumed = consumed
        self._counts: Counter[str] = Counter()
        self._reports: deque[dict] = deque()
        self._ended_runs: set[str] = set()
        self._news = threading.Condition()

    def __enter__(self) -> ProgressRecorder:
        self._metrics.spark.streams.addListener(self)
        return self

    def __exit__(self, *_: object) -> None:
        self._metrics.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        """Do nothing, as there are no metrics before the first batch."""

    def onQueryProgress(self, event) -> None:
        self._reports.append(json.loads(event.progress.json))

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended_runs.add(str(event.runId))
            self._news.notify_all()

    def follow(
        self, query: StreamingQuery, interval: timedelta = SAMPLE_INTERVAL
    ) -> None:
        """Periodically write per-batch metric samples until the query terminates."""
        finish(query, lambda: self._record(query), interval)
        # Listener events arrive asynchronously but in order, so the termination event is last.
        with self._news:
            self._news.wait_for(
                lambda: query.runId in self._ended_runs, _FINAL_REPORT_TIMEOUT_SECONDS
            )
        self._record(query)

    def _record(self, query: StreamingQuery) -> None:
        queued = [self._reports.popleft() for _ in range(len(self._reports))]
        run_reports = [
            p
            for p in queued
            if p["runId"] == query.runId and "addBatch" in p["durationMs"]
        ]
        if run_reports:
            samples = [
                sample for progress in run_reports for sample in self._samples(progress)
            ]
            run_labels = literal_map({"job": "ingest", "instance": query.runId})
            labels = F.map_concat(
                run_labels, F.create_map(F.lit("component_id"), "component")
            )
            samples_df = self._metrics.spark.createDataFrame(
                pa.Table.from_pylist(samples)
            )
            batch = Batch(query.id, run_reports[-1]["batchId"])
            self._metrics.append(samples_df.withColumn("labels", labels), batch)

    def _samples(self, progress: Mapping) -> Iterator[dict]:
        # A replayed batch that every table skips is never evaluated, so it has no observed metrics.
        counts = Counter(progress.get("observedMetrics", {}).get(OBSERVATION_NAME))
        self._counts += counts
        duration = timedelta(
            milliseconds=max(progress["durationMs"]["triggerExecution"], 1)
        )
        received = self._counts["messages"]
        backlog = self._topic.backlog(
            self._metrics.spark, progress, self._consumed + received
        )
        values = {
            (LAG_METRIC, "ingest"): backlog,
            (BATCH_DURATION_METRIC, "ingest"): duration.total_seconds(),
            (THROUGHPUT_METRIC, "ingest"): counts["messages"]
            / duration.total_seconds(),
        }
        for stage in STAGES:
            values[RECEIVED_METRIC, stage] = received
            values[ERRORS_METRIC, stage] = self._counts[stage]
            values[SENT_METRIC, stage] = received = received - self._counts[stage]
        ended_at = datetime.fromisoformat(progress["timestamp"]) + duration
        for (metric, component), value in values.items():
            yield {
                "metric": metric,
                "component": component,
                "ts": ended_at,
                "value": float(value),
            }


def count_consumed_messages(warehouse: Warehouse) -> int:
    """Return the total number of messages consumed by all ingest runs for this warehouse."""
    first_stage = warehouse.counters.table.read().where(
        F.col("stage") == next(iter(STAGES))
    )
    return first_stage.agg(F.sum("received")).first()[0] or 0


def ingest_stage_counters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each ingest stage's input and output messages per arrival hour.

    The stages are decode, validate, enrich and store. The stage at which drops increase indicates
    what a producer has broken.
    """
    warehouse = Warehouse(spark, out_dir)
    drain(FolderTopic.of(data_dir), warehouse, "stage_counters", warehouse.counters.add)
    return warehouse.counters.read()


def ingest_progress_metrics(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Ingest the topic in several micro-batches and return the recorded metric samples.

    Each batch reports per-stage received, sent and error counters, plus consumer lag, batch
    duration and throughput.
    """
    warehouse = Warehouse(spark)
    topic = FolderTopic.of(data_dir).in_batches(spark, batches)
    sink_groups = [[make_raw_sink(warehouse)]]
    checkpoint_dir = warehouse.progress_folder("raw_events")
    with ProgressRecorder(topic, warehouse.metrics) as recorder:
        recorder.follow(
            start_ingest(
                topic.subscribe(spark), sink_groups, checkpoint_dir, UNTIL_DRAINED
            )
        )
    series = series_name(to_label_set()).alias("series")
    return warehouse.metrics.read().select("metric", series, "ts", "value")
