"""Production service that runs ingestion, monitoring and warehouse maintenance in one process."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

from tillstream.defaults import READER_GRACE_PERIOD
from tillstream.functions.clock import SECOND, start_of_day
from tillstream.sources.topic import Topic
from tillstream.streaming.ingest import start_warehouse_ingest
from tillstream.streaming.runner import DEFAULT_RETRY_POLICY, CONTINUOUS, Pace, finish
from tillstream.streaming.telemetry import (
    SAMPLE_INTERVAL,
    ProgressRecorder,
    count_consumed_messages,
)
from tillstream.warehouse import Warehouse

MAINTENANCE_INTERVAL = timedelta(minutes=10)
# Late rows add a part to many date partitions in each batch, and every commit lists all parts.
MAX_UNMERGED_PARTS = 1000


def end_of_yesterday() -> datetime:
    """Return the last second of the previous UTC day.

    Applying retention as of this time drops whole date partitions instead of rewriting one on
    every maintenance run.
    """
    return start_of_day(datetime.now(UTC).date()) - SECOND


def run_warehouse(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = CONTINUOUS,
    echo: int = 0,
    sample_every: timedelta = SAMPLE_INTERVAL,
    maintain_every: timedelta = MAINTENANCE_INTERVAL,
    most_parts: int = MAX_UNMERGED_PARTS,
) -> None:
    """Ingest the topic and record metrics until the query terminates.

    Maintenance runs periodically, whenever a table reaches ``most_parts`` uncompacted parts, and
    at shutdown.
    """
    last_maintenance = time.monotonic()

    def run_maintenance(grace: timedelta) -> None:
        nonlocal last_maintenance
        DEFAULT_RETRY_POLICY.run(
            lambda: warehouse.maintain(end_of_yesterday(), grace=grace)
        )
        last_maintenance = time.monotonic()

    def run_maintenance_if_due() -> None:
        elapsed = timedelta(seconds=time.monotonic() - last_maintenance)
        if elapsed >= maintain_every or warehouse.most_unmerged_parts() >= most_parts:
            run_maintenance(READER_GRACE_PERIOD)

    recorder = ProgressRecorder(
        topic, warehouse.metrics, count_consumed_messages(warehouse)
    )
    # Run maintenance in a separate thread so a long compaction does not block metric recording.
    with recorder, ThreadPoolExecutor(1) as pool:
        query = start_warehouse_ingest(topic, warehouse, pace, echo)
        maintenance_future = pool.submit(
            finish, query, run_maintenance_if_due, pace.interval or SECOND
        )
        recorder.follow(query, sample_every)
    maintenance_future.result()
    # Later runs are not allowed to delete this run's files, so skip the reader grace period.
    run_maintenance(timedelta(0))
