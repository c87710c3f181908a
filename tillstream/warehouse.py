"""Warehouse with a raw table, four marts and auxiliary ingest tables under one root directory."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.defaults import METRIC_RETENTION, RAW_RETENTION, READER_GRACE_PERIOD
from tillstream.functions.clock import start_of_day
from tillstream.marts import (
    BRAND_STATS,
    CATEGORY_STATS,
    CONVERSION_FUNNEL,
    DAILY_EVENTS,
    MARTS,
    STAGE_COUNTERS,
)
from tillstream.operators.lookup import lookup_join
from tillstream.schemas import METRIC_SAMPLES, RAW_EVENTS
from tillstream.session import materialize, run_concurrently, new_scratch_folder
from tillstream.storage.files import Folder
from tillstream.storage.layout import Layout, partition_by_day
from tillstream.storage.retention import (
    delete_expired_rows,
    event_retention_cutoff,
    sample_retention_cutoff,
)
from tillstream.storage.summary import Summary, SummaryTable
from tillstream.storage.table import Batch, Table, get_parts_sharing_partition

log = logging.getLogger(__name__)

# Each event or sample uses a few hundred bytes during a sort.
ROWS_PER_TASK = 500_000

RAW_LAYOUT = Layout(
    RAW_EVENTS,
    order=("event_type", "user_id", "timestamp"),
    split=partition_by_day("event_date", "timestamp"),
    rows_per_task=ROWS_PER_TASK,
)
QUARANTINE_LAYOUT = Layout(
    {
        "msg_partition": "int",
        "msg_offset": "bigint",
        "broker_ts": "timestamp",
        "reason": "string",
        "payload": "binary",
    },
    order=("msg_partition", "msg_offset"),
    split=partition_by_day("broker_date", "broker_ts"),
)
METRICS_LAYOUT = Layout(
    {**METRIC_SAMPLES, "scrape_id": "bigint"},
    order=("metric", "ts"),
    split=partition_by_day("sample_date", "ts"),
    optional=("scrape_id",),
    rows_per_task=ROWS_PER_TASK,
)
BAD_LINES_LAYOUT = Layout(
    {
        "load": "string",
        "loaded_at": "timestamp",
        "reason": "string",
        "payload": "binary",
    },
    order=("load",),
    split=partition_by_day("load_date", "loaded_at"),
)


def is_warehouse(spark: SparkSession, path: str) -> bool:
    folder = Folder(spark, path)
    return "raw_events" in folder.names("dwh") or "metric_samples" in folder.names(
        "monitoring"
    )


class RebuildResult(NamedTuple):
    """Dates rebuilt and skipped by ``Warehouse.rebuild``."""

    rebuilt: list[date]
    refused: list[date]


class Warehouse:
    """The warehouse's tables. Opening it has no side effects; tables are created on first write."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at ``root``, or a new one in the shared scratch directory if omitted."""
        self.spark = spark
        self.root = root = root or new_scratch_folder(spark, "warehouse")
        self.raw = Table(spark, f"{root}/dwh/raw_events", RAW_LAYOUT)
        self.quarantine = Table(
            spark, f"{root}/dwh/rejected_messages", QUARANTINE_LAYOUT
        )
        self.bad_lines = Table(spark, f"{root}/dwh/rejected_lines", BAD_LINES_LAYOUT)
        self.metrics = Table(spark, f"{root}/monitoring/metric_samples", METRICS_LAYOUT)
        self.counters = SummaryTable(
            spark, f"{root}/monitoring/stage_counters", STAGE_COUNTERS
        )
        self._marts = {
            mart.name: SummaryTable(spark, f"{root}/marts/{mart.name}", mart)
            for mart in MARTS
        }

    def mart(self, summary: Summary) -> SummaryTable:
        return self._marts[summary.name]

    def tables(self) -> list[Table]:
        summaries = [self.counters, *self._marts.values()]
        return [*self._plain_tables(), *(summary.table for summary in summaries)]

    def most_unmerged_parts(self) -> int:
        """Return the highest per-table count of uncompacted parts that share a partition."""
        return max(
            sum(
                not part.is_compacted
                for part in get_parts_sharing_partition(table.parts())
            )
            for table in self.tables()
        )

    def as_inputs(self) -> dict[str, Table]:
        """Return the tables that batch jobs can read, keyed by their names in a data directory."""
        return {
            "raw_events": self.raw,
            "metric_samples": self.metrics,
            "daily_increments": self.mart(DAILY_EVENTS).table,
            "category_increments": self.mart(CATEGORY_STATS).table,
            "brand_increments": self.mart(BRAND_STATS).table,
            "funnel_increments": self.mart(CONVERSION_FUNNEL).table,
        }

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint directory for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def create(self) -> None:
        """Create the raw table and the marts if they do not exist."""
        for table in [self.raw, *(mart.table for mart in self._marts.values())]:
            table.create()

    def insert(
        self,
        events: DataFrame,
        batch: Batch | None = None,
        marts: Iterable[Summary] = MARTS,
    ) -> None:
        """Bulk-load clean events into the raw table, then aggregate them into the marts.

        Pass ``batch`` to make the load idempotent, so it can be retried after a partial failure.
        """
        self.raw.append(events, batch)
        run_concurrently(
            self.spark, [partial(self.mart(mart).add, events, batch) for mart in marts]
        )

    def rebuild(
        self,
        summary: Summary,
        start_date: date,
        end_date: date,
        as_of: datetime,
        raw_retention: timedelta = RAW_RETENTION,
        events: DataFrame | None = None,
    ) -> RebuildResult:
        """Recompute a mart for an inclusive date range from ``events`` (default: the raw table).

        Days that start before the retention cutoff are skipped, since recomputing them from
        incomplete data would overwrite correct totals. Stop ingestion first, or a batch written to
        the raw table but not yet to the mart would be double-counted.
        """
        result = RebuildResult([], [])
        for offset in range((end_date - start_date).days + 1):
            day = start_date + timedelta(offset)
            is_complete = start_of_day(day) >= event_retention_cutoff(
                as_of, raw_retention
            )
            (result.rebuilt if is_complete else result.refused).append(day)
        if result.refused:
            log.warning(
                "not rebuilding %s from %s to %s: raw rows of these days are due to expire",
                summary.name,
                result.refused[0],
                result.refused[-1],
            )
        if result.rebuilt:
            date_range = (result.rebuilt[0], end_date)
            source = (
                self.raw.read(self.raw.parts_between(*date_range))
                if events is None
                else events
            )
            self.mart(summary).recount(source, result.rebuilt)
        return result

    def erase(self, users: DataFrame, whole_from: datetime | None = None) -> list[date]:
        """Delete all events for each ``user_id`` in ``users`` and return the affected dates.

        Sketches do not support deletion, so the marts are recomputed for those dates from the
        remaining rows. Days that start before ``whole_from`` have lost rows to retention, so their
        totals are left unchanged. The raw table is rewritten last, so a retry after a partial
        failure finds the same dates. As with ``rebuild``, ingestion must be stopped.
        """
        target_users = materialize(
            users.select("user_id", F.lit(True).alias("listed")).distinct()
        )
        target_events = lookup_join(self.raw.read(), target_users, ["user_id"]).where(
            "listed"
        )
        days = sorted(
            row.event_date
            for row in target_events.select("event_date").distinct().collect()
        )
        if not days:
            return days
        parts = self.raw.parts({day.isoformat() for day in days})
        remaining_events = lookup_join(
            self.raw.read(parts), target_users, ["user_id"]
        ).where("listed IS NULL")
        complete_days = [
            day for day in days if whole_from is None or start_of_day(day) >= whole_from
        ]
        if complete_days != days:
            log.warning(
                "marts keep their totals of the days that start before %s", whole_from
            )
        if complete_days:
            marts = self._marts.values()
            run_concurrently(
                self.spark,
                [
                    partial(mart.recount, remaining_events, complete_days)
                    for mart in marts
                ],
            )
        self.raw.replace(parts, remaining_events)
        return days

    def maintain(
        self,
        as_of: datetime,
        raw_retention: timedelta = RAW_RETENTION,
        metric_retention: timedelta = METRIC_RETENTION,
        grace: timedelta = READER_GRACE_PERIOD,
    ) -> dict[str, int]:
        """Expire old raw events and samples, compact every table, and run ``purge``.

        Marts never expire. Compaction leaves them with one row per key, and drops keys whose sums
        are all 0 from the sales and funnel marts. Safe to call while ingestion is running on this
        same instance.
        """
        delete_expired_rows(
            self.raw, "timestamp", event_retention_cutoff(as_of, raw_retention)
        )
        delete_expired_rows(
            self.metrics, "ts", sample_retention_cutoff(as_of, metric_retention)
        )
        mart_compactions = [
            partial(self.mart(mart).compact, mart is not DAILY_EVENTS) for mart in MARTS
        ]
        table_compactions = [table.compact for table in self._plain_tables()]
        run_concurrently(
            self.spark, [*table_compactions, self.counters.compact, *mart_compactions]
        )
        return self.purge(grace)

    def purge(self, grace: timedelta = timedelta(0)) -> dict[str, int]:
        """Delete this run's files that have been unreferenced for at least ``grace``.

        Orphan files from previous runs must be deleted manually. Their paths and sizes in bytes
        are logged and returned.
        """
        orphans: dict[str, int] = {}
        for table in self.tables():
            table.purge(grace)
            if table_orphans := table.leftovers():
                message = (
                    "%s: %d bytes in %d unused paths of earlier runs are left on disk"
                )
                log.warning(
                    message, table.path, sum(table_orphans.values()), len(table_orphans)
                )
                log.info("unused paths and their bytes: %s", table_orphans)
                orphans |= table_orphans
        return orphans

    def _plain_tables(self) -> list[Table]:
        return [self.raw, self.quarantine, self.bad_lines, self.metrics]
