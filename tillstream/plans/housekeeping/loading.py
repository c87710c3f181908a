"""Idempotent bulk loading of JSON Lines folders into the raw table and the marts."""

from __future__ import annotations

import logging
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.marts import DAILY_EVENTS
from tillstream.plans.reports.stored import read_daily_totals
from tillstream.session import cached, materialize, new_scratch_folder, unless_chosen
from tillstream.sources.dataset import read_table
from tillstream.sources.json_lines import decode_lines
from tillstream.storage.files import (
    Folder,
    list_data_files,
    bulk_file_listing,
    literal_paths,
    write_texts,
)
from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch, Table
from tillstream.warehouse import Warehouse

log = logging.getLogger(__name__)

LOADS_PER_BATCH = 10_000
LEDGER_LAYOUT = Layout(
    {
        "load": "string",
        "bytes": "bigint",
        "folder": "string",
        "batch": "bigint",
        "loaded_at": "timestamp",
    },
    order=("batch", "load"),
)
_WRITER_ID = "json lines"
_LOAD_SETTINGS = {
    # Opening a file costs as much as decoding a few lines. The default caps a task at 32 files.
    "spark.sql.files.openCostInBytes": "4k",
    # A batch is only cached for seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


class LoadResult(NamedTuple):
    """Counts of a folder's new loads and of those skipped as already loaded."""

    loaded: int
    skipped: int


class Loader:
    """Bulk loader for a warehouse. Streaming ingest must be stopped while it runs.

    A *load* is a file or subfolder, identified by name regardless of its parent folder. It must be
    complete when it appears and remain in place until it is loaded. Names are recorded in a
    write-ahead ledger before any data is written, so the next call resumes an interrupted batch.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self.ledger = Table(self._spark, f"{warehouse.root}/dwh/loads", LEDGER_LAYOUT)

    def load(self, folder: str, loads_per_batch: int = LOADS_PER_BATCH) -> LoadResult:
        """Insert the valid lines of all new loads and route invalid ones to ``bad_lines``."""
        self._store_last_batch()
        folder = Folder(self._spark, folder).path
        with unless_chosen(self._spark, _LOAD_SETTINGS):
            loads = materialize(
                list_data_files(self._spark, [folder])
                .groupBy(_load_name(F.col("path"), folder).alias("load"))
                .agg(F.sum("length").alias("bytes"))
                .join(
                    self.ledger.read().selectExpr("load", "bytes AS bytes_then"),
                    "load",
                    "left",
                )
            )
        total, skipped, size_mismatches = loads.agg(
            F.count("*"),
            F.count("bytes_then"),
            F.count_if(F.col("bytes") != F.col("bytes_then")),
        ).first()
        if size_mismatches:
            log.warning(
                "%s: skipping %d loads whose names came with other sizes",
                folder,
                size_mismatches,
            )

        for new_loads in _split_into_batches(
            loads.where("bytes_then IS NULL"), loads_per_batch
        ):
            batch = Batch(_WRITER_ID, self.ledger.last_batch(_WRITER_ID).number + 1)
            metadata = {
                "folder": F.lit(folder),
                "batch": F.lit(batch.number),
                "loaded_at": F.now(),
            }
            self.ledger.append(new_loads.withColumns(metadata), batch)
            self._store_last_batch()
        return LoadResult(total - skipped, skipped)

    def _store_last_batch(self) -> None:
        batch = self.ledger.last_batch(_WRITER_ID)
        if self._warehouse.bad_lines.holds(batch):
            return
        entries = self.ledger.read().where(F.col("batch") == batch.number).collect()
        folder = entries[0].folder
        loaded_at = entries[0].loaded_at
        paths = literal_paths(f"{folder}/{entry.load}" for entry in entries)
        # Spark reports file paths as URLs. Escape plus signs so they are not decoded as spaces.
        file_path = F.url_decode(
            F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        )
        with bulk_file_listing(self._spark):
            raw_lines = self._spark.read.text(
                paths, lineSep="\n", recursiveFileLookup=True
            )
        lines = raw_lines.where(F.col("value").rlike(r"[^ \t\r]")).select(
            _load_name(file_path, folder).alias("load"),
            F.lit(loaded_at).alias("loaded_at"),
            F.rtrim("value", F.lit("\r")).cast("binary").alias("payload"),
        )
        with unless_chosen(self._spark, _LOAD_SETTINGS), cached(
            decode_lines(lines)
        ) as decoded:
            # count() populates the cache now, before a write's settings affect input partitioning.
            log.info(
                "%s: storing %d lines of %d loads",
                folder,
                decoded.count(),
                len(entries),
            )
            self._warehouse.insert(decoded.where("reason IS NULL"), batch)
            self._warehouse.bad_lines.append(decoded.where("reason IS NOT NULL"), batch)


def _split_into_batches(loads: DataFrame, size: int) -> list[DataFrame]:
    """Sort loads by name and split them into batches of at most ``size``."""
    indexed = materialize(
        loads.orderBy("load").withColumn("id", F.monotonically_increasing_id())
    )
    # The lower 33 bits of the ID are the row's position within its partition.
    partition_id = F.shiftright("id", 33).cast("int")
    position = F.col("id") % 2**33
    counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(counts.get(n, 0) for n in range(max(counts, default=0) + 1)),
    ]
    row_index = F.lit(offsets)[partition_id] + position
    return [
        indexed.where(row_index.between(n, n + size - 1))
        for n in range(0, offsets[-1], size)
    ]


def _load_name(path: Column, folder: str) -> Column:
    return F.substring_index(F.substr(path, F.lit(len(folder) + 2)), "/", 1)


def load_json_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Bulk-load files from an external writer and return daily totals for each table.

    Files land in a folder in ``deliveries`` chronological batches, and the loader scans the whole
    folder after each. Only new files are loaded, so a redelivered file counts once, but duplicate
    lines are not removed. Lines with a missing or invalid timestamp or an invalid price are
    rejected. ``summary_keys`` is the day's row count in the daily mart.
    """
    warehouse = Warehouse(spark, out_dir)
    landing_dir = new_scratch_folder(spark, "inbox")
    files = read_table(spark, data_dir, "insert_files")
    received_us = F.unix_micros("received_at")
    min_us, max_us = (
        ts or 0 for ts in files.agg(F.min(received_us), F.max(received_us)).first()
    )
    delivery_bucket = F.width_bucket(
        received_us, F.lit(min_us), F.lit(max_us + 1), deliveries
    )
    body = F.concat_ws("\n", F.collect_set("body")).alias("body")
    for delivery in range(1, deliveries + 1):
        delivered_files = (
            files.where(delivery_bucket == delivery).groupBy("load_id").agg(body)
        )
        write_texts(delivered_files, "load_id", landing_dir)
        Loader(warehouse).load(landing_dir)

    totals = read_daily_totals(warehouse)
    key_counts = warehouse.mart(DAILY_EVENTS).read().groupBy("event_date").count()
    columns = [
        *totals.columns[:3],
        F.col("count").alias("summary_keys"),
        *totals.columns[3:],
    ]
    return totals.join(key_counts, "event_date").select(columns)
