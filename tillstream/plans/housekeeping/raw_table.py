"""Compaction, export and deduplication of the raw table."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import day_key, hour_of_day
from tillstream.schemas import RAW_EVENTS
from tillstream.session import run_concurrently, new_scratch_folder
from tillstream.sources.dataset import read_table
from tillstream.sources.json_lines import read_json_lines, write_json_lines
from tillstream.storage.table import Table
from tillstream.warehouse import RAW_LAYOUT, Warehouse

# The shuffle already partitions these rows evenly, and counting them would repeat that shuffle.
DEDUPED_LAYOUT = replace(
    RAW_LAYOUT, columns=RAW_EVENTS | {"copies": "bigint"}, rows_per_task=None
)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event, with its earliest ``processed_at`` and its number of ``copies``.

    Duplicates match on every column except ``processed_at``. Rows without an event ID cannot be
    identified as duplicates and are all kept.
    """
    dedup_keys = [name for name in RAW_EVENTS if name != "processed_at"]
    has_id = F.col("event_id") != ""
    deduped = (
        events.where(has_id)
        .groupBy(dedup_keys)
        .agg(F.min("processed_at").alias("processed_at"), F.count("*").alias("copies"))
    )
    return deduped.unionByName(
        events.where(~has_id).select(*RAW_EVENTS, F.lit(1).alias("copies"))
    )


def compute_daily_stats(raw: DataFrame) -> DataFrame:
    """Return the row count and min/max user ID and timestamp per stored day and event type."""
    # Pre-aggregate by user so the pass over the events stays a hash aggregation.
    per_user = raw.groupBy(
        day_key("event_date").alias("day_key"), "event_type", "user_id"
    ).agg(
        F.count("*").alias("rows"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )
    return per_user.groupBy("day_key", "event_type").agg(
        F.sum("rows").alias("row_count"),
        F.min("user_id").alias("first_user"),
        F.max("user_id").alias("last_user"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )


def compact_raw_table(
    spark: SparkSession, data_dir: str, shift_hours: int = 8
) -> DataFrame:
    """Populate a raw table, compact it, and return statistics by day and event type.

    Events are split by processing hour into windows of ``shift_hours``. Each window is appended
    separately, which produces several files per day.
    """
    events = read_table(spark, data_dir, "raw_events")
    raw = Warehouse(spark).raw
    hour = hour_of_day("processed_at")
    filters = [
        hour.between(start, start + shift_hours - 1)
        for start in range(0, 24, shift_hours)
    ]
    run_concurrently(
        spark, [partial(raw.append, events.where(condition)) for condition in filters]
    )
    raw.compact()
    raw.purge()
    return compute_daily_stats(raw.read())


def raw_json_lines_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw events in the bulk insert format and read the export back.

    Files are written to a new folder for transfer to another warehouse. Timestamps are returned as
    the UTC strings in the files; all other values round-trip unchanged.
    """
    path = out_dir or new_scratch_folder(spark, "json-lines")
    write_json_lines(read_table(spark, data_dir, "raw_events"), path)
    return read_json_lines(spark, path)


def dedupe_raw_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return a deduplicated copy of the raw table.

    Retries and redeliveries inflate every count taken from the raw table; ``copies`` shows by how
    much. Rows that share an ID but differ in content remain separate events.
    """
    table = Table(
        spark, out_dir or new_scratch_folder(spark, "deduped-events"), DEDUPED_LAYOUT
    )
    table.overwrite(deduplicate_events(read_table(spark, data_dir, "raw_events")))
    return table.read().select(*DEDUPED_LAYOUT.columns)
