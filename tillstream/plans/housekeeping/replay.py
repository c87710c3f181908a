"""Repair and replay of quarantined messages with known, recoverable errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import format_utc
from tillstream.schemas import RAW_EVENTS
from tillstream.sources.json_objects import json_field_type
from tillstream.sources.payloads import decode, processing_time
from tillstream.sources.topic import FolderTopic
from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch, Table
from tillstream.streaming.ingest import start_warehouse_ingest
from tillstream.streaming.runner import UNTIL_DRAINED, finish
from tillstream.warehouse import QUARANTINE_LAYOUT, Warehouse

ATTEMPTS_LAYOUT = Layout(
    {
        **QUARANTINE_LAYOUT.columns,
        "first_reason": "string",
        "fingerprint": "string",
        **RAW_EVENTS,
    },
    order=QUARANTINE_LAYOUT.order,
)
_WRITER_ID = "replay"


def build_repair_expressions() -> dict[str, Column]:
    """Return string expressions that fix known producer formatting errors, keyed by field.

    A timestamp may be in epoch milliseconds or lack a time zone, in which case UTC is assumed. A
    price may use a decimal comma.
    """
    ts, price = F.col("timestamp"), F.col("price")
    from_epoch = format_utc(
        F.timestamp_millis(ts.try_cast("long")), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    )
    with_zone = F.regexp_replace(
        ts, r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z", "$0Z"
    )
    is_epoch = ts.rlike(r"^\d{13}\z") & (json_field_type("timestamp") == "number")
    return {
        "timestamp": F.when(is_epoch, from_epoch).otherwise(with_zone),
        "price": F.regexp_replace(price, r"^(\d+),(\d\d?)\z", "$1.$2"),
    }


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Move messages fixed by ``build_repair_expressions`` into the raw table and the marts.

    Returns every attempted message with its ``first_reason`` and either its current ``reason`` or
    its decoded event. These results are persisted before any other table changes, so the next run
    can resume an interrupted replay without writing duplicates. Streaming ingest must be stopped.
    """
    attempts = Table(
        warehouse.spark, f"{warehouse.root}/dwh/last_replay", ATTEMPTS_LAYOUT
    )
    _apply_replay(attempts, warehouse)
    quarantined = warehouse.quarantine.read().withColumns(
        {"first_reason": F.col("reason"), "fingerprint": _fingerprint()}
    )
    decoded = decode(
        quarantined, build_repair_expressions(), carry=("first_reason", "fingerprint")
    )
    batch = Batch(_WRITER_ID, attempts.last_batch(_WRITER_ID).number + 1)
    attempts.replace(
        attempts.parts(), decoded.withColumn("processed_at", processing_time()), batch
    )
    _apply_replay(attempts, warehouse)
    return attempts.read()


def _apply_replay(attempts: Table, warehouse: Warehouse) -> None:
    batch = attempts.last_batch(_WRITER_ID)
    quarantine = warehouse.quarantine
    if quarantine.holds(batch):
        return
    recovered = attempts.read().where("reason IS NULL")
    warehouse.insert(recovered, batch)
    parts = quarantine.parts(quarantine.layout.partitions_of(recovered))
    quarantined = quarantine.read(parts).withColumn("fingerprint", _fingerprint())
    quarantine.replace(
        parts, quarantined.join(recovered, "fingerprint", "left_anti"), batch
    )


def _fingerprint() -> Column:
    """Return a hash that identifies a message even if its topic provides no offsets."""
    metadata = F.to_json(
        F.array("msg_partition", "msg_offset", F.unix_micros("broker_ts"))
    )
    return F.sha2(F.concat(metadata.cast("binary"), "payload"), 256)


def replay_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic, replay the quarantined messages, and report the outcomes.

    Returns one row per quarantined message. ``outcome`` is either 'stored', with the main event
    columns populated, or the reason the message is still rejected. Afterwards every message is
    either stored exactly once or quarantined with its original payload.
    """
    warehouse = Warehouse(spark, out_dir)
    finish(start_warehouse_ingest(FolderTopic.of(data_dir), warehouse, UNTIL_DRAINED))
    event_cols = ("event_id", "event_type", "timestamp", "price")
    return replay_quarantine(warehouse).select(
        "msg_partition",
        "msg_offset",
        "first_reason",
        F.coalesce("reason", F.lit("stored")).alias("outcome"),
        *(
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in event_cols
        ),
    )
