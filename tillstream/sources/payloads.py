"""Decoding, validation and cleaning of JSON event payloads for batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import MILLISECOND, floor_time, timestamp_literal
from tillstream.functions.columns import with_pushdown_barrier, alias_columns
from tillstream.functions.numbers import is_decimal_text, is_finite
from tillstream.schemas import RAW_EVENTS
from tillstream.sources.json_objects import (
    is_absent,
    is_string,
    json_field_type,
    non_object_reason,
    extract_json_fields,
)

PAYLOAD_FIELDS = tuple(name for name in RAW_EVENTS if name != "processed_at")
TEXT_FIELDS = tuple(name for name, dtype in RAW_EVENTS.items() if dtype == "string")
REQUIRED_KEYS = ("event_type", "user_id", "timestamp")

# Defaults for missing keys. Not applied to explicit nulls.
FIELD_DEFAULTS = {"referrer": "direct", "device": "unknown", "price": "0"}

# Raw table columns that store '' instead of null.
NON_NULLABLE_FIELDS = ("event_id", "user_id", "session_id", "device")

# Ingestion stages in order, mapped to their rejection reasons.
STAGES = {
    "decode": ("bad_json", "not_object"),
    "validate": ("missing_required",),
    "enrich": ("bad_event_type", "bad_timestamp"),
    "store": ("bad_price",),
}

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)
_ENVELOPE_COLUMNS = ("msg_partition", "msg_offset", "broker_ts")


def decode(
    messages: DataFrame,
    repairs: Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Decode each message into envelope and raw table columns and a nullable rejection ``reason``.

    The payload is retained only for rejected messages. ``repairs`` override the extracted field
    strings before validation. The columns named in ``carry`` are passed through.
    """
    raw_ts = F.col("timestamp")
    event_time = F.when(
        raw_ts.rlike(_ISO_TIMESTAMP_PATTERN), raw_ts.try_cast("timestamp")
    )
    defaults = {
        key: F.when(is_absent(key), default).otherwise(F.col(key))
        for key, default in FIELD_DEFAULTS.items()
    }
    parsed = (
        extract_json_fields(messages, PAYLOAD_FIELDS, TEXT_FIELDS)
        .withColumns(dict(repairs or {}))
        .withColumns(defaults)
        .withColumn("moment", event_time)
        .withColumn("reason", _rejection_reason())
    )
    output_columns = {
        "reason": F.col("reason"),
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
        **{name: F.col(name) for name in PAYLOAD_FIELDS},
        **{name: F.coalesce(name, F.lit("")) for name in NON_NULLABLE_FIELDS},
        "event_type": F.lower("event_type"),
        "timestamp": floor_time("moment", MILLISECOND),
        "price": F.col("price").try_cast("double"),
    }
    return parsed.select(
        *_ENVELOPE_COLUMNS, *carry, with_pushdown_barrier(output_columns)
    )


def get_valid_events(decoded: DataFrame, *envelope_columns: str) -> DataFrame:
    """Return valid raw table rows plus ``envelope_columns``, with ``processed_at`` set to now."""
    timestamped = decoded.withColumn("processed_at", processing_time())
    return timestamped.where(F.col("reason").isNull()).select(
        *RAW_EVENTS, *envelope_columns
    )


def refused(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select(
        *_ENVELOPE_COLUMNS, "reason", "payload"
    )


def stage_counts() -> list[Column]:
    """Build aggregates that count all decoded ``messages`` and the rejections at each stage."""
    counts = {
        stage: F.count_if(F.col("reason").isin(*reasons))
        for stage, reasons in STAGES.items()
    }
    return alias_columns({"messages": F.count("*"), **counts})


def processing_time() -> Column:
    return floor_time(F.current_timestamp(), MILLISECOND)


def is_timestamp_in_range(ts: Column) -> Column:
    return ts.between(
        timestamp_literal(datetime.min), timestamp_literal(datetime.max)
    ).eqNullSafe(True)


def has_valid_price() -> Column:
    """Check whether ``price`` is null, a finite number or a decimal string."""
    price = F.col("price")
    is_numeric = is_decimal_text(price) | (json_field_type("price") == "number")
    return (
        price.isNull() | (is_finite(price.try_cast("double")) & is_numeric)
    ).eqNullSafe(True)


def _rejection_reason() -> Column:
    return (
        F.when(~F.col("is_object"), non_object_reason().otherwise("missing_required"))
        .when(reduce(or_, map(is_absent, REQUIRED_KEYS)), "missing_required")
        .when(~is_string("event_type"), "bad_event_type")
        .when(~is_timestamp_in_range(F.col("moment")), "bad_timestamp")
        .when(~has_valid_price(), "bad_price")
    )
