"""Raw events as JSON Lines, the bulk insert format: one object per line, UTC timestamp strings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import MILLISECOND, floor_time, format_utc
from tillstream.functions.columns import with_pushdown_barrier
from tillstream.schemas import RAW_EVENTS, to_ddl
from tillstream.sources.json_objects import non_object_reason, extract_json_fields
from tillstream.sources.payloads import (
    NON_NULLABLE_FIELDS,
    TEXT_FIELDS,
    has_valid_price,
    is_timestamp_in_range,
)

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(?:\.\d+)?\z"
_TIMESTAMP_COLUMNS = [
    name for name, dtype in RAW_EVENTS.items() if dtype == "timestamp"
]


def format_timestamps(events: DataFrame) -> DataFrame:
    formatted_columns = {
        name: format_utc(name, TIME_FORMAT) for name in _TIMESTAMP_COLUMNS
    }
    return events.select(*RAW_EVENTS).withColumns(formatted_columns)


def write_json_lines(events: DataFrame, path: str) -> None:
    format_timestamps(events).write.json(
        path, lineSep="\n", encoding="UTF-8", ignoreNullFields=False
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's declared columns, with timestamps as strings. Fail on malformed lines."""
    columns = {**RAW_EVENTS, **dict.fromkeys(_TIMESTAMP_COLUMNS, "string")}
    return spark.read.schema(to_ddl(columns)).json(path, mode="FAILFAST")


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse externally written lines into raw table columns and a nullable rejection ``reason``.

    ``lines`` has a binary ``payload``, retained only for rejected rows, and ``loaded_at``, the
    fallback for a missing ``processed_at``. A timestamp is required, and the price must be numeric
    if present. Unlike topic ingestion, this applies no field defaults.
    """

    def parse_timestamp(name: str) -> Column:
        utc_ts = F.concat(name, F.lit("Z")).try_cast("timestamp")
        return F.when(
            F.col(name).rlike(_TIMESTAMP_PATTERN) & is_timestamp_in_range(utc_ts),
            utc_ts,
        )

    reason = (
        F.when(~F.col("is_object"), non_object_reason().otherwise("bad_timestamp"))
        .when(F.col("moment").isNull(), "bad_timestamp")
        .when(~has_valid_price(), "bad_price")
    )
    output_columns = {
        "reason": F.col("reason"),
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
        **{name: F.col(name) for name in TEXT_FIELDS},
        **{
            name: F.coalesce(name, F.lit(""))
            for name in ("event_type", *NON_NULLABLE_FIELDS)
        },
        "price": F.col("price").try_cast("double"),
        "timestamp": floor_time("moment", MILLISECOND),
        "processed_at": floor_time(
            F.coalesce(parse_timestamp("processed_at"), "loaded_at"), MILLISECOND
        ),
    }
    return (
        extract_json_fields(lines, list(RAW_EVENTS), TEXT_FIELDS)
        .withColumn("moment", parse_timestamp("timestamp"))
        .withColumn("reason", reason)
        .select(*lines.drop("payload").columns, with_pushdown_barrier(output_columns))
    )
