"""Retention enforcement for tables partitioned by day."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tillstream.defaults import METRIC_RETENTION, RAW_RETENTION
from tillstream.functions.clock import DAY, SECOND, to_utc, timestamp_literal
from tillstream.storage.table import Table


def event_retention_cutoff(
    as_of: datetime, retention: timedelta = RAW_RETENTION
) -> datetime:
    """Return the cutoff for events whose time, truncated to seconds, is at least ``retention`` old."""
    return (to_utc(as_of) - retention).replace(microsecond=0) + SECOND


def sample_retention_cutoff(
    as_of: datetime, retention: timedelta = METRIC_RETENTION
) -> datetime:
    """Return the cutoff for metric samples strictly older than ``retention``."""
    return to_utc(as_of) - retention


def delete_expired_rows(table: Table, timestamp_col: str, cutoff: datetime) -> None:
    """Delete rows whose ``timestamp_col`` is before ``cutoff``.

    Earlier partitions are dropped without being read, and later ones are untouched. Only the
    partition containing ``cutoff`` is rewritten, and only if it has expired rows.
    """
    day = to_utc(cutoff).date()
    expired_parts = table.parts_between(date.min, day - DAY)
    boundary_parts = table.parts_between(day, day)
    df = table.read(boundary_parts)
    is_retained = F.col(timestamp_col) >= timestamp_literal(cutoff)
    if df.where(~is_retained).isEmpty():
        table.drop(expired_parts)
    else:
        table.replace(expired_parts + boundary_parts, df.where(is_retained))
