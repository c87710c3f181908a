"""Sessionization, run detection and sliding windows over each key's time-ordered rows.

A window partitioned only by key sends all rows of a hot key, such as a crawler or a long series,
to one task. These operators first work within fixed time buckets, then combine only the bucket
summaries for each key. Task size is therefore bounded by time range rather than by key volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    HOUR,
    to_micros,
    micros_between,
    shift_timestamp,
    time_bucket_index,
)

# Maps a column name to an aggregate that can be reapplied to partial results: sum, min or max.
Measures = Mapping[str, Callable[[str], Column]]


def sessionize(
    intervals_df: DataFrame, keys: Sequence[str], max_gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge each key's intervals into sessions, splitting on inactivity longer than ``max_gap``.

    ``intervals_df`` has ``started_at`` and ``ended_at``, equal for a single event. The result has
    the same columns plus ``session_no``, 1-based in time order, so it can be sessionized again.
    """
    agg_exprs = _aggregate_measures(measures)
    # Intervals that start in the same bucket of width max_gap always belong to the same session.
    buckets_df = intervals_df.groupBy(
        *keys, time_bucket_index("started_at", max_gap).alias("_slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(*keys).orderBy("_slot")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = micros_between(max_prior_end, "started_at") <= to_micros(
        max_gap
    )
    numbered_df = _assign_group_ids(buckets_df, continues_session, window, "session_no")
    return numbered_df.groupBy(*keys, "session_no").agg(*agg_exprs)


def find_runs(
    points_df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_col: str | None = None,
    max_gap: timedelta | None = None,
    measures: Measures | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive points with equal ``value_col`` and no gap over ``max_gap``.

    ``points_df`` has at most one row per key and ``timestamp_col``. Each run has ``started_at``,
    ``ended_at``, its number of ``points``, and ``next_at``, the start of the key's next run.
    """
    value_cols = [value_col] if value_col else []
    agg_exprs = [
        *_aggregate_measures({"points": F.sum, **(measures or {})}),
        F.max_by("next_at", "ended_at").alias("next_at"),
    ]

    def continues_run(window: WindowSpec) -> Column:
        gap_micros = micros_between(F.lag("ended_at").over(window), "started_at")
        is_contiguous = (
            gap_micros.isNotNull()
            if max_gap is None
            else gap_micros <= to_micros(max_gap)
        )
        return (
            is_contiguous & F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
            if value_col
            else is_contiguous
        )

    bucket_window = Window.partitionBy(*keys, "_slot").orderBy("started_at")
    point_intervals_df = points_df.withColumns(
        {
            "started_at": F.col(timestamp_col),
            "ended_at": F.col(timestamp_col),
            "points": F.lit(1),
            "_slot": time_bucket_index(timestamp_col, HOUR),
        }
    ).withColumn("next_at", F.lead("started_at").over(bucket_window))
    segments_df = (
        _assign_group_ids(
            point_intervals_df, continues_run(bucket_window), bucket_window, "_piece"
        )
        .groupBy(*keys, "_slot", "_piece", *value_cols)
        .agg(*agg_exprs)
    )

    # Only a bucket's first and last segments can extend into another bucket, so they share the
    # key's null subpartition. Interior segments are complete runs and stay partitioned by bucket.
    is_first_segment = F.col("_piece") == 1
    subpartition = F.when(
        ~is_first_segment & F.col("next_at").isNotNull(), F.col("_slot")
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("started_at")
    linked_df = segments_df.withColumn("_lane", subpartition).withColumn(
        "next_at", F.coalesce("next_at", F.lead("started_at").over(merge_window))
    )
    return (
        _assign_group_ids(
            linked_df,
            is_first_segment & continues_run(merge_window),
            merge_window,
            "_run",
        )
        .groupBy(*keys, "_lane", "_run", *value_cols)
        .agg(*agg_exprs)
        .drop("_lane", "_run")
    )


def with_overlapping_slots(
    df: DataFrame, timestamp_col: str, lookahead: timedelta, width: timedelta = HOUR
) -> DataFrame:
    """Add a ``slot`` time bucket column for partitioning a window whose frame spans ``lookahead``.

    A negative ``lookahead`` looks back. Rows needed by an adjacent bucket are duplicated into it
    with ``is_context`` set, and should be dropped once the window has been computed.
    """
    width = max(width, abs(lookahead))
    bucket = time_bucket_index(timestamp_col, width)
    context_bucket = time_bucket_index(
        shift_timestamp(timestamp_col, -lookahead), width
    )
    buckets = F.when(bucket == context_bucket, F.array(bucket)).otherwise(
        F.array(bucket, context_bucket)
    )
    exploded_df = df.select("*", F.posexplode(buckets).alias("is_context", "slot"))
    return exploded_df.withColumn("is_context", F.col("is_context") == 1)


def _aggregate_measures(measures: Measures) -> list[Column]:
    all_measures = {"started_at": F.min, "ended_at": F.max, **measures}
    return [agg_func(name).alias(name) for name, agg_func in all_measures.items()]


def _assign_group_ids(
    df: DataFrame, continues_group: Column, window: WindowSpec, output_col: str
) -> DataFrame:
    """Number consecutive groups of rows, starting a new group unless ``continues_group`` is true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged_df = df.withColumn("_starts", F.when(continues_group, 0).otherwise(1))
    return flagged_df.withColumn(output_col, F.sum("_starts").over(cumulative_window))
