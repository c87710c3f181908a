"""As-of join: match each row to the nearest earlier or later row of another table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import HOUR, floor_div, to_micros


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    value: str,
    *,
    moment: str = "timestamp",
    forward: bool = False,
    strict: bool = False,
    within: timedelta | None = None,
) -> DataFrame:
    """Add to each ``left`` row the ``value`` of the nearest ``right`` row for its key, or null.

    The match is the latest row at or before the left row's ``moment`` timestamp, or with
    ``forward`` the earliest at or after it. ``strict`` excludes equal timestamps, and ``within``
    sets the maximum time difference. Ties on timestamp resolve to the smallest value.

    To avoid a range join, both sides are unioned and sorted within each key and hour, and each
    hour's last candidate is forward-filled into later hours. ``left`` should be pre-aggregated so
    that duplicate rows do not skew an hourly partition. Rows with a null key are dropped.
    """
    sort_key = F.unix_micros(moment) * (-1 if forward else 1)
    candidates_df = (
        right.groupBy(*keys, sort_key.alias("_at"))
        .agg(F.min(value).alias("_value"))
        .select(*keys, "_at", F.struct("_at", "_value").alias("_match"))
    )
    non_key_cols = [name for name in left.columns if name not in keys]
    probes_df = left.select(
        *keys,
        (sort_key - int(strict)).alias("_at"),
        F.struct(*non_key_cols).alias("_row"),
    )
    # With non-null join keys, both uses of the timeline get the same plan and share one shuffle.
    hour_bucket = F.coalesce(floor_div(F.col("_at"), to_micros(HOUR)), F.lit(0))
    timeline_df = (
        probes_df.unionByName(candidates_df, allowMissingColumns=True)
        .where(reduce(and_, (F.col(key).isNotNull() for key in keys)))
        .withColumn("_hour", hour_bucket)
        .repartition(*keys, "_hour")
    )

    is_probe = F.col("_row").isNotNull()
    hour_window = Window.partitionBy(*keys, "_hour").orderBy("_at", is_probe)
    hour_window = hour_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hour_matches_df = timeline_df.withColumn(
        "_match", F.last("_match", True).over(hour_window)
    ).where(is_probe)

    prior_hours_window = Window.partitionBy(*keys).orderBy("_hour")
    prior_hours_window = prior_hours_window.rowsBetween(Window.unboundedPreceding, -1)
    last_match = F.max_by("_match", F.when(~is_probe, F.col("_at")))
    forward_filled_df = (
        timeline_df.groupBy(*keys, "_hour")
        .agg(last_match.alias("_last"), F.bool_or(is_probe).alias("_asked"))
        .withColumn("_carried", F.last("_last", True).over(prior_hours_window))
        .where(F.col("_asked") & F.col("_carried").isNotNull())
        .select(*keys, "_hour", "_carried")
    )

    match = F.coalesce("_match", "_carried")
    matched_value = match["_value"]
    if within is not None:
        matched_value = F.when(
            F.col("_at") + int(strict) - match["_at"] <= to_micros(within),
            matched_value,
        )
    joined_df = hour_matches_df.join(forward_filled_df, [*keys, "_hour"], "left")
    return joined_df.select(*keys, "_row.*", matched_value.alias(value))
