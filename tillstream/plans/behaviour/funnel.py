"""Ordered conversion funnel in which each step must occur strictly after the previous one."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import (
    SECOND,
    floor_div,
    to_micros,
    time_bucket_index,
    utc_day,
)
from tillstream.functions.events import FUNNEL_STEPS, is_identified, is_event_type
from tillstream.sources.dataset import read_table

_STEP_COLUMNS = ("viewed_page", "viewed_product", "added_to_cart", "checked_out")
_NUM_STEPS = len(FUNNEL_STEPS)
_SLOT_WIDTH = timedelta(minutes=10)
_MAX_EVENTS_PER_SLOT = _NUM_STEPS * (_NUM_STEPS + 1) // 2


def count_users_by_step(events: DataFrame) -> DataFrame:
    """Compute daily counts of users reaching each step in order, and the mean time to convert.

    Events are bucketed into ten-minute slots per user. A user may enter a slot at any step, so only
    the earliest path from each step is needed. This leaves at most ten events per slot for the
    daily aggregation, regardless of the user's event volume. Each slot is a set of sort keys, so
    timestamp resolution bounds its size before pruning.
    """
    slots = (
        events.where(is_identified() & is_event_type(*FUNNEL_STEPS))
        .groupBy(
            time_bucket_index("timestamp", _SLOT_WIDTH),
            utc_day().alias("event_date"),
            "user_id",
        )
        .agg(F.sort_array(F.collect_set(_event_sort_key())).alias("marks"))
    )
    paths = F.concat(
        *(
            _find_earliest_path(F.col("marks"), start_step)
            for start_step in range(_NUM_STEPS)
        )
    )
    pruned_keys = F.when(F.size("marks") > _MAX_EVENTS_PER_SLOT, paths).otherwise(
        F.col("marks")
    )
    daily_keys = F.sort_array(F.flatten(F.collect_list(pruned_keys)))
    user_paths = slots.groupBy("event_date", "user_id").agg(
        _find_earliest_path(daily_keys, 0).alias("path")
    )

    start, end = (
        floor_div(F.get("path", step), _NUM_STEPS) for step in (0, _NUM_STEPS - 1)
    )
    daily = user_paths.groupBy("event_date").agg(
        *(
            F.count_if(F.size("path") > step).alias(name)
            for step, name in enumerate(_STEP_COLUMNS)
        ),
        F.avg((end - start) / to_micros(SECOND)).alias("avg_seconds"),
    )
    return daily.where(F.col(_STEP_COLUMNS[0]) > 0)


def _event_sort_key() -> Column:
    """Encode an event's timestamp and funnel step as a single integer sort key.

    Keys sort by time, then by descending step, so simultaneous events do not count as progression.
    """
    position = F.array_position(F.lit(list(FUNNEL_STEPS)), F.col("event_type"))
    return F.unix_micros("timestamp") * _NUM_STEPS + (_NUM_STEPS - position)


def _find_earliest_path(sorted_keys: Column, start_step: int) -> Column:
    """Return the sort keys of the earliest sequence of consecutive steps from ``start_step``."""

    def extend_path(path: Column, sort_key: Column) -> Column:
        step = _NUM_STEPS - 1 - F.pmod(sort_key, F.lit(_NUM_STEPS))
        return F.when(
            step == start_step + F.size(path), F.concat(path, F.array(sort_key))
        ).otherwise(path)

    return F.aggregate(sorted_keys, F.array().cast("array<bigint>"), extend_path)


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who reach each of the four funnel steps in order, per day.

    The steps are page view, product view, add to cart and checkout, each strictly after the
    previous one. The report shows drop-off by step and the mean time to convert.
    """
    return count_users_by_step(read_table(spark, data_dir, "raw_events"))
