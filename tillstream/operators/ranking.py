"""Top-N rows, running totals and exact medians within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_div


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies this limit before the shuffle, so each task sends only its local top N.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add each group's ``running`` and ``total`` weight, ordered by ``bucket``, then ``order``.

    ``bucket`` is a coarse, non-null sort key. Buckets are sorted in separate tasks, and only their
    subtotals are combined per group. Keys must not be null.
    """
    bucketed_df = df.withColumns({"_band": bucket, "_weight": weight})
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*keys)
    offset = F.sum("_sum").over(
        group_window.orderBy("_band").rowsBetween(*cumulative_frame)
    ) - F.col("_sum")
    offsets_df = (
        bucketed_df.groupBy(*keys, "_band")
        .agg(F.sum("_weight").alias("_sum"))
        .select(
            *keys,
            "_band",
            offset.alias("_before"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    bucket_window = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order)
        .rowsBetween(*cumulative_frame)
    )
    return (
        bucketed_df.withColumn("running", F.sum("_weight").over(bucket_window))
        .join(offsets_df, [*keys, "_band"])
        .select(
            *df.columns, (F.col("running") + F.col("_before")).alias("running"), "total"
        )
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, band_width: int
) -> DataFrame:
    """Return the exact ``median`` of an integer column for each group, ignoring nulls.

    Spark's built-in median collects all of a group's values in one task. Here a task holds at
    most ``band_width`` distinct values of a group.
    """
    counts_df = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    bucket = floor_div(F.col(value_col), band_width)
    cumulative_df = running_total(counts_df, keys, bucket, [value_col], F.col("count"))
    # A middle value has at most half of the rows below it and at most half above it.
    count_below = F.col("running") - F.col("count")
    count_above = F.col("total") - F.col("running")
    middle_df = cumulative_df.where(
        F.greatest(count_below, count_above) * 2 <= F.col("total")
    )
    return middle_df.groupBy(*keys).agg(F.avg(value_col).alias("median"))
