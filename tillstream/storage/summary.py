"""Aggregate tables maintained incrementally from per-batch partial aggregates.

Each batch appends one row per affected key. Rows are merged by key on read, so late events cost
no more than on-time ones and need no recomputation. Compaction only saves space.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.clock import hourly_timestamps, in_date_range, utc_day
from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch, Table


@dataclass(frozen=True)
class Summary:
    """An aggregate definition; ``increments`` computes partial aggregates from source rows.

    ``layout.order`` is the grouping key and starts with a date or hour column. Numeric columns
    are merged by sum, ``binary`` columns (HLL sketches of users) by union, and ``string`` columns
    by max, so any non-empty name takes precedence over ''.
    """

    name: str
    layout: Layout
    increments: Callable[[DataFrame], DataFrame]

    @property
    def key(self) -> Sequence[str]:
        return self.layout.order

    def day(self) -> Column:
        """Return the date of each row's aggregation period."""
        period_col = self.key[0]
        return (
            F.col(period_col)
            if self.layout.columns[period_col] == "date"
            else utc_day(period_col)
        )

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key. The result can be merged again."""
        return df.groupBy(*self.key).agg(
            *(F.max(name).alias(name) for name in self._measures("string")),
            *(F.sum(name).alias(name) for name in self._measures("bigint", "double")),
            *(F.hll_union_agg(name).alias(name) for name in self._measures("binary")),
        )

    def finish(self, merged_df: DataFrame) -> DataFrame:
        """Finalize merged rows by converting HLL sketches to approximate distinct counts."""
        estimates = {
            name: F.hll_sketch_estimate(name) for name in self._measures("binary")
        }
        return merged_df.withColumns(estimates).select(*self.layout.columns)

    def of(self, source_df: DataFrame) -> DataFrame:
        """Compute the finalized aggregate of ``source_df`` without storing it."""
        return self.finish(self.increments(source_df))

    def without_zero_rows(self, merged_df: DataFrame) -> DataFrame:
        numeric_columns = self._measures("bigint", "double")
        return merged_df.where(
            reduce(or_, (F.col(name) != 0 for name in numeric_columns))
        )

    def _measures(self, *dtypes: str) -> list[str]:
        columns = self.layout.columns
        return [
            name for name in columns if name not in self.key and columns[name] in dtypes
        ]


class SummaryTable:
    """A materialized ``Summary``."""

    def __init__(self, spark: SparkSession, path: str, summary: Summary):
        self.summary = summary
        self.table = Table(spark, path, summary.layout)

    def read(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Return one finalized row per key in the date range, whether or not it is compacted."""
        return self.summary.finish(
            self.summary.merge(self.table.read_days(first_day, last_day))
        )

    def view(self, first_day: date = date.min, last_day: date = date.max) -> DataFrame:
        """Return the same rows as ``read``, with partition pruning for later date or hour filters.

        Spark cannot infer the partition from the period column, so the rows are joined to a
        calendar that maps one to the other. Period filters then propagate to the calendar, and
        dynamic partition pruning scans only the matching partitions. The calendar has at most 31
        rows per partition.
        """
        df = self.table.read_days(first_day, last_day)
        if parts := self.table.parts_between(first_day, last_day):
            calendar_df = self._calendar({part.partition for part in parts})
            df = df.join(F.broadcast(calendar_df), calendar_df.columns, "left_semi")
        return self.summary.finish(self.summary.merge(df))

    def add(self, source_df: DataFrame, batch: Batch | None = None) -> None:
        """Append partial aggregates for new source rows."""
        self.table.append(self.summary.increments(source_df), batch)

    def build(self, source_df: DataFrame) -> DataFrame:
        """Overwrite the table with the aggregate of ``source_df`` and return the finalized rows."""
        self.table.overwrite(self.summary.increments(source_df))
        return self.summary.finish(self.table.read())

    def recount(self, events_df: DataFrame, days: Collection[date]) -> None:
        """Recompute the given days from ``events_df`` and replace their stored rows."""
        summary = self.summary
        parts = self.table.parts(
            {summary.layout.split.start_of(day).isoformat() for day in days}
        )
        other_days_df = self.table.read(parts).where(~summary.day().isin(*days))
        source_df = events_df.where(
            in_date_range(min(days), max(days)) & utc_day().isin(*days)
        )
        self.table.replace(
            parts,
            summary.merge(other_days_df).unionByName(summary.increments(source_df)),
        )

    def upsert(self, increments_df: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``increments_df`` into the table, rewriting only the affected partitions."""
        parts = self.table.parts(self.summary.layout.partitions_of(increments_df))
        stored_df = self.table.read(parts).select(increments_df.columns)
        self.table.replace(
            parts, self.summary.merge(stored_df.unionByName(increments_df)), batch
        )

    def compact(self, drop_zero_rows: bool = False) -> None:
        """Compact to one stored row per key, skipping partitions with no new data."""

        def merge_increments(df: DataFrame) -> DataFrame:
            merged_df = self.summary.merge(df)
            return (
                self.summary.without_zero_rows(merged_df)
                if drop_zero_rows
                else merged_df
            )

        self.table.rewrite(self.table.uncompacted_parts(), merge_increments)

    def purge(self, grace: timedelta = timedelta(0)) -> None:
        self.table.purge(grace)

    def _calendar(self, partitions: Collection[str]) -> DataFrame:
        """Build one row per partition and period: the days of a month or the hours of a day."""
        layout = self.summary.layout
        period_col = self.summary.key[0]
        start = F.col(layout.split.name)
        is_daily = layout.columns[period_col] == "date"
        periods = (
            F.sequence(start, F.last_day(start))
            if is_daily
            else hourly_timestamps(start)
        )
        start_dates = F.split(F.lit(",".join(sorted(partitions))), ",").cast(
            "array<date>"
        )
        # Spark evaluates filters on a local relation eagerly, which would prevent dynamic pruning.
        return (
            self.table.spark.range(1, numPartitions=1)
            .select(F.explode(start_dates).alias(layout.split.name))
            .select(start, F.explode(periods).alias(period_col))
        )
