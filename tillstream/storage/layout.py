"""Physical table layout: schema, partitioning and sort order within files."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import utc_day
from tillstream.schemas import Columns
from tillstream.session import unless_chosen

# Every write uses the same settings, so concurrent writes cannot interfere with each other.
_WRITE_SETTINGS = {
    # Late data touches many date partitions with a few rows each. The cost is per file rather than
    # per byte, so avoid coalescing even a tiny write into a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    # One map task's output cannot be split later, so avoid packing large files into one task.
    "spark.sql.files.openCostInBytes": "128k",
}


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column derived from each row.

    Date-based specs also define ``day``, the date of each row, and ``start_of``, which maps a
    date to the start date of its partition.
    """

    name: str
    value: Callable[[], Column]
    kind: str = "date"
    day: Callable[[], Column] | None = None
    start_of: Callable[[date], date] = lambda day: day


def partition_by_day(name: str, timestamp_col: str) -> PartitionSpec:
    return PartitionSpec(name, lambda: utc_day(timestamp_col), day=lambda: F.col(name))


def partition_by_month(name: str, date_col: str) -> PartitionSpec:
    return PartitionSpec(
        name,
        lambda: F.trunc(date_col, "month"),
        day=lambda: F.col(date_col),
        start_of=lambda day: day.replace(day=1),
    )


def partition_by_hash(
    name: str, keys: Sequence[str], num_buckets: int
) -> PartitionSpec:
    return PartitionSpec(
        name, lambda: F.pmod(F.xxhash64(*keys), F.lit(num_buckets)), "bigint"
    )


@dataclass(frozen=True)
class Layout:
    """A table's schema, sort order and partitioning. Writers may omit ``optional`` columns.

    Set ``rows_per_task`` for tables whose partitions grow with the input; see ``write``.
    """

    columns: Columns
    order: Sequence[str]
    split: PartitionSpec | None = None
    optional: Sequence[str] = ()
    rows_per_task: int | None = None

    @property
    def stored_columns(self) -> Columns:
        return (
            {**self.columns, self.split.name: self.split.kind}
            if self.split
            else self.columns
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame of unknown size to a new directory.

        Rebalancing coalesces a small partition into one file and spreads a large one over many
        tasks, so a skewed date partition is still written in parallel.

        However, rebalancing uses compressed sizes and cannot split one map task's output, which
        can be millions of rows for a highly compressed file. File-based input is therefore counted
        first and repartitioned by row count if it exceeds ``rows_per_task``. A streaming
        micro-batch reports no input files, so it is read only once.
        """
        with unless_chosen(df.sparkSession, _WRITE_SETTINGS):
            counts = (
                self._row_counts(df) if self.rows_per_task and df.inputFiles() else {}
            )
            if counts and sum(counts.values()) > self.rows_per_task:
                self.write_files(df, path, counts, self.rows_per_task)
            else:
                rebalanced_df = self._stored(df).hint(
                    "rebalance", *(self._partition or self.order)
                )
                self._save(rebalanced_df, path)

    def write_files(
        self, df: DataFrame, path: str, sizes: Mapping[str, int], max_file_size: int
    ) -> None:
        """Write each partition as evenly sized files up to ``max_file_size`` (units of ``sizes``)."""
        file_counts = [
            max(math.ceil(size / max_file_size), 1) for size in sizes.values()
        ]
        ranges_json = json.dumps(
            dict(zip(sizes, zip(accumulate(file_counts, initial=0), file_counts)))
        )
        task_range = F.from_json(F.lit(ranges_json), "map<string, array<int>>")[
            self._partition_name()
        ]
        task_id = task_range[0] + F.pmod(
            F.hash(*self.order, F.spark_partition_id()), task_range[1]
        )
        # Task IDs wrap around so that small partitions do not each need their own task. There are
        # enough tasks for every file that is at least half the maximum size.
        tasks_by_size = math.ceil(2 * sum(sizes.values()) / max_file_size)
        num_tasks = min(
            sum(file_counts),
            max(tasks_by_size, df.sparkSession.sparkContext.defaultParallelism),
        )
        repartitioned_df = (
            self._stored(df)
            .withColumn("_task", task_id)
            .repartitionById(num_tasks, "_task")
        )
        self._save(repartitioned_df.drop("_task"), path)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values for the rows in ``df``."""
        return get_partition_names(df, self.split.value())

    @property
    def _partition(self) -> list[str]:
        return [self.split.name] if self.split else []

    def _partition_name(self) -> Column:
        return F.concat_ws(
            "", *(F.col(name).cast("string") for name in self._partition)
        )

    def _row_counts(self, df: DataFrame) -> dict[str, int]:
        """Count rows per partition, largest first to balance round-robin task assignment."""
        counts = self._stored(df).groupBy(self._partition_name()).count().collect()
        return dict(sorted(counts, key=lambda row: -row["count"]))

    def _stored(self, df: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.lit(None) for name in self.optional if name not in df.columns
        }
        typed_columns = (
            F.col(name).cast(dtype) for name, dtype in self.columns.items()
        )
        df = df.withColumns(missing_columns).select(*typed_columns)
        return df.withColumn(self.split.name, self.split.value()) if self.split else df

    def _save(self, df: DataFrame, path: str) -> None:
        sorted_df = df.sortWithinPartitions(*self._partition, *self.order)
        sorted_df.write.partitionBy(*self._partition).parquet(path)


def get_partition_names(df: DataFrame, partition_expr: Column) -> list[str]:
    """Collect the distinct partition values. The date range or bucket count bounds the result."""
    names_df = (
        df.select(partition_expr.alias("name"))
        .distinct()
        .select(F.col("name").cast("string"))
    )
    return sorted(row.name for row in names_df.collect())
