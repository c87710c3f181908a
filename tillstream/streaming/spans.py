"""Partitioning for time spans, such as visits, so each batch reads only the relevant partitions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import DAY, spanned_dates, shift_timestamp, utc_day
from tillstream.operators.lookup import lookup_join
from tillstream.session import materialize
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import PartitionSpec, get_partition_names

# Sentinel partition date for the few spans longer than a day. Any other span that contains a
# given timestamp must have started at most one day earlier.
LONG_SPAN_PARTITION_DATE = date.max


@dataclass(frozen=True)
class SpanPartitioner:
    """Partitions spans by start date and a hash of the ``owner`` key column.

    The partitioning of an existing table must not change.
    """

    owner: str
    buckets: int

    def split(self) -> PartitionSpec:
        return PartitionSpec("shelf", self._shelf_of_span, "string")

    def around(self, spans: DataFrame, table: KeyedTable, gap: timedelta) -> DataFrame:
        """Return stored spans within ``gap`` of any span in ``spans`` with the same key."""
        range_start = shift_timestamp("started_at", -gap)
        range_end = shift_timestamp("ended_at", gap)
        days = F.array_append(
            spanned_dates(shift_timestamp(range_start, -DAY), range_end),
            LONG_SPAN_PARTITION_DATE,
        )
        search_ranges = materialize(
            spans.withColumn("day", F.explode(days))
            .groupBy(self.owner, self._shelf(F.col("day")).alias("shelf"))
            .agg(F.collect_list(F.array(range_start, range_end)).alias("periods"))
        )

        def overlaps(period: Column) -> Column:
            return (F.col("ended_at") >= period[0]) & (F.col("started_at") <= period[1])

        candidates = table.read(set(get_partition_names(search_ranges, F.col("shelf"))))
        with_partition_key = candidates.withColumn("shelf", self._shelf_of_span())
        joined = lookup_join(with_partition_key, search_ranges, [self.owner, "shelf"])
        return joined.where(F.exists("periods", overlaps)).select(table.columns)

    def _shelf_of_span(self) -> Column:
        is_long = F.col("ended_at") > shift_timestamp("started_at", DAY)
        return self._shelf(
            F.when(is_long, LONG_SPAN_PARTITION_DATE).otherwise(utc_day("started_at"))
        )

    def _shelf(self, day: Column) -> Column:
        return F.concat_ws(
            "_", day, F.pmod(F.xxhash64(self.owner), F.lit(self.buckets))
        )
