"""Tables with one row per primary key, supporting upserts and deletes."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.storage.layout import Layout
from tillstream.storage.table import Batch, Part, Table, get_parts_sharing_partition

# A partition is rewritten once its deltas reach this fraction of its base size. This bounds write
# amplification at ten rewritten base bytes per changed byte, regardless of table size.
COMPACTION_CHANGE_RATIO = 0.1


class KeyedTable:
    """A merge-on-read table: batches append changed rows and reads return the latest row per key.

    Write cost depends on the number of changed rows, not on the table size. Each partition's
    oldest part is its *base*, and the others are *deltas*. ``layout.order`` is the primary key,
    which must be non-null, and the partition column must be derived from that key.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.key = list(layout.order)
        self.columns = list(layout.columns)
        self._values = [name for name in layout.columns if name not in self.key]
        stored_columns = {**layout.columns, "_version": "bigint", "_deleted": "boolean"}
        self.table = Table(spark, path, replace(layout, columns=stored_columns))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows of the given partitions (all partitions by default).

        Only deltas are deduplicated by key. While the delta files are small, Spark broadcasts
        their keys for the anti join with the base parts. Partitions without deltas skip the join.
        """

        def read_parts(parts: Collection[Part]) -> DataFrame:
            return self.table.read(parts).select(*self.table.layout.columns)

        parts = self.table.parts(partitions)
        base_delta_pairs = list(_split_base_and_delta_parts(parts))
        df = read_parts(
            sorted(set(parts).difference(get_parts_sharing_partition(parts)))
        )
        if base_delta_pairs:
            bases, deltas = (
                [part for parts in groups for part in parts]
                for groups in zip(*base_delta_pairs)
            )
            delta_keys_df = self.table.read(deltas).select(self.key)
            unchanged_df = read_parts(bases).join(delta_keys_df, self.key, "left_anti")
            df = df.unionByName(unchanged_df).unionByName(
                self._newest(read_parts(deltas))
            )
        return df.where(~F.col("_deleted")).select(self.columns)

    def upsert(
        self,
        changes_df: DataFrame,
        batch: Batch | None = None,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``changes_df`` (one row per key), writing tombstones where ``deleted`` is true."""
        metadata_columns = {
            "_version": F.lit(self.table.manifest().version + 1),
            "_deleted": F.lit(False) if deleted is None else deleted,
        }
        self.table.append(changes_df.withColumns(metadata_columns), batch)

    def swap(
        self, old_df: DataFrame, new_df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        before_df = old_df.select(*self.key, F.struct(*self._values).alias("_old"))
        after_df = new_df.select(*self.key, F.struct(*self._values).alias("_new"))
        diff_df = before_df.join(after_df, self.key, "full").where(
            "_old IS DISTINCT FROM _new"
        )
        self.upsert(
            diff_df.select(*self.key, "_new", "_new.*"), batch, F.col("_new").isNull()
        )

    def compact(self) -> None:
        """Merge each partition's deltas into its base, or into one delta if below the threshold."""
        parts = get_parts_sharing_partition(self.table.parts())
        sizes = self.table.sizes(parts)
        major_compaction_parts = []
        minor_compaction_parts = []
        for base, deltas in _split_base_and_delta_parts(parts):
            base_bytes, delta_bytes = (
                sum(sizes[part].bytes for part in group) for group in (base, deltas)
            )
            if delta_bytes >= COMPACTION_CHANGE_RATIO * base_bytes:
                major_compaction_parts += base + deltas
            elif len(deltas) > 1:
                minor_compaction_parts += deltas
        self.table.rewrite(
            major_compaction_parts,
            lambda df: self._newest(df).where(~F.col("_deleted")),
        )
        self.table.rewrite(minor_compaction_parts, self._newest)

    def purge(self, grace: timedelta = timedelta(0)) -> None:
        self.table.purge(grace)

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*self._values, "_version", "_deleted"), "_version"
        )
        return (
            df.groupBy(self.key)
            .agg(latest_row.alias("_row"))
            .select(*self.key, "_row.*")
        )


def _split_base_and_delta_parts(
    parts: Collection[Part],
) -> Iterator[tuple[list[Part], list[Part]]]:
    """Yield (base, deltas) per multi-part partition. There is no base if the oldest parts tie."""
    for _, group in groupby(
        get_parts_sharing_partition(parts), attrgetter("partition")
    ):
        sorted_parts = sorted(group, key=attrgetter("version"))
        base_count = int(sorted_parts[0].version < sorted_parts[1].version)
        yield sorted_parts[:base_count], sorted_parts[base_count:]
