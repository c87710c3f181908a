"""A partitioned Parquet table that supports appends and rewrites concurrently with reads.

Spark's overwrite deletes a partition before moving the new files in, and its append is not
idempotent on retry. Each write therefore goes to a new directory as plain Parquet, and a small
manifest lists the directories that make up the table::

    data/write=<id>/<partition column>=<value>/*.parquet
    _manifests/<version>.json

Only one process may write to a table at a time; its threads can share a ``Table``.
"""

from __future__ import annotations

import json
import threading
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.schemas import to_ddl
from tillstream.storage.files import Folder, list_data_files, bulk_file_listing
from tillstream.storage.layout import Layout

MANIFESTS_KEPT = 10
# Maximum file size for compaction. Files below half this size are considered small.
FILE_BYTES = 256 * 2**20

# The letter prefix also stops Spark from inferring an ID such as 12e345 as a huge number.
_WRITTEN = "data/write=w"
_COMPACTED = "data/write=c"


class Batch(NamedTuple):
    """An idempotency key used to skip replayed writes. Batch numbers increase per writer."""

    writer: str
    number: int = 0


class Part(NamedTuple):
    """The directory produced by one write for one partition ('' if the table is unpartitioned).

    ``version`` is the table version in which the part's latest rows were added.
    """

    partition: str
    write: str
    version: int = 0

    @property
    def is_compacted(self) -> bool:
        return self.write.startswith(_COMPACTED)


class Size(NamedTuple):
    files: int = 0
    bytes: int = 0


class Manifest(NamedTuple):
    version: int
    parts: frozenset[Part]
    last_batches: Mapping[str, int]


class Table:
    """Reads and writes the table at ``path``. The driver handles only directory-level metadata."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._lock = threading.RLock()
        self._replaced_at: dict[Part, float] = {}
        # Manifests and parts are immutable, so their metadata is loaded once and cached.
        self._manifest = Manifest(0, frozenset(), {})
        self._sizes: dict[Part, Size] = {}

    def manifest(self) -> Manifest:
        """Return the current manifest, with version 0 if the table does not exist."""
        with self._lock:
            latest_file = self._folder.last_match("_manifests/*.json")
            if latest_file and f"_manifests/{latest_file}" != _manifest_name(
                self._manifest.version
            ):
                manifest_dict = json.loads(
                    self._folder.read(f"_manifests/{latest_file}")
                )
                parts = frozenset(Part(*part) for part in manifest_dict["parts"])
                self._manifest = Manifest(**manifest_dict | {"parts": parts})
            return self._manifest

    def last_batch(self, writer: str) -> Batch:
        """Return the writer's last committed batch, with number -1 if there is none."""
        return Batch(writer, self.manifest().last_batches.get(writer, -1))

    def holds(self, batch: Batch | None) -> bool:
        return bool(batch) and batch <= self.last_batch(batch.writer)

    def parts(self, partitions: Collection[str] | None = None) -> list[Part]:
        """Return the current parts of the given partitions (all partitions by default)."""
        all_parts = sorted(self.manifest().parts)
        return [
            part
            for part in all_parts
            if partitions is None or part.partition in partitions
        ]

    def parts_between(self, first_day: date, last_day: date) -> list[Part]:
        """Return the current parts that may contain rows in the inclusive date range."""
        start = self.layout.split.start_of(first_day).isoformat()
        end = last_day.isoformat()
        return [part for part in self.parts() if start <= part.partition <= end]

    def sizes(self, parts: Collection[Part]) -> dict[Part, Size]:
        """Return each part's file count and size in bytes, using a single Spark file listing."""
        uncached = {
            self._path_of(part): part for part in parts if part not in self._sizes
        }
        if uncached:
            parent_dir = F.regexp_replace("path", "/[^/]*$", "")
            files_df = list_data_files(self.spark, uncached)
            sizes_df = files_df.groupBy(parent_dir).agg(F.count("*"), F.sum("length"))
            self._sizes |= {
                uncached[path]: Size(*size) for path, *size in sizes_df.collect()
            }
        return {part: self._sizes.get(part, Size()) for part in parts}

    def read(self, parts: Collection[Part] | None = None) -> DataFrame:
        """Read ``parts`` (the current snapshot by default), including the partition column."""
        parts = self.parts() if parts is None else parts
        columns = self.layout.stored_columns
        if not parts:
            null_columns = [
                F.lit(None).cast(dtype).alias(name) for name, dtype in columns.items()
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(to_ddl(columns)).option(
            "basePath", f"{self.path}/data"
        )
        with bulk_file_listing(self.spark):
            return reader.parquet(*map(self._path_of, parts)).select(*columns)

    def read_days(
        self, first_day: date = date.min, last_day: date = date.max
    ) -> DataFrame:
        """Read an inclusive UTC date range without listing or scanning other partitions."""
        if (first_day, last_day) == (date.min, date.max):
            return self.read()
        df = self.read(self.parts_between(first_day, last_day))
        return df.where(self.layout.split.day().between(first_day, last_day))

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.manifest().version == 0:
            self._commit([], [], None)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows`` unless ``batch`` is already committed."""
        self.replace([], rows, batch)

    def replace(
        self, parts: Collection[Part], rows: DataFrame, batch: Batch | None = None
    ) -> None:
        """Atomically replace ``parts`` with ``rows``, preserving concurrent appends."""
        if not self.holds(batch):
            write_dir = self._folder.new_name(_WRITTEN)
            self.layout.write(rows, f"{self.path}/{write_dir}")
            self._commit(parts, self._parts_of(write_dir), batch)

    def overwrite(self, rows: DataFrame) -> None:
        self.replace(self.parts(), rows)

    def drop(self, parts: Collection[Part]) -> None:
        """Remove parts from the manifest without reading them."""
        if parts:
            self._commit(parts, [], None)

    def compact(self) -> None:
        """Merge small files in each partition that has several, regardless of partition size.

        Large files are left untouched, so a few late rows never cause a full day to be rewritten.
        """
        sizes = self.sizes(self.uncompacted_parts())
        small_parts = [
            part
            for part, size in sizes.items()
            if 2 * size.bytes < FILE_BYTES * (1 if part.is_compacted else size.files)
        ]
        fragmented_parts = (
            part
            for part in small_parts
            if sizes[part].files > 1 and not part.is_compacted
        )
        self.rewrite({*get_parts_sharing_partition(small_parts), *fragmented_parts})

    def uncompacted_parts(self) -> list[Part]:
        """Return all parts of every partition that contains uncompacted data."""
        return self.parts(
            {part.partition for part in self.parts() if not part.is_compacted}
        )

    def rewrite(
        self,
        parts: Collection[Part],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply ``transform`` to the rows of ``parts`` and rewrite them as a few large files."""
        if not parts:
            return
        sizes: Counter[str] = Counter()
        for part, size in sorted(self.sizes(parts).items()):
            sizes[part.partition] += size.bytes
        write_dir = self._folder.new_name(_COMPACTED)
        self.layout.write_files(
            transform(self.read(parts)), f"{self.path}/{write_dir}", sizes, FILE_BYTES
        )
        self._commit(
            parts, self._parts_of(write_dir), None, max(part.version for part in parts)
        )

    def purge(self, grace: timedelta = timedelta(0)) -> None:
        """Delete parts that this instance wrote and that have been unreferenced for ``grace``.

        The grace period lets in-flight reads finish. Files from earlier runs are never deleted;
        use ``leftovers`` to list them.
        """
        with self._lock:
            cutoff = time.monotonic() - grace.total_seconds()
            expired = [
                part
                for part, replaced_at in self._replaced_at.items()
                if replaced_at <= cutoff
            ]
            for part in expired:
                del self._replaced_at[part]
                self._sizes.pop(part, None)
            dirs_in_use = {part.write for part in (*self.parts(), *self._replaced_at)}
        for name in {
            self._name_of(p) if p.write in dirs_in_use else p.write for p in expired
        }:
            self._folder.discard_own(name)

    def leftovers(self) -> dict[str, int]:
        """Return the orphaned paths that ``purge`` may not delete, with their sizes in bytes."""
        with self._lock:
            active_dirs = {self._name_of(part) for part in self.parts()}
            write_dirs = [f"data/{name}" for name in self._folder.names("data")]
            manifests = sorted(
                f"_manifests/{name}" for name in self._folder.names("_manifests")
            )
        unowned_dirs = (
            write_dir for write_dir in write_dirs if not self._folder.made(write_dir)
        )
        unowned_parts = [
            part for write_dir in unowned_dirs for part in self._parts_of(write_dir)
        ]
        orphan_sizes = self.sizes(
            sorted(
                part for part in unowned_parts if self._name_of(part) not in active_dirs
            )
        )
        old_manifests = [
            name for name in manifests[:-MANIFESTS_KEPT] if not self._folder.made(name)
        ]
        return {
            f"{self.path}/{name}": self._folder.size(name) for name in old_manifests
        } | {self._path_of(part): size.bytes for part, size in orphan_sizes.items()}

    def _commit(
        self,
        old: Collection[Part],
        new: Iterable[Part],
        batch: Batch | None,
        data_version: int | None = None,
    ) -> None:
        """Publish the next manifest. New parts take its version unless ``data_version`` is set."""
        with self._lock:
            previous_version, parts, last_batches = self.manifest()
            if not parts.issuperset(old):
                raise RuntimeError(
                    f"{self.path}: these rows have been replaced in the meantime"
                )
            version = previous_version + 1
            added = (
                part._replace(version=version if data_version is None else data_version)
                for part in new
            )
            batches = {**last_batches, **dict([batch] if batch else [])}
            manifest = Manifest(version, parts.difference(old).union(added), batches)
            manifest_json = json.dumps(manifest._asdict(), default=sorted)
            self._folder.publish(_manifest_name(version), manifest_json)
            self._manifest = manifest
            self._replaced_at |= dict.fromkeys(old, time.monotonic())
            self._folder.discard_own(_manifest_name(version - MANIFESTS_KEPT))

    def _parts_of(self, write_dir: str) -> list[Part]:
        if not self.layout.split:
            return [Part("", write_dir)]
        entries = (name.partition("=") for name in self._folder.names(write_dir))
        return [
            Part(value, write_dir)
            for name, _, value in entries
            if name == self.layout.split.name
        ]

    def _name_of(self, part: Part) -> str:
        spec = self.layout.split
        return f"{part.write}/{spec.name}={part.partition}" if spec else part.write

    def _path_of(self, part: Part) -> str:
        return f"{self.path}/{self._name_of(part)}"


def get_parts_sharing_partition(parts: Collection[Part]) -> list[Part]:
    """Return the parts whose partition occurs more than once in ``parts``."""
    counts = Counter(part.partition for part in parts)
    return [part for part in parts if counts[part.partition] > 1]


def _manifest_name(version: int) -> str:
    return f"_manifests/{version:012d}.json"
