"""File operations for table storage on any file system that Spark supports."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstream.session import unless_chosen

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily default file listing to one task per core instead of one per path."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return unless_chosen(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def list_data_files(spark: SparkSession, directories: Iterable[str]) -> DataFrame:
    """Recursively list each data file's ``path`` and ``length`` with Spark, without opening it."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with bulk_file_listing(spark):
        return reader.load(literal_paths(directories)).select("path", "length")


def write_texts(df: DataFrame, key: str, output_dir: str) -> None:
    """Write each row's ``body`` to a shared directory as ``<key>=<value>``, by unique numeric key.

    On a mounted disk, Hadoop may spawn a process per file and directory to set permissions, then
    commits them serially. To avoid this, tasks write plain files atomically instead. On other file
    systems, ``<key>=<value>`` is a partition directory containing the file.
    """
    output_dir = Folder(df.sparkSession, output_dir).path
    if not output_dir.startswith("file:"):
        df.select(key, "body").write.mode("append").partitionBy(key).text(output_dir)
        return
    local_dir = output_dir.removeprefix("file:")
    os.makedirs(local_dir, exist_ok=True)

    def write_row(row: Row) -> None:
        temp_path = f"{local_dir}/.draft-{uuid.uuid4().hex}"
        with open(temp_path, "xb") as file:
            file.writelines([row.body or b"", b"\n"])
        os.replace(temp_path, f"{local_dir}/{key}={row.name}")

    partition_value = F.coalesce(F.col(key).cast("string"), F.lit(_NULL_PARTITION))
    df.select(partition_value.alias("name"), F.col("body").cast("binary")).foreach(
        write_row
    )


def literal_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


class Folder:
    """A path accessed through the Hadoop FileSystem API with the session's credentials.

    Each instance tracks the paths it creates and only ever deletes those.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.path: str = self._fs.makeQualified(root).toString()

    def is_file(self) -> bool:
        return self._fs.isFile(self._child(""))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files at or under ``name``."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def names(self, name: str) -> list[str]:
        """List the entries in a subdirectory, or return an empty list if it does not exist."""
        if not self._fs.exists(self._child(name)):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches the glob, if any."""
        matches = self._fs.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def new_name(self, prefix: str) -> str:
        """Generate and track a unique name for the caller to write to."""
        name = prefix + uuid.uuid4().hex
        self._made.add(name)
        return name

    def publish(self, name: str, text: str) -> None:
        """Atomically write ``text`` to ``name``, which must not already exist."""
        temp_name = self.new_name(f"{name}.draft-")
        target = self._child(name)
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(
            self._child(temp_name), target
        ):
            self.discard_own(temp_name)
            raise FileExistsError(f"{self.path}/{name}")
        self._made.remove(temp_name)
        self._made.add(name)

    def made(self, name: str) -> bool:
        """Return whether this instance created ``name`` or its parent directory."""
        return name in self._made or posixpath.dirname(name) in self._made

    def discard_own(self, name: str) -> None:
        if self.made(name):
            self._fs.delete(self._child(name), True)
            self._made.discard(name)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
