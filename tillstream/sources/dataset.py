"""Readers for a data directory with one ``<table>.parquet`` file or directory per input table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstream.schemas import INPUT_TABLES, Columns, to_ddl
from tillstream.storage.files import Folder
from tillstream.warehouse import Warehouse, is_warehouse

# Split a large backlog into micro-batches that saturate the cluster and commit one at a time.
BATCH_BYTES_PER_CORE = 2**27
MIN_BATCH_LIMIT_BYTES = 8 * 2**30


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    days: tuple[date, date] = (date.min, date.max),
) -> DataFrame:
    """Read an input table from a data directory, or from a warehouse that contains it.

    ``days`` is an inclusive date range used to prune warehouse partitions. Plain tables are
    returned unfiltered, so the caller's own filter can be pushed down to the scan.
    """
    if is_warehouse(spark, data_dir):
        if table := Warehouse(spark, data_dir).as_inputs().get(name):
            return table.read_days(*days).select(*table.layout.columns)
    columns = INPUT_TABLES[name]
    return (
        spark.read.schema(to_ddl(columns))
        .parquet(table_path(data_dir, name))
        .select(*columns)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_files(
    spark: SparkSession,
    path: str,
    columns: Columns,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly added Parquet files at ``path``, oldest first.

    Each micro-batch contains at least one whole file, regardless of the limit.
    """
    location = Folder(spark, path)
    if location.is_file():
        # The file source requires a directory or glob, so match a single file with a glob.
        parent, _, file_name = location.path.rpartition("/")
        path = f"{parent}/{{{file_name}}}"
    # By default, Spark skips late-arriving files modified over a week before the newest file.
    reader = spark.readStream.schema(to_ddl(columns)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cluster_batch_bytes = (
            spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
        )
        max_bytes = bytes_per_batch or max(cluster_batch_bytes, MIN_BATCH_LIMIT_BYTES)
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(path).select(*columns)
