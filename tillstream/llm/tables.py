"""Helpers for reading corpus tables from a data directory and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources.dataset import table_path
from tillstream.storage.files import Folder

# Spark's minimum input split size.
MIN_SPLIT_BYTES = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning by id if the table is too small for one split per core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    if (
        Folder(spark, table_path(data_dir, "documents")).size()
        < cores * MIN_SPLIT_BYTES
    ):
        return docs.repartition(cores, "doc_id")
    return docs


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name
