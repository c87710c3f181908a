"""Shared shuffle helpers for narrow tables. All avoid concentrating a hot key in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, map_batches
from tillstream.operators import lookup
from tillstream.operators.lookup import lookup_join
from tillstream.session import materialize, unless_chosen

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Low bits of ``monotonically_increasing_id`` that hold the row number. The rest is the partition id.
_ROW_BITS = 33
# Approximate size of one id in a broadcast table.
_ID_BYTES = 32

# Whether a row is the only, the first or a subsequent occurrence of its key within a batch.
_ALONE, _FIRST, _LATER = 0, 1, 2


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and delete its upstream shuffle files."""
    with unless_chosen(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Spark reads this setting when a DataFrame is created.
        cleanup_enabled_df = df.select("*")
    return materialize(cleanup_enabled_df)


def add_row_index(
    df: DataFrame, order: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive zero-based index sorted by ``order``, and its row count.

    Range partitions are sorted in separate tasks, and only one count per partition is collected.
    Tied rows get distinct indices, which the checkpoint keeps stable.
    """
    sorted_df = checkpoint_and_cleanup(
        df.orderBy(*order).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sizes, initial=0))
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[partition_id.cast("int")]
    return (
        sorted_df.withColumn(index_col, offset + F.col(index_col) % 2**_ROW_BITS),
        offsets[-1],
    )


def mark_key_occurrences(keys: np.ndarray) -> np.ndarray:
    """Compute one batch's ``sighting`` column, as required by ``find_duplicate_key_rows``."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    flags = np.full(len(keys), _ALONE, np.int8)
    flags[order[duplicate_indices]] = _FIRST
    flags[order[duplicate_indices + 1]] = _LATER
    return flags


def find_duplicate_key_rows(
    docs: DataFrame, emit: Callable[[Batches], Batches], schema: str, key: str
) -> DataFrame:
    """Apply ``emit`` to the documents and return the rows whose ``key`` occurs more than once.

    This takes one shuffle. Only a key's first row in each batch goes to that key's partition.
    Subsequent rows are known duplicates and are salted with ``doc_id`` to avoid skew.
    """
    # A retried task must produce the same batches so that its rows are partitioned the same way.
    emitted_df = map_batches(docs.sortWithinPartitions("doc_id"), emit, schema)
    salt = F.when(F.col("sighting") == _LATER, F.col("doc_id")).otherwise(0)
    key_count = F.count("*").over(Window.partitionBy(key, salt))
    return checkpoint_and_cleanup(
        emitted_df.withColumn(
            "repeated", (key_count > 1) | (F.col("sighting") != _ALONE)
        )
        .where("repeated")
        .drop("repeated", "sighting")
    )


def join_texts(df: DataFrame, texts: DataFrame) -> DataFrame:
    """Join a materialized ``df``, which may be too wide to broadcast, to ``texts`` on ``doc_id``.

    If the ids alone are small enough to broadcast, unmatched texts are dropped before the shuffle.
    """
    ids = df.select("doc_id")
    if ids.count() * _ID_BYTES <= lookup.BROADCAST_LIMIT:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    return texts.join(df.hint("merge"), "doc_id")


def find_duplicates_by_digest(df: DataFrame, digest_col: str) -> DataFrame:
    """Return each ``doc_id`` with a duplicate digest, and its group's smallest id as ``first_id``.

    ``df`` is read twice, so it should be materialized.
    """
    groups = df.groupBy(digest_col).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("size")
    )
    joined_df = lookup_join(
        df, checkpoint_and_cleanup(groups.where("size > 1").drop("size")), [digest_col]
    )
    return checkpoint_and_cleanup(
        joined_df.where("first_id IS NOT NULL").select("doc_id", "first_id")
    )
