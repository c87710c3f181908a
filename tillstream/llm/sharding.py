"""Deterministic shuffling into shards of equal row counts, using only DataFrame functions.

Rows are indexed in key order, and a Feistel network permutes the indices (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", 2002). A row's shard and slot depend only on its index,
the row count and the seed, so a new epoch needs a new seed but no additional sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.clock import floor_div
from tillstream.llm.shuffles import add_row_index

FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame, shards: int = 16, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a consecutive index within the shard.

    Shard sizes differ by at most one row, regardless of the data. Null keys sort first. Rows with
    duplicate keys get distinct slots in nondeterministic order. Empty input gives empty output.
    All columns go through one sort, so drop unneeded columns first.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed_df = df.select(F.struct(*keys).alias("key"), F.struct("*").alias("row"))
    indexed_df, row_count = add_row_index(keyed_df, ["key"], "number")
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed_df.select(
        "row", permute_index(F.col("number"), row_count, seed).alias("place")
    ).select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        (F.col("place") % shards).cast("int").alias("shard"),
        floor_div(F.col("place"), shards).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute_index(index: Column, domain_size: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of ``range(domain_size)``.

    The Feistel network permutes the domain rounded up to a perfect square. Out-of-range results
    are permuted again ("cycle walking"). Each out-of-range value can be visited only once, so the
    number of such values bounds the number of steps.
    """
    radix = math.isqrt(max(domain_size - 1, 0)) + 1
    max_walk_steps = radix * radix - domain_size

    def apply_round(value: Column, round_number: Column) -> Column:
        left = floor_div(value, radix)
        right = value % radix
        round_hash = F.pmod(
            F.xxhash64(F.lit(seed).cast("long"), round_number, right), F.lit(radix)
        )
        return right * radix + (left + round_hash) % radix

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(FEISTEL_ROUNDS)), value, apply_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return F.when(value < domain_size, value).otherwise(apply_feistel(value))

    permuted = apply_feistel(index.cast("long"))
    return F.when(permuted < domain_size, permuted).otherwise(
        F.aggregate(F.array_repeat(permuted, max_walk_steps), permuted, cycle_walk)
    )
