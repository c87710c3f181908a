"""Left join of a large table or stream with a lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import materialize

BROADCAST_LIMIT = 32 * 2**20
FACTS_PER_SALT = 500_000
# A key outside the 10,000 most frequent can account for at most 0.01% of the fact rows.
MAX_SKEWED_KEYS = 10_000


def lookup_join(
    facts_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``facts_df`` with ``lookup_df``, which must be unique on ``keys``.

    The lookup table is measured first and broadcast only if its JSON-serialized size is at most
    ``BROADCAST_LIMIT`` bytes. Otherwise a shuffle join is used. A stream's skewed keys cannot be
    counted in advance, so they are left to adaptive query execution to split in each micro-batch.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= BROADCAST_LIMIT:
        return facts_df.join(F.broadcast(lookup_df), list(keys), "left")
    if facts_df.isStreaming:
        return facts_df.join(lookup_df.hint("merge"), list(keys), "left")
    return salted_join(facts_df, lookup_df, keys)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    facts_per_lane: int = FACTS_PER_SALT,
) -> DataFrame:
    """Left join with salting to spread skewed keys, such as a best seller or null, across tasks.

    A skewed key's fact rows are distributed over as many salt values as needed, and its lookup
    row is replicated for each. Other keys use a single salt value.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    skewed_keys_df = materialize(
        facts_df.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / facts_per_lane).alias("_lanes"))
        .where("_lanes > 1")
        .orderBy(F.desc("_lanes"))
        .limit(MAX_SKEWED_KEYS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = df.select("*", key_hash).join(
            F.broadcast(skewed_keys_df), "_key", "left"
        )
        return with_salt_counts_df.select(*df.columns, salt.alias("_lane"))

    salt_count = F.coalesce("_lanes", F.lit(1))
    salted_facts_df = add_salt(facts_df, F.pmod(F.spark_partition_id(), salt_count))
    salted_lookup_df = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts_df.join(
        salted_lookup_df.hint("merge"), [*keys, "_lane"], "left"
    ).drop("_lane")
