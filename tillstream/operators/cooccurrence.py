"""Exact top-N item co-occurrence counts over baskets, without exploding them into item pairs.

The item-by-item count matrix is partitioned into tiles by hashing items into blocks. A basket is
sent to each tile it overlaps as two short lists, and each tile is counted in one vectorized task
that returns only its top N per item. This spreads even a crawler's basket of the whole catalogue
across all tiles. A tile skewed by a popular item is salted by basket and its partial counts summed.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.lookup import lookup_join
from tillstream.operators.ranking import top_n_per_group
from tillstream.session import materialize

ITEMS_PER_BLOCK = 2048
BASKETS_PER_TASK = 200_000
# Baskets with more pairs than this in a tile are counted by dense matrix multiplication.
DENSE_PAIR_THRESHOLD = 4096
BASKET_BATCH_SIZE = 1024

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def get_top_cooccurrences(
    basket_items_df: DataFrame,
    n: int,
    items_per_block: int = ITEMS_PER_BLOCK,
    baskets_per_task: int = BASKETS_PER_TASK,
) -> DataFrame:
    """Return the ``n`` items that co-occur with each ``item`` in the most baskets.

    ``basket_items_df`` holds distinct rows of ``basket`` and a string ``item``; it is read twice.
    The result has ``item``, ``partner``, ``together`` (the count) and ``place`` (the rank). Ties
    are broken by ascending ``partner``.
    """
    num_items = basket_items_df.agg(F.approx_count_distinct("item")).first()[0]
    parallelism = basket_items_df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.ceil(num_items / items_per_block), math.isqrt(min(parallelism, 64))
    )
    blocked_df = basket_items_df.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.lit(num_blocks))
    )
    item_list = F.collect_list("item").alias("items")
    basket_blocks_df = materialize(blocked_df.groupBy("basket", "block").agg(item_list))
    salt_count = F.ceil(F.count("*") / baskets_per_task).alias("shares")
    skewed_blocks_df = materialize(
        basket_blocks_df.groupBy("block").agg(salt_count).where("shares > 1")
    )
    tiles_df = build_basket_tiles(basket_blocks_df, skewed_blocks_df)

    def count_pairs(df: DataFrame, top_n: int | None) -> DataFrame:
        return df.groupBy("row_block", "column_block", "share").applyInArrow(
            lambda tile: _count_tile_pairs(tile, top_n),
            "item string, partner string, together bigint",
        )

    pair_counts_df = count_pairs(tiles_df.where("whole"), n)
    if not skewed_blocks_df.isEmpty():
        partial_counts_df = count_pairs(tiles_df.where("NOT whole"), None)
        pair_counts_df = pair_counts_df.union(
            partial_counts_df.groupBy("item", "partner").agg(F.sum("together"))
        )
    return top_n_per_group(pair_counts_df, ["item"], [F.desc("together"), "partner"], n)


def build_basket_tiles(
    basket_blocks_df: DataFrame, skewed_blocks_df: DataFrame
) -> DataFrame:
    """Return one row per basket and overlapping tile, with its ``items`` and ``partners`` there.

    Only block IDs are paired within a basket. The item lists are then joined on basket and block,
    so replicating the lists of a very large basket is spread over as many tasks as there are blocks.
    """
    block_list = F.collect_list(
        F.struct("block", F.coalesce("shares", F.lit(1)).alias("shares"))
    )
    salt_count = F.least("row.shares", "column.shares")
    return (
        lookup_join(basket_blocks_df.drop("items"), skewed_blocks_df, ["block"])
        .groupBy("basket")
        .agg(block_list.alias("blocks"))
        .withColumn("row", F.explode("blocks"))
        .withColumn("column", F.explode("blocks"))
        .select(
            "basket",
            F.col("row.block").alias("row_block"),
            F.col("column.block").alias("column_block"),
            F.pmod(F.xxhash64("basket"), salt_count).alias("share"),
            (salt_count == 1).alias("whole"),
        )
        .join(
            basket_blocks_df.toDF("basket", "row_block", "items").hint("merge"),
            ["basket", "row_block"],
        )
        .join(
            basket_blocks_df.toDF("basket", "column_block", "partners"),
            ["basket", "column_block"],
        )
    )


def _count_tile_pairs(tile: pa.Table, top_n: int | None) -> pa.Table:
    """Return the tile's non-zero pair counts, limited to the ``top_n`` per item if given."""
    (item_names, items), (partner_names, partners) = map(
        _dictionary_encode, (tile["items"], tile["partners"])
    )
    counts = np.zeros((len(item_names), len(partner_names)), np.int64)
    for start in range(0, len(tile), BASKET_BATCH_SIZE):
        batch = slice(start, start + BASKET_BATCH_SIZE)
        _add_pair_counts(counts, items[batch], partners[batch])
    self_indices = pc.index_in(item_names, partner_names).fill_null(-1).to_numpy()
    counts[self_indices >= 0, self_indices[self_indices >= 0]] = 0

    mask, num_cols = counts > 0, len(partner_names)
    if top_n and num_cols > top_n:
        scores = counts * num_cols - np.arange(num_cols)
        mask &= scores >= np.partition(scores, -top_n, axis=1)[:, [-top_n]]
    rows, columns = np.nonzero(mask)
    output_arrays = [
        item_names.take(rows),
        partner_names.take(columns),
        counts[rows, columns],
    ]
    return pa.table(output_arrays, ["item", "partner", "together"])


def _add_pair_counts(
    counts: np.ndarray, items: pa.ListArray, partners: pa.ListArray
) -> None:
    is_dense = pc.greater(
        pc.multiply(items.value_lengths(), partners.value_lengths()),
        DENSE_PAIR_THRESHOLD,
    )
    if is_dense.true_count:
        num_rows, num_cols = counts.shape
        product = _to_indicator_matrix(
            items.filter(is_dense), num_rows
        ).T @ _to_indicator_matrix(partners.filter(is_dense), num_cols)
        counts += product.astype(np.int64)
    items = items.filter(pc.invert(is_dense))
    partners = partners.filter(pc.invert(is_dense))
    partners_per_item = partners.take(items.value_parent_indices())
    rows = items.flatten().take(partners_per_item.value_parent_indices())
    np.add.at(counts, (rows.to_numpy(), partners_per_item.flatten().to_numpy()), 1)


def _to_indicator_matrix(baskets: pa.ListArray, num_cols: int) -> np.ndarray:
    matrix = np.zeros((len(baskets), num_cols), np.float32)
    matrix[baskets.value_parent_indices().to_numpy(), baskets.flatten().to_numpy()] = 1
    return matrix


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct items in code-point order, and the lists as indices into them."""
    item_lists = column.combine_chunks()
    dictionary = item_lists.flatten().unique().sort()
    return dictionary, pa.ListArray.from_arrays(
        item_lists.offsets, pc.index_in(item_lists.values, dictionary)
    )
