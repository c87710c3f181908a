"""Exact similarity verification of candidate groups, without materializing all pairs.

A *cell* is a group of candidate near-duplicate documents, partitioned into blocks of bounded size.
A task processes a *tile* of one or two blocks, computes the exact pairwise shingle overlaps with
one matrix product, and emits only the edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, expand_run_lengths, map_batches
from tillstream.llm.components import connected_components
from tillstream.llm.segments import SegmentationScheme, padded_words
from tillstream.llm.shuffles import checkpoint_and_cleanup
from tillstream.operators.lookup import lookup_join

# Fixed overhead added to each document's byte size, so a block's row count is bounded too.
ROW_WEIGHT = 3000
BLOCK_WEIGHT = 2 * 2**20

_MATRIX_CELLS = 2**22
_LINKS_PER_BATCH = 10_000


def find_verified_components(
    members: DataFrame, texts: DataFrame, scheme: SegmentationScheme, block_weight: int
) -> DataFrame:
    """Return connected components of the matches between probe documents and their cells' members.

    ``members`` has ``cell``, ``doc_id``, ``bytes`` (text size), ``probes`` (whether it is a probe
    document) and ``home`` (its smallest cell). The first pass finds most edges at a cost linear in
    the number of documents. The second compares the pairs that could still merge two components.
    """
    members = members.withColumn("weight", F.col("bytes").cast("long") + ROW_WEIGHT)
    home_members = members.where("cell = home")
    initial_components = connected_components(
        _find_similar_pairs(
            _assign_random_tiles(home_members, block_weight // 8), texts, scheme
        )
    )
    labelled = checkpoint_and_cleanup(
        members.join(initial_components, "doc_id", "left")
    )
    remaining_edges = _find_similar_pairs(
        _assign_remaining_tiles(labelled, block_weight), texts, scheme
    )
    return connected_components(initial_components.union(remaining_edges))


def _assign_block(count: Column, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), count)


def _assign_random_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign one tile per small cell. Hash-partition large cells twice so their tiles overlap."""
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks")
    )
    num_blocks = F.col("blocks")
    hashed_tiles = F.array(
        _assign_block(num_blocks), num_blocks + _assign_block(num_blocks, seed=1)
    )
    tiles = F.when(num_blocks > 1, hashed_tiles).otherwise(F.array(F.lit(0)))
    return members.join(checkpoint_and_cleanup(block_counts), "cell").select(
        "doc_id", "cell", tiles.alias("tiles")
    )


def _assign_remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign tiles that cover every pair still to be compared.

    A group of members needs no internal comparisons if they share a component, share a home in
    another cell, or include no probe document. The largest such group in each cell is passive.
    Each block of the remaining (active) members is paired with every block.
    """
    labels = (
        F.coalesce("component_id", "doc_id"),
        F.nullif(F.col("home"), F.col("cell")),
        F.when(~F.col("probes"), 0),
    )
    group_keys = F.array_compact(
        F.array(
            *(
                F.when(label.isNotNull(), F.array(F.lit(i), label))
                for i, label in enumerate(labels)
            )
        )
    )
    total_weight = F.sum(F.when(F.col("party")[0] == 0, F.col("weight")))
    cells = checkpoint_and_cleanup(
        members.select("cell", "weight", F.explode(group_keys).alias("party"))
        .groupBy("cell", "party")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max_by("party", "weight").alias("passive"),
            F.ceil((total_weight - F.max("weight")) / block_weight).alias(
                "active_blocks"
            ),
            F.ceil(F.max("weight") / block_weight).alias("passive_blocks"),
        )
        .where("active_blocks > 0")
    )

    num_active = F.col("active_blocks")
    num_passive = F.col("passive_blocks")
    block = F.col("block")
    is_passive = F.array_contains(group_keys, F.col("passive"))
    assigned_block = F.when(
        is_passive, num_active + _assign_block(num_passive)
    ).otherwise(_assign_block(num_active))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(block < num_active, num_active + num_passive).otherwise(num_active) - 1,
    )
    tiles = F.transform(
        F.array_remove(paired_blocks, block),
        lambda other: F.greatest(block, other) * num_active + F.least(block, other),
    )
    assignments = members.join(cells, "cell").withColumn("block", assigned_block)
    return assignments.select("doc_id", "cell", tiles.alias("tiles"))


def _find_similar_pairs(
    assignments: DataFrame, texts: DataFrame, scheme: SegmentationScheme
) -> DataFrame:
    tiles_by_doc = assignments.groupBy("doc_id").agg(
        F.collect_list(F.struct("cell", "tiles")).alias("in")
    )
    tiles = (
        lookup_join(texts, checkpoint_and_cleanup(tiles_by_doc), ["doc_id"])
        .select("doc_id", "text", F.inline("in"))
        .select("cell", F.explode("tiles").alias("tile"), "doc_id", "text")
        .repartition("cell", "tile")
        .sortWithinPartitions("cell", "tile", "doc_id")
    )
    return map_batches(
        tiles, partial(_verify_candidates, scheme=scheme), "doc_id long, linked_id long"
    )


def _verify_candidates(batches: Batches, scheme: SegmentationScheme) -> Batches:
    def iter_edges() -> Iterator[tuple[int, int]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, tile in groupby(rows, itemgetter("cell", "tile")):
            ids, texts = zip(*map(itemgetter("doc_id", "text"), tile))
            if len(ids) > 1:
                overlaps = overlap_counts(texts, scheme.words)
                sizes = overlaps.diagonal()
                adjacency = scheme.similar(overlaps, sizes[:, None] + sizes - overlaps)
                yield from (
                    (ids[node], ids[root])
                    for node, root in _iter_spanning_edges(adjacency)
                )

    edges = iter_edges()
    while chunk := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(chunk, np.int64).T), ["doc_id", "linked_id"]
        )


def overlap_counts(texts: tuple[bytes, ...], shingle_size: int) -> np.ndarray:
    """Count the distinct shingles shared by each pair of texts, comparing words, not hashes."""
    word_lists = pa.array(
        [padded_words(text, shingle_size) for text in texts], pa.list_(pa.binary())
    )
    word_ids = _dictionary_encode(word_lists.values)
    offsets = word_lists.offsets.to_numpy()
    rows, positions = expand_run_lengths(np.diff(offsets) - shingle_size + 1)
    starts = offsets[rows] + positions
    shingles = word_ids[starts]
    for i in range(1, shingle_size):
        shingles = _dictionary_encode(pa.array(shingles << 32 | word_ids[starts + i]))

    entries = np.sort(shingles << 32 | rows)
    entries = entries[np.diff(entries, prepend=-1) != 0]
    shingles = entries >> 32
    rows = entries & 0xFFFFFFFF
    sizes = np.bincount(rows)

    # Only shingles that occur in two or more texts get a matrix column.
    is_shared = np.bincount(shingles) > 1
    shared_mask = is_shared[shingles]
    rows = rows[shared_mask]
    columns = (is_shared.cumsum() - 1)[shingles[shared_mask]]
    counts = np.zeros((len(texts), len(texts)), np.int64)
    num_columns = is_shared.sum()
    chunk_width = max(min(_MATRIX_CELLS // len(texts), num_columns), 1)
    for chunk_start in range(0, num_columns, chunk_width):
        chunk = slice(*columns.searchsorted([chunk_start, chunk_start + chunk_width]))
        matrix = np.zeros((len(texts), chunk_width), np.float32)
        matrix[rows[chunk], columns[chunk] - chunk_start] = 1
        counts += (matrix @ matrix.T).astype(np.int64)
    np.fill_diagonal(counts, sizes)
    return counts


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _iter_spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield an edge from each non-root node to its root, the lowest index in its component."""
    unvisited = np.ones(len(adjacency), bool)
    for root in np.flatnonzero(adjacency.sum(axis=1) > 1):
        frontier = [root] if unvisited[root] else []
        unvisited[root] = False
        while len(frontier):
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            unvisited[frontier] = False
            yield from ((node, root) for node in frontier)
