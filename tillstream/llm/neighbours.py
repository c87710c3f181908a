"""Exact nearest-neighbour search by inner product, using a block join with int8 quantisation.

Each pair of query block and candidate block is searched independently. Products of the int8 codes
estimate every score within a known error bound. Only pairs that could still be in a query's top k
are rescored from the original vectors, and the per-block results are combined with a heap merge.
The error bound is strict, so no true neighbour is pruned.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import Batches, map_batches, offsets_in_runs

# Vector components per block and scores per tile. These bound memory usage per task.
BLOCK_COMPONENTS = 2**21
TILE_CELLS = 2**20

_NEIGHBOUR_LIST_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
_LISTS_PER_BATCH = 1000
# Relative to the vector norms, and well above the rounding error of a double-precision sum.
_ROUNDING_TOLERANCE = 1e-9


class _QuantisedBlock(NamedTuple):
    """Vectors approximated by ``scales * codes``, with residual norms bounded by ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the
    double-precision inner product, with ties broken by ascending id. A query is compared with
    candidates of the same dimension, excluding those with its own id. If there are fewer than
    ``k``, all are returned.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null or
    non-finite component. Rows that share an id are deduplicated, keeping the highest score.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    num_query_blocks = _compute_num_blocks(queries, block_components, k)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = max(
        _compute_num_blocks(candidates, block_components, k),
        parallelism // num_query_blocks,
    )

    def hash_to_block(num_blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    def assign_blocks(
        df: DataFrame, is_query: bool, query_block: Column, candidate_block: Column
    ) -> DataFrame:
        query_flag = F.lit(is_query).alias("is_query")
        return df.select(
            "*", query_flag, query_block.alias("row"), candidate_block.alias("column")
        )

    block_results = (
        assign_blocks(
            queries,
            True,
            hash_to_block(num_query_blocks),
            explode_blocks(num_candidate_blocks),
        )
        .union(
            assign_blocks(
                candidates,
                False,
                explode_blocks(num_query_blocks),
                hash_to_block(num_candidate_blocks),
            )
        )
        .groupBy("dimension", "row", "column")
        .applyInArrow(lambda table: _search_block(table, k), _NEIGHBOUR_LIST_SCHEMA)
    )
    by_query = block_results.repartition("query_id").sortWithinPartitions("query_id")
    return (
        map_batches(
            by_query, lambda batches: _merge(batches, k), _NEIGHBOUR_LIST_SCHEMA
        )
        .select("query_id", F.posexplode(F.arrays_zip("vec_ids", "scores")))
        .select("query_id", F.col("pos") + 1, "col.vec_ids", "col.scores")
        .toDF("query_id", "rank", "vec_id", "score")
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.where(is_valid).select(
        F.col("vec_id").cast("long"), vector, F.size(vector).alias("dimension")
    )


def _compute_num_blocks(vectors: DataFrame, block_components: int, k: int) -> int:
    """Return the number of blocks needed for a target size of ``block_components``.

    Each vector's ``k`` neighbours count as components, to avoid oversized blocks at low dimensions.
    """
    total_components = vectors.agg(F.sum(F.col("dimension") + k)).first()[0] or 1
    return math.ceil(total_components / block_components)


def _search_block(table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` neighbours within one candidate block."""
    queries = table.filter(table["is_query"])
    candidates = table.filter(pc.invert(table["is_query"]))
    neighbour_lists = []
    if len(queries) and len(candidates):
        block = _quantise(*_drop_excess_duplicates(*_to_ids_and_matrix(candidates), k))
        ids, vectors = _to_ids_and_matrix(queries)
        tile_size = max(TILE_CELLS // len(block.ids), 1)
        for start in range(0, len(ids), tile_size):
            tile = _quantise(
                ids[start : start + tile_size], vectors[start : start + tile_size]
            )
            neighbour_lists.extend(
                _rank_candidates(tile, block, *_prune_candidates(tile, block, k), k)
            )
    return pa.Table.from_batches([_to_record_batch(neighbour_lists)])


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    components = pc.list_flatten(table["embedding"]).to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ``k + 1`` smallest ids for each distinct vector.

    Only ``k`` can be returned for a query; the extra one allows for excluding the query's own id.
    """
    as_bytes = vectors.view(f"V{vectors[0].nbytes}").ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    pairs, rows = np.unique(
        np.column_stack([group_ids, ids]), axis=0, return_index=True
    )
    keep_indices = np.sort(
        rows[offsets_in_runs(np.diff(pairs[:, 0], prepend=-1) > 0) <= k]
    )
    return ids[keep_indices], vectors[keep_indices]


def _quantise(ids: np.ndarray, vectors: np.ndarray) -> _QuantisedBlock:
    scales = np.abs(vectors).max(axis=1) / 127
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled).astype(np.int8)
    norms = np.linalg.norm(scaled, axis=1) * scales
    errors = (
        np.linalg.norm(scaled - codes, axis=1) * scales + _ROUNDING_TOLERANCE * norms
    )
    return _QuantisedBlock(ids, vectors, codes, scales, norms, errors)


def _prune_candidates(
    queries: _QuantisedBlock, block: _QuantisedBlock, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs whose upper bound is at least the query's ``k``-th largest lower bound."""
    # NumPy matrix multiplication is only fast for floats, which represent these integers exactly.
    products = queries.codes.astype(np.float64) @ block.codes.astype(np.float64).T
    estimates = products * np.outer(queries.scales, block.scales)
    margins = np.outer(queries.errors, block.lengths)
    margins += np.outer(queries.lengths + queries.errors, block.errors)
    eligible = queries.ids[:, None] != block.ids
    if len(block.ids) > k:
        is_first_for_id = np.append(True, block.ids[1:] != block.ids[:-1])
        lower_bounds = np.where(
            eligible & is_first_for_id, estimates - margins, -np.inf
        )
        eligible &= ~(
            estimates + margins < np.partition(lower_bounds, -k, axis=1)[:, [-k]]
        )
    return np.nonzero(eligible)


def _rank_candidates(
    queries: _QuantisedBlock,
    block: _QuantisedBlock,
    rows: np.ndarray,
    columns: np.ndarray,
    k: int,
) -> Iterator[tuple]:
    # Sum components in a fixed order so identical vectors get identical scores in every tile.
    scores = np.zeros(len(rows))
    for query_values, candidate_values in zip(queries.vectors.T, block.vectors.T):
        scores += query_values[rows] * candidate_values[columns]
    order = np.lexsort((columns, -scores, rows))
    neg_scores = -scores[order]
    ids = block.ids[columns[order]]
    offsets = rows.searchsorted(np.arange(len(queries.ids) + 1))
    for query_id, (start, end) in zip(queries.ids, pairwise(offsets)):
        yield query_id, _top_k_distinct(zip(neg_scores[start:end], ids[start:end]), k)


def _merge(batches: Batches, k: int) -> Batches:
    """Merge each query's neighbour lists two at a time. Input must be grouped by ``query_id``."""

    def merge_by_query() -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, query_rows in groupby(rows, itemgetter("query_id")):
            top_k: list[tuple[float, int]] = []
            for row in query_rows:
                entries = zip((-score for score in row["scores"]), row["vec_ids"])
                top_k = _top_k_distinct(heapq.merge(top_k, entries), k)
            yield query_id, top_k

    results = merge_by_query()
    while chunk := list(islice(results, _LISTS_PER_BATCH)):
        yield _to_record_batch(chunk)


def _top_k_distinct(
    entries: Iterator[tuple[float, int]], k: int
) -> list[tuple[float, int]]:
    """Return the first ``k`` of the presorted (negated score, id) entries, deduplicated by id."""
    best_by_id: dict[int, float] = {}
    for neg_score, vec_id in entries:
        best_by_id.setdefault(vec_id, neg_score)
        if len(best_by_id) == k:
            break
    return [(neg_score, vec_id) for vec_id, neg_score in best_by_id.items()]


def _to_record_batch(neighbour_lists: list[tuple]) -> pa.RecordBatch:
    ids = [[vec_id for _, vec_id in entries] for _, entries in neighbour_lists]
    scores = [
        [-neg_score for neg_score, _ in entries] for _, entries in neighbour_lists
    ]
    return pa.record_batch(
        {
            "query_id": pa.array(
                [query_id for query_id, _ in neighbour_lists], pa.int64()
            ),
            "vec_ids": pa.array(ids, pa.list_(pa.int64())),
            "scores": pa.array(scores, pa.list_(pa.float64())),
        }
    )
