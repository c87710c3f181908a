"""Test the quantised block join for nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_data_dir,
    run_reference_sql,
    create_df,
    get_physical_plan,
    collect_records,
)
from tillstream.llm import neighbours, queries
from tillstream.llm.neighbours import nearest_neighbours

INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def vectors(spark, rows):
    columns = {"vec_id": "long", "embedding": "array<float>"}
    return create_df(spark, columns, (dict(zip(columns, row)) for row in rows))


def brute_force(rows, k):
    expected = []
    for query_id, query in rows:
        candidates = [
            (vec_id, np.cumsum(np.multiply(query, v))[-1])
            for vec_id, v in rows
            if vec_id != query_id
        ]
        top_k = sorted(candidates, key=lambda candidate: (-candidate[1], candidate[0]))[
            :k
        ]
        expected += [
            (query_id, rank, *candidate) for rank, candidate in enumerate(top_k, 1)
        ]
    return expected


def collect_sorted_rows(df):
    return sorted(tuple(row.values()) for row in collect_records(df))


@pytest.mark.parametrize("block_components", [300, 10**6])
def test_matches_brute_force_with_duplicate_and_near_duplicate_vectors(
    spark, block_components
):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(100, 8)) * 10.0 ** rng.integers(-3, 2, (100, 1))
    clustered = 50 + rng.normal(size=(60, 8)) / 1000
    matrix = np.vstack([scattered, clustered, np.tile(-clustered[0], (60, 1))]).astype(
        np.float32
    )
    rows = list(enumerate(rng.permutation(matrix).tolist()))
    df = vectors(spark, rows)

    assert collect_sorted_rows(
        nearest_neighbours(df, df, 5, block_components)
    ) == brute_force(rows, 5)


def test_score_bounds_prune_most_candidate_pairs():
    block = neighbours._quantise(
        np.arange(2000), np.random.default_rng(2).normal(size=(2000, 64))
    )

    rows, _ = neighbours._prune_candidates(block, block, 20)

    assert 2000 * 20 <= len(rows) < 2000 * 50


def test_handles_invalid_rows_duplicate_ids_and_empty_input(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [0.5, 0.0]),
        (3, [1.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(INVALID_VECTORS, 10)]
    df = vectors(spark, rows).withColumns(
        {"row": F.lit("mine"), "score": F.lit("mine")}
    )
    empty_df = vectors(spark, [])

    assert collect_sorted_rows(nearest_neighbours(df, df)) == [
        (1, 1, 2, 2.0),
        (2, 1, 1, 2.0),
    ]
    assert (
        collect_sorted_rows(nearest_neighbours(df, empty_df))
        == collect_sorted_rows(nearest_neighbours(empty_df, df))
        == []
    )


def test_job_has_full_recall(spark):
    data_dir = get_data_dir("sf0.1")

    result = queries.embedding_neighbours(spark, data_dir)

    assert_same_rows(result, run_reference_sql(data_dir, "embedding_neighbours"))
    assert not any(
        node in get_physical_plan(result) for node in ("Cartesian", "Broadcast")
    )
