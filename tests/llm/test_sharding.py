"""Tests that the Feistel shuffle is a deterministic permutation that produces balanced shards."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import (
    get_physical_plan,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.llm import queries
from tillstream.llm.sharding import assign_shards, permute_index, write_shards


def get_permuted_positions(spark, total, seed=0):
    rows = spark.range(total).select(permute_index(F.col("id"), total, seed)).collect()
    return [position for (position,) in rows]


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = Counter(row["shard"] for row in rows)
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1
    expected = [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("total", [1, 2, 5, 16, 17, 1025])
def test_cycle_walking_produces_a_permutation(spark, total):
    assert sorted(get_permuted_positions(spark, total)) == list(range(total))


def test_order_is_pseudorandom_and_depends_on_seed(spark):
    first = get_permuted_positions(spark, 5000, seed=1)
    second = get_permuted_positions(spark, 5000, seed=2)

    correlations = np.corrcoef([range(5000), first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.06


def test_assigns_slots_to_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (99, "x" * 10**6),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "Shard", F.lit("mine")
    )

    result_df = assign_shards(docs_df, shards=5)

    assert result_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        "shard",
        "slot",
    ]
    assert result_df.count() == len(rows)
    assert_balanced_and_contiguous(collect_records(result_df), 5)
    assert assign_shards(create_documents_df(spark, [])).count() == 0


def test_result_is_independent_of_input_partitioning(spark):
    docs_df = spark.range(-300, 9000, 7).toDF("doc_id")

    assert collect_tuples(assign_shards(docs_df.repartition(7))) == collect_tuples(
        assign_shards(docs_df.coalesce(1))
    )


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), shards=3),
        str(tmp_path / "shards"),
    )

    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(30))


def test_job_shards_all_documents_without_python_udfs(spark, given_data):
    result_df = queries.shard_assignment(spark, given_data)

    rows = collect_records(result_df)
    assert_balanced_and_contiguous(rows, 16)
    docs = read_input_rows(given_data, "documents")
    expected_sizes = {doc["doc_id"]: len(doc["text"].encode()) + 1 for doc in docs}
    assert {row["doc_id"]: row["size"] for row in rows} == expected_sizes
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "SinglePartition")
    )
