"""Test plain and keyed tables: idempotent writes, lossless compaction and safe deletion."""

from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    list_data_files,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tillstream.session import configured
from tillstream.storage import table as table_module
from tillstream.storage.files import Folder
from tillstream.storage.keyed import KeyedTable
from tillstream.storage.layout import Layout, partition_by_day, partition_by_hash
from tillstream.storage.retention import delete_expired_rows
from tillstream.storage.table import Batch, Table
from tillstream.warehouse import Warehouse

COLUMNS = {"name": "string", "moment": "timestamp"}
LAYOUT = Layout(COLUMNS, order=("name",), split=partition_by_day("day", "moment"))
COUNT_COLUMNS = {"name": "string", "count": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), LAYOUT)


@pytest.fixture
def rows(spark):
    def build_df(names, **time_offset):
        return create_df(
            spark,
            COLUMNS,
            [{"name": name, "moment": timestamp_at(**time_offset)} for name in names],
        )

    return build_df


@pytest.fixture
def counts(spark):
    def build_df(**counts_by_name):
        return create_df(
            spark,
            COUNT_COLUMNS,
            [{"name": name, "count": n} for name, n in counts_by_name.items()],
        )

    return build_df


@pytest.fixture
def keyed_table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), Layout(COUNT_COLUMNS, order=("name",))
    )


def read_names(table):
    return "".join(name for (name,) in collect_tuples(table.read().select("name")))


def reopen_table(table):
    return Table(table.spark, table.path, table.layout)


def test_missing_table_reads_as_empty_and_create_preserves_rows(table, rows):
    assert table.read().dtypes == [*COLUMNS.items(), ("day", "date")]
    assert read_names(table) == ""

    table.create()
    table.append(rows("a"))
    reopen_table(table).create()

    assert read_names(table) == "a"


def test_batch_append_is_idempotent_across_runs(table, rows):
    table.append(rows("a"), Batch("stream", 0))
    table.append(rows("b"), Batch("stream", 1))

    reopen_table(table).append(rows("a"), Batch("stream", 0))
    reopen_table(table).append(rows("c"), Batch("other", 0))

    assert read_names(table) == "abc"


def test_skewed_day_from_one_small_file_is_sorted_by_multiple_tasks(spark, tmp_path):
    row_id = F.col("id")
    timestamp = F.timestamp_seconds(row_id % 1000 + int(timestamp_at().timestamp()))
    spark.range(1_100_010, numPartitions=1).select(
        F.lit("up").alias("metric"),
        F.create_map(F.lit("job"), F.lit("collector")).alias("labels"),
        F.when(row_id < 10, F.lit(timestamp_at(days=1)))
        .otherwise(timestamp)
        .alias("ts"),
        F.lit(1.0).alias("value"),
    ).write.parquet(str(tmp_path / "samples"))
    metrics = Warehouse(spark, str(tmp_path / "warehouse")).metrics

    metrics.append(spark.read.parquet(str(tmp_path / "samples")))

    *skewed_day_chunks, small_day_chunk = (
        pq.read_table(file, columns=["ts"]) for file in list_data_files(metrics)
    )
    assert len(small_day_chunk) == 10 and sum(map(len, skewed_day_chunks)) == 1_100_000
    assert all(
        len(chunk) <= 500_000 and chunk == chunk.sort_by("ts")
        for chunk in skewed_day_chunks
    )
    assert len({file.name.split("-")[1] for file in list_data_files(metrics)}) == 4


def test_compaction_leaves_one_sorted_file_per_day(table, rows):
    for names in ("ca", "db", "a"):
        table.append(rows(names).union(rows(names, days=1)))
    table.append(rows("z", days=2))
    already_compact_part = table.parts()[-1]

    table.compact()
    table.purge()

    assert set(
        Counter(file.parent.name for file in list_data_files(table)).values()
    ) == {1}
    names_per_file = [
        "".join(pq.read_table(file)["name"].to_pylist())
        for file in list_data_files(table)
    ]
    assert sorted(names_per_file) == ["aabcd", "aabcd", "z"]
    assert already_compact_part in table.parts()
    compacted_manifest = table.manifest()
    table.compact()
    assert table.manifest() == compacted_manifest


def test_compaction_does_not_rewrite_a_large_part_for_a_few_late_rows(
    table, rows, monkeypatch
):
    table.append(rows([str(i) for i in range(5000)]))
    (large_part,) = table.parts()
    monkeypatch.setattr(
        table_module, "FILE_BYTES", table.sizes([large_part])[large_part].bytes
    )
    table.append(rows("a"))
    table.append(rows("b"))

    table.compact()

    assert len(table.parts()) == 2 and large_part in table.parts()
    assert table.read().count() == 5002


@pytest.mark.parametrize("appends", [1, 2])
def test_compaction_merges_small_files_to_target_size(
    spark, table, monkeypatch, appends
):
    name_col = F.sha1(F.col("id").cast("string")).alias("name")
    with configured(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
        for start in range(appends):
            ids_df = spark.range(start, 24_000, appends)
            table.append(ids_df.select(name_col, F.lit(timestamp_at()).alias("moment")))
    files_before = list_data_files(table)
    monkeypatch.setattr(
        table_module, "FILE_BYTES", sum(f.stat().st_size for f in files_before) // 3 + 1
    )

    table.compact()
    table.purge()

    names_per_file = [
        pq.read_table(file)["name"].to_pylist() for file in list_data_files(table)
    ]
    assert (
        len(files_before) >= 24
        and len(names_per_file) == 3
        and sum(map(len, names_per_file)) == 24_000
    )
    assert all(names == sorted(names) and len(names) > 7000 for names in names_per_file)
    compacted_manifest = table.manifest()
    reopen_table(table).compact()
    assert table.manifest() == compacted_manifest


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    table, rows, monkeypatch
):
    table.append(rows("a"))
    table.append(rows("b"))

    def fail_publish(*_):
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish", fail_publish)
        table.compact()

    reopened_table = reopen_table(table)
    assert read_names(reopened_table) == "ab"
    assert len(reopened_table.leftovers()) == 1
    reopened_table.compact()
    assert read_names(reopened_table) == "ab"


def test_rewrite_preserves_concurrent_appends_and_stale_rewrite_fails(table, rows):
    table.append(rows("a"))
    parts = table.parts()
    table.append(rows("b"))

    table.replace(parts, rows("A"))
    with pytest.raises(RuntimeError, match="replaced in the meantime"):
        table.replace(parts, rows("X"))

    assert read_names(table) == "Ab"


def test_old_snapshot_is_readable_within_the_grace_period(table, rows):
    table.append(rows("a"))
    snapshot_df = table.read().select("name")

    table.overwrite(rows("b"))
    table.purge(timedelta(hours=1))

    assert collect_tuples(snapshot_df) == [("a",)]


def test_orphan_files_from_an_earlier_run_are_reported_but_not_deleted(table, rows):
    table.append(rows("a"))
    (earlier_file,) = list_data_files(table)
    reopened_table = reopen_table(table)

    reopened_table.overwrite(rows("b"))
    reopened_table.purge()

    assert read_names(reopened_table) == "b"
    assert earlier_file.exists()
    assert reopened_table.leftovers() == {
        f"file:{earlier_file.parent}": earlier_file.stat().st_size
    }


def test_old_manifests_are_pruned(table, rows, monkeypatch, tmp_path):
    monkeypatch.setattr(table_module, "MANIFESTS_KEPT", 2)
    for name in "abc":
        table.append(rows(name))

    assert len(list(tmp_path.rglob("*.json"))) == 2
    reopened_table = reopen_table(table)
    reopened_table.append(rows("d"))
    assert read_names(reopened_table) == "abcd"
    assert list(reopened_table.leftovers()) == [
        f"{table.path}/_manifests/000000000002.json"
    ]


def test_published_file_is_never_overwritten(spark, tmp_path):
    Folder(spark, str(tmp_path)).publish("note", "first")
    second_writer = Folder(spark, str(tmp_path))

    with pytest.raises(FileExistsError):
        second_writer.publish("note", "second")
    second_writer.discard_own("note")

    assert second_writer.names("") == ["note"] and second_writer.read("note") == "first"


def test_skewed_day_is_written_by_multiple_tasks(spark, table):
    name_col = F.sha1(F.col("id").cast("string")).alias("name")
    single_day_df = spark.range(40_000, numPartitions=8).select(
        name_col, F.lit(timestamp_at()).alias("moment")
    )

    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.append(single_day_df)

    row_counts = [pq.read_metadata(file).num_rows for file in list_data_files(table)]
    assert sum(row_counts) == 40_000 and max(row_counts) <= 10_000


def test_retention_deletes_expired_rows_and_leaves_newer_partitions_untouched(
    table, rows
):
    expired_df = rows("a").union(rows("b", days=1, hours=11))
    boundary_df = rows("c", days=1, hours=12)
    table.append(expired_df.union(boundary_df).union(rows("d", days=2)))
    newest_file = list_data_files(table)[-1]

    delete_expired_rows(table, "moment", timestamp_at(days=1, hours=12))
    table.purge()

    names_on_disk = [
        name for file in list_data_files(table) for name in pq.read_table(file)["name"]
    ]
    assert read_names(table) == "cd" and len(names_on_disk) == 2
    assert newest_file in list_data_files(table)
    manifest_after_expiry = table.manifest()
    delete_expired_rows(table, "moment", timestamp_at(days=1, hours=12))
    assert table.manifest() == manifest_after_expiry


def test_keyed_table_returns_latest_row_per_key(keyed_table, counts):
    keyed_table.upsert(counts(a=1, b=1, c=1))
    keyed_table.upsert(counts(a=2, b=0, x=0), deleted=F.col("count") == 0)
    assert collect_tuples(keyed_table.read()) == [("a", 2), ("c", 1)]

    keyed_table.compact()
    assert keyed_table.table.read().count() == 2

    keyed_table.upsert(counts(b=3, c=None))
    assert collect_tuples(keyed_table.read()) == [("a", 2), ("b", 3), ("c", None)]


def test_swap_writes_only_changed_rows(keyed_table, counts):
    keyed_table.upsert(counts(a=1, b=1, c=1))

    keyed_table.swap(counts(a=1, b=1, c=1), counts(a=1, b=2, d=1))

    assert collect_tuples(keyed_table.read()) == [("a", 1), ("b", 2), ("d", 1)]
    assert keyed_table.table.read().count() == 6


def test_large_keyed_table_is_not_rewritten_for_a_small_upsert(keyed_table, counts):
    keyed_table.upsert(counts(**{f"k{i}": i for i in range(5000)}))
    keyed_table.upsert(counts(k1=-1))
    manifest_before = keyed_table.table.manifest()

    keyed_table.compact()

    assert keyed_table.table.manifest() == manifest_before


def test_compaction_merges_small_deltas_and_preserves_tombstones(keyed_table, counts):
    keyed_table.upsert(counts(**{f"k{i}": i for i in range(20_000)}))
    (base_part,) = keyed_table.table.parts()
    keyed_table.upsert(counts(k1=-1, k2=-2))
    keyed_table.upsert(counts(k2=0), deleted=F.lit(True))

    keyed_table.compact()

    assert (
        len(keyed_table.table.parts()) == 2 and base_part in keyed_table.table.parts()
    )
    assert collect_tuples(keyed_table.read().where("count < 3")) == [
        ("k0", 0),
        ("k1", -1),
    ]


def test_single_row_upsert_shuffles_and_rewrites_only_its_bucket(
    spark, tmp_path, counts
):
    layout = Layout(
        COUNT_COLUMNS, order=("name",), split=partition_by_hash("bucket", ["name"], 8)
    )
    bucketed_table = KeyedTable(spark, str(tmp_path), layout)
    bucketed_table.upsert(counts(**{f"k{i}": 1 for i in range(200)}))
    parts_before = set(bucketed_table.table.parts())
    bucketed_table.upsert(counts(k1=2))

    assert (
        get_physical_plan(bucketed_table.read()).count("Exchange hashpartitioning") == 1
    )
    assert "BroadcastHashJoin" in get_physical_plan(bucketed_table.read())
    bucketed_table.compact()
    assert len(parts_before - set(bucketed_table.table.parts())) == 1
    assert collect_tuples(bucketed_table.read().agg(F.sum("count"))) == [(201,)]
