"""Test checkpoint directory handling and the SparkSession helpers."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from tillstream.session import (
    configured,
    materialize,
    run_concurrently,
    new_scratch_folder,
    get_shared_folder,
    unless_chosen,
)


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_use_the_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert new_scratch_folder(spark, "test").startswith(f"{checkpoint_dir}/test-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_shared_folder(master))


def test_local_session_reuses_one_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")

    assert get_shared_folder(session) == get_shared_folder(session)
    assert len(list(tmp_path.iterdir())) == 1


def test_materialize_keeps_size_estimates_bounded_across_iterations(spark):
    df = spark.range(5)
    for _ in range(7):
        df = materialize(df.join(df.select("id"), "id"))

    assert df.count() == 5
    assert len(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())) < 20


def test_config_is_restored_on_exit(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "9", "made.up": "x"}):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"

    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    assert spark.conf.get("made.up", None) is None


def test_config_default_persists_until_the_last_overlapping_context_exits(spark):
    first_context, second_context = (
        unless_chosen(spark, {"made.up": "x"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("made.up") == "x"

    assert spark.conf.get("made.up", None) is None


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []

    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )

    assert results == [3]
