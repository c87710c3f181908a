"""Loading, replay, erasure and maintenance must be idempotent, even after a partial failure."""

import json
from contextlib import contextmanager

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    timestamp_at,
    make_event,
    create_events_df,
    make_message,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.defaults import AS_OF
from tillstream.jobs import JOBS
from tillstream.marts import BRAND_STATS, MARTS
from tillstream.plans.housekeeping.loading import Loader
from tillstream.plans.housekeeping.replay import replay_quarantine
from tillstream.plans.reports.stored import read_daily_totals
from tillstream.session import configured
from tillstream.sources.dataset import read_table
from tillstream.sources.transfer import STORED_INPUTS, store_inputs
from tillstream.storage.files import Folder, write_texts
from tillstream.warehouse import Warehouse


@pytest.fixture
def reopened(spark, tmp_path):
    """Return a factory that reopens the test warehouse to simulate a new run."""
    return lambda: Warehouse(spark, str(tmp_path / "the warehouse"))


@contextmanager
def stopping_at(table_name):
    """Inject a failure before a commit to the given table and assert that the block raises it."""
    original_publish = Folder.publish

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(table_name):
            raise OSError("stopped on purpose")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="on purpose"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


def make_sale_line(**fields):
    sale = {
        "event_type": "checkout",
        "timestamp": "2026-03-02 00:00:00.0019",
        "brand": "Acme",
    }
    return json.dumps(sale | fields) + "\r\n"


def collect_daily_totals(warehouse):
    return collect_tuples(
        read_daily_totals(warehouse).select(
            "raw_rows", "summary_events", "brand_purchases"
        )
    )


def test_loads_each_file_once_across_equivalent_paths(reopened, tmp_path):
    input_dir = tmp_path / "in box+%"
    input_dir.mkdir()
    (tmp_path / "link").symlink_to(input_dir)
    (input_dir / "a.json").write_text(
        make_sale_line(processed_at="2026-03-02 01:00:00") * 2
    )
    assert Loader(reopened()).load(str(input_dir)) == (1, 0)
    (input_dir / "b [1]+é.json").write_text(
        make_sale_line(price="7") + "\n" + make_sale_line(price="made up")
    )
    (input_dir / "c.json").write_text(make_sale_line(price=7))

    assert Loader(reopened()).load(f"{input_dir}/", loads_per_batch=1) == (2, 1)
    assert Loader(reopened()).load(f"file:{tmp_path}/link") == (0, 3)

    assert collect_daily_totals(reopened()) == [(4, 4, 4)]
    null_price_df = reopened().raw.read().where("price IS NULL AND referrer IS NULL")
    timestamps = (timestamp_at(milliseconds=1), timestamp_at(hours=1))
    assert collect_tuples(null_price_df.select("timestamp", "processed_at")) == [
        timestamps,
        timestamps,
    ]
    rejected_df = reopened().bad_lines.read().select("load", "reason")
    assert collect_tuples(rejected_df) == [("b [1]+é.json", "bad_price")]


def test_interrupted_load_resumes_on_next_run(reopened, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "b.json").write_text(make_sale_line())
    with stopping_at("brand_stats"):
        Loader(reopened()).load(str(tmp_path / "inbox"))
    (tmp_path / "inbox" / "a.json").write_text(make_sale_line() * 2)

    Loader(reopened()).load(str(tmp_path / "inbox"))

    assert collect_daily_totals(reopened()) == [(3, 3, 3)]


def test_loading_small_files_avoids_one_task_per_file(spark, tmp_path):
    loads = [
        {"load_id": load_id, "received_at": timestamp_at(), "body": make_sale_line()}
        for load_id in range(300)
    ]
    append_parquet_file(tmp_path, "insert_files", loads + loads[:5])
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    with configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
    ):
        report_df = JOBS["load_json_lines"](spark, str(tmp_path))

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < 20
    assert collect_tuples(report_df.select("raw_rows", "brand_purchases")) == [
        (300, 300)
    ]


def test_batching_loads_each_file_once_with_multiple_shuffle_partitions(
    spark, reopened, tmp_path
):
    (tmp_path / "inbox").mkdir()
    for name in "abcde":
        (tmp_path / "inbox" / name).write_text(make_sale_line())

    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, no_coalesce_conf | {"spark.sql.shuffle.partitions": "5"}):
        assert Loader(reopened()).load(str(tmp_path / "inbox"), loads_per_batch=2) == (
            5,
            0,
        )

    names, batch_ids = zip(
        *collect_tuples(Loader(reopened()).ledger.read().select("load", "batch"))
    )
    assert "".join(names) == "abcde" and batch_ids == (0, 0, 1, 1, 2)
    assert collect_daily_totals(reopened()) == [(5, 5, 5)]


def test_write_texts_creates_plain_local_files_idempotently(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(1, "é\r\nb"), (-2, None), (None, "c")], "id long, body string"
    )

    for _ in range(2):
        write_texts(texts_df, "id", str(tmp_path / "in box+%"))

    assert {
        file.name: file.read_bytes() for file in (tmp_path / "in box+%").iterdir()
    } == {
        "id=1": "é\r\nb\n".encode(),
        "id=-2": b"\n",
        "id=__HIVE_DEFAULT_PARTITION__": b"c\n",
    }


def test_loads_text_files_from_hadoop_filesystem(spark, reopened, tmp_path):
    (tmp_path / "store").mkdir()
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(
        "fs.viewfs.mounttable.loads.link./store", (tmp_path / "store").as_uri()
    )
    texts_df = spark.createDataFrame(
        [(1, make_sale_line()), (2, make_sale_line(price="made up"))],
        "id long, body string",
    )

    write_texts(texts_df, "id", "viewfs://loads/store/inbox")

    assert Loader(reopened()).load("viewfs://loads/store/inbox") == (2, 0)
    assert collect_daily_totals(reopened()) == [(1, 1, 1)]
    assert collect_tuples(reopened().bad_lines.read().select("load")) == [("id=2",)]


def test_replay_stores_each_repaired_message_once(spark, reopened, tmp_path):
    repairable, unrepairable = (
        make_event("checkout", brand="Acme", price=price) for price in ("1,5", "x")
    )
    payloads = (repairable, repairable, unrepairable, None)
    append_parquet_file(
        tmp_path,
        "topic_messages",
        [make_message(payload, None) for payload in payloads],
    )
    JOBS["topic_to_warehouse"](spark, str(tmp_path), reopened().root)
    with stopping_at("rejected_messages"):
        replay_quarantine(reopened())
    append_parquet_file(tmp_path, "topic_messages", [make_message(repairable, 9)])
    JOBS["topic_to_warehouse"](spark, str(tmp_path), reopened().root)

    for _ in range(2):
        replay_quarantine(reopened())

    assert collect_daily_totals(reopened()) == [(3, 3, 3)]
    quarantined_payloads = {
        row["payload"] for row in collect_records(reopened().quarantine.read())
    }
    assert quarantined_payloads == {None, make_message(unrepairable)["payload"]}


def test_erase_removes_user_data_from_raw_table_and_marts(spark, odd_data, reopened):
    rows = read_input_rows(odd_data, "raw_events")
    rows += [
        make_event("search", user="u2"),
        make_event("search", timestamp_at(days=1)),
    ]
    reopened().insert(create_events_df(spark, rows))
    (unaffected_part,) = reopened().raw.parts({"2026-03-02"})
    users_df = spark.createDataFrame(
        [("crawler",), ("u1",), ("u1",), (None,)], "user_id string"
    )
    with stopping_at("brand_stats"):
        reopened().erase(users_df)

    assert reopened().erase(users_df) and not reopened().erase(users_df)

    retained_df = create_events_df(
        spark, [row for row in rows if row["user_id"] not in ("crawler", "u1")]
    )
    assert_same_rows(reopened().raw.read().drop("event_date"), retained_df)
    assert unaffected_part in reopened().raw.parts()
    for mart in MARTS:
        assert_same_rows(reopened().mart(mart).read(), mart.of(retained_df))


def test_erase_does_not_recompute_partially_expired_day(spark, reopened):
    sales_df = create_events_df(
        spark,
        [
            make_event("checkout", timestamp_at(days=day), brand="Acme")
            for day in (0, 1)
        ],
    )
    reopened().insert(sales_df)

    reopened().erase(sales_df, whole_from=timestamp_at(hours=12))

    assert reopened().raw.read().count() == 0
    assert collect_tuples(reopened().mart(BRAND_STATS).read().select("event_date")) == [
        (timestamp_at().date(),)
    ]


def test_maintenance_is_idempotent_and_reports_stale_files(
    spark, odd_data, reopened, caplog
):
    store_inputs(
        reopened(),
        {name: read_table(spark, odd_data, name) for name in STORED_INPUTS},
        2,
    )
    stale_file_report = reopened().maintain(AS_OF)
    first_run_manifests = [table.manifest() for table in reopened().tables()]

    assert reopened().maintain(AS_OF) == stale_file_report

    assert [table.manifest() for table in reopened().tables()] == first_run_manifests
    assert min(stale_file_report.values()) > 0 and "bytes in" in caplog.text
    assert reopened().most_unmerged_parts() == 0
