"""End-to-end ingestion tests: stored output and handling of stops and failures."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    run_reference_sql,
    make_event,
    make_message,
    collect_records,
    read_input_rows,
    collect_tuples,
)
from tillstream.plans.monitoring.series import (
    ERRORS_METRIC,
    LAG_METRIC,
    RECEIVED_METRIC,
    SENT_METRIC,
)
from tillstream.sources.payloads import PAYLOAD_FIELDS
from tillstream.session import configured
from tillstream.sources import topic as topic_module
from tillstream.sources.topic import FolderTopic
from tillstream.streaming import drills, ingest, runner, telemetry
from tillstream.streaming.runner import (
    CONTINUOUS,
    UNTIL_DRAINED,
    Pace,
    RetryPolicy,
    finish,
)
from tillstream.streaming.service import run_warehouse
from tillstream.warehouse import Warehouse


def wait_until(condition, timeout_seconds=90):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_raw_table_contains_cleaned_valid_messages(spark, any_data):
    raw_df = ingest.ingest_topic_to_raw(spark, any_data)

    expected = run_reference_sql(any_data, "topic_events").select(PAYLOAD_FIELDS)
    assert_same_rows(raw_df.drop("processed_at"), expected)


def test_stop_after_one_batch_leaves_messages_unconsumed(spark, odd_data):
    warehouse = Warehouse(spark)
    topic = FolderTopic.of(odd_data).in_batches(spark, 2)

    drills.stop_after_one_batch(
        topic, warehouse, "test", ingest.make_raw_sink(warehouse)
    )

    assert (
        0
        < warehouse.raw.read().count()
        < run_reference_sql(odd_data, "topic_events").num_rows
    )
    assert not spark.streams.active


def test_retry_backs_off_exponentially_up_to_thirty_seconds_then_raises(
    monkeypatch, tmp_path
):
    delays = []
    monkeypatch.setattr(runner.time, "sleep", delays.append)

    with pytest.raises(FileNotFoundError):
        RetryPolicy().run((tmp_path / "missing").read_text)

    assert delays == [1, 2, 4, 8, 16, 30]


def test_programming_error_is_not_retried(monkeypatch):
    monkeypatch.setattr(
        runner.time, "sleep", lambda _: pytest.fail("waited for a retry")
    )

    with pytest.raises(ZeroDivisionError):
        RetryPolicy().run(lambda: 1 / 0)


def test_default_trigger_interval_is_five_seconds():
    assert CONTINUOUS.interval == timedelta(seconds=5)


def test_progress_metrics_reconcile_with_topic_message_counts(spark, odd_data):
    samples = collect_records(
        telemetry.ingest_progress_metrics(spark, odd_data).orderBy("ts")
    )

    def get_values(metric, component):
        component_samples = (
            row for row in samples if f"component_id={component}," in row["series"]
        )
        return [row["value"] for row in component_samples if row["metric"] == metric]

    message_count = len(read_input_rows(odd_data, "topic_messages"))
    reject_reasons = run_reference_sql(odd_data, "ingest_rejects")["reason"].to_pylist()
    assert get_values(LAG_METRIC, "ingest") == [
        message_count - received for received in get_values(RECEIVED_METRIC, "decode")
    ]
    assert (
        len(set(get_values(LAG_METRIC, "ingest"))) == 3
        and get_values(LAG_METRIC, "ingest")[-1] == 0
    )
    assert get_values(SENT_METRIC, "decode") == get_values(RECEIVED_METRIC, "validate")
    assert get_values(SENT_METRIC, "store")[-1] == message_count - len(reject_reasons)
    assert get_values(ERRORS_METRIC, "store")[-1] == reject_reasons.count("bad_price")
    assert min(get_values(telemetry.THROUGHPUT_METRIC, "ingest")) > 0


def test_no_batch_is_lost_and_no_file_is_counted_twice(spark, odd_data, monkeypatch):
    counted_paths = []

    def record_paths(paths):
        counted_paths.extend(paths := list(paths))
        return paths

    monkeypatch.setattr(topic_module, "literal_paths", record_paths)
    with configured(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        samples = collect_records(
            telemetry.ingest_progress_metrics(spark, odd_data, 6).orderBy("ts")
        )

    lags = [row["value"] for row in samples if row["metric"] == LAG_METRIC]
    received = max(row["value"] for row in samples if row["metric"] == RECEIVED_METRIC)
    assert (
        len(lags) >= 5
        and lags[-1] == 0
        and received == len(read_input_rows(odd_data, "topic_messages"))
    )
    assert len(counted_paths) == len(set(counted_paths))


def test_service_compacts_at_part_threshold_and_on_shutdown(
    spark, tmp_path, monkeypatch
):
    now, purge_calls = datetime.now(UTC), []
    for _ in range(6):
        late_messages = [
            make_message(make_event("search", now - timedelta(days_ago)))
            for days_ago in range(3)
        ]
        append_parquet_file(tmp_path, "topic_messages", late_messages)
    warehouse = Warehouse(spark)
    monkeypatch.setattr(warehouse, "purge", purge_calls.append)
    topic = topic_module.resolve_topic(
        str(tmp_path / "topic_messages.parquet"), batch_size=1
    )

    run_warehouse(topic, warehouse, UNTIL_DRAINED, most_parts=6)

    assert (
        list(warehouse.raw.manifest().last_batches.values()) == [5]
        and len(purge_calls) > 1
    )
    assert len(warehouse.raw.parts()) == 3 and warehouse.raw.read().count() == 18


def test_running_service_ingests_prints_events_records_metrics_and_applies_retention(
    spark, tmp_path, capsys
):
    now = datetime.now(UTC)
    warehouse = Warehouse(spark)
    topic = FolderTopic.of(str(tmp_path))
    append_parquet_file(
        tmp_path,
        "topic_messages",
        [make_message(make_event("Search", now - timedelta(100), "old"))],
    )
    one_second = timedelta(seconds=1)

    def is_done_or_caught_up():
        partition_dates = [part.partition for part in warehouse.raw.parts()]
        metrics_batch_ids = list(warehouse.metrics.manifest().last_batches.values())
        return service_future.done() or (
            partition_dates == [now.date().isoformat()] and metrics_batch_ids == [1]
        )

    with ThreadPoolExecutor(1) as pool:
        service_future = pool.submit(
            run_warehouse, topic, warehouse, Pace(one_second), 5, one_second, one_second
        )
        try:
            wait_until(
                lambda: service_future.done() or warehouse.raw.manifest().last_batches
            )
            append_parquet_file(
                tmp_path,
                "topic_messages",
                [make_message(make_event("search", now, "new"))],
            )
            wait_until(is_done_or_caught_up)
        finally:
            for query in spark.streams.active:
                query.stop()
    service_future.result()

    assert collect_tuples(warehouse.raw.read().select("user_id")) == [("new",)]
    printed_events = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(row["user_id"], row["event_type"]) for row in printed_events] == [
        ("old", "search"),
        ("new", "search"),
    ]
