"""Live tables must be independent of arrival order, micro-batch boundaries and restarts."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    make_event,
    read_input_rows,
    collect_tuples,
)
from tillstream.jobs import JOBS
from tillstream.plans.monitoring.series import LAG_METRIC
from tillstream.sources.dataset import stream_table
from tillstream.storage.files import Folder
from tillstream.storage.table import Table
from tillstream.streaming import live_carts
from tillstream.streaming.live import deduplicate_before_join
from tillstream.streaming.live_alerts import track_lag_alerts
from tillstream.streaming.live_carts import track_carts
from tillstream.streaming.live_visits import track_visits
from tillstream.streaming.runner import UNTIL_DRAINED, finish, start_stream

SOURCES = {
    "stream_dedupe_events": "topic_messages",
    "stream_sliding_traffic": "site_actions",
    "stream_visits": "site_actions",
    "stream_open_carts": "raw_events",
    "stream_cart_to_checkout": "site_actions",
    "stream_lag_alerts": "metric_samples",
}


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends rows, resumes a job from its checkpoint and returns its table."""

    def append_and_run(name, rows):
        append_parquet_file(tmp_path, SOURCES[name], rows)
        return JOBS[name](spark, str(tmp_path), str(tmp_path / "out"))

    return append_and_run


@pytest.fixture
def opened(monkeypatch):
    """Record the partitions requested through ``Table.read``."""
    partitions, original_read = set(), Table.read

    def spy_read(table, parts=None):
        partitions.update(
            part.partition for part in (table.parts() if parts is None else parts)
        )
        return original_read(table, parts)

    monkeypatch.setattr(Table, "read", spy_read)
    return partitions


def actions(*minutes):
    return [
        make_event("page_view", timestamp_at(minutes=minute), event_id=str(minute))
        for minute in minutes
    ]


def make_lag_samples(values_by_minute):
    return [
        {
            "metric": LAG_METRIC,
            "labels": {},
            "ts": timestamp_at(minutes=minute),
            "value": value,
        }
        for minute, value in values_by_minute.items()
    ]


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    feed, odd_data, tmp_path, name
):
    rows = read_input_rows(odd_data, SOURCES[name])
    Random(4).shuffle(rows)
    feed(name, rows[0::3])
    feed(name, rows[1::3])
    # Delete the second batch's commit log entry so the stream treats it as incomplete and replays it.
    for commit_file in tmp_path.glob("out/checkpoints/*/commits/*1*"):
        commit_file.unlink()

    assert_same_rows(feed(name, rows[2::3]), run_reference_sql(odd_data, name))


@pytest.mark.parametrize("name", ["stream_dedupe_events", "stream_visits"])
def test_retried_write_does_not_update_state_twice(feed, odd_data, monkeypatch, name):
    def fail_once(*_):
        monkeypatch.undo()
        raise OSError("failing on purpose")

    rows = read_input_rows(odd_data, SOURCES[name])
    monkeypatch.setattr(Folder, "publish", fail_once)
    feed(name, rows[0::2])

    assert_same_rows(feed(name, rows[1::2]), run_reference_sql(odd_data, name))


def test_late_action_merges_multi_day_visit_with_next_visit(feed):
    duration_minutes = 3 * 24 * 60
    assert (
        feed(
            "stream_visits",
            actions(*range(0, duration_minutes + 1, 30), duration_minutes + 60),
        ).count()
        == 2
    )

    merged_df = feed("stream_visits", actions(duration_minutes + 30, 0))

    assert collect_tuples(merged_df) == [
        (
            "u1",
            timestamp_at(),
            timestamp_at(minutes=duration_minutes + 60),
            duration_minutes // 30 + 3,
            0,
        )
    ]


def test_late_samples_split_and_merge_alert_intervals(feed):
    def ingest_and_get_intervals(values_by_minute):
        return collect_tuples(
            feed("stream_lag_alerts", make_lag_samples(values_by_minute)).select(
                "started_at", "ended_at"
            )
        )

    merged_intervals = [(timestamp_at(minutes=-2), timestamp_at(minutes=2))]
    assert (
        ingest_and_get_intervals({-2: 1001, -1: 1001, 1: 1001, 2: 1001})
        == merged_intervals
    )
    assert ingest_and_get_intervals({0: 1000}) == [
        (timestamp_at(minutes=-2), timestamp_at(minutes=-1)),
        (timestamp_at(minutes=1), timestamp_at(minutes=2)),
    ]
    assert ingest_and_get_intervals({0: 1001}) == merged_intervals


def test_samples_a_month_apart_read_only_nearby_date_partitions(
    spark, feed, opened, tmp_path
):
    noon_minutes = [(day * 24 + 12) * 60 for day in range(31)]
    feed("stream_lag_alerts", make_lag_samples(dict.fromkeys(noon_minutes, 2000)))
    append_parquet_file(
        tmp_path,
        "metric_samples",
        make_lag_samples({noon_minutes[0] + 1: 2000, noon_minutes[-1] + 1: 2000}),
    )
    samples_df = stream_table(spark, str(tmp_path), "metric_samples")
    opened.clear()

    alerts = track_lag_alerts(samples_df, str(tmp_path / "out"), UNTIL_DRAINED)
    finish(alerts.query)

    # An alert interval that extends to a sample may have started on the previous day.
    assert {partition[:10] for partition in opened} == {
        "2026-03-02",
        "2026-03-31",
        "2026-04-01",
    }
    assert alerts.read().count() == 2


def test_new_action_reads_only_matching_date_and_user_bucket(
    spark, feed, opened, tmp_path
):
    users = [f"u{i}" for i in range(40)]
    feed(
        "stream_visits",
        [
            make_event("search", timestamp_at(hours=5), user, event_id=user)
            for user in users
        ],
    )
    append_parquet_file(tmp_path, "site_actions", actions(5 * 60 + 1))
    actions_df = stream_table(spark, str(tmp_path), "site_actions")
    opened.clear()

    visits = track_visits(actions_df, str(tmp_path / "out"), UNTIL_DRAINED)
    finish(visits.query)

    assert len(opened) == 1
    assert collect_tuples(visits.read().agg(F.count("*"), F.sum("events"))) == [
        (40, 41)
    ]


def test_cart_join_distributes_skewed_user_across_all_partitions(feed, monkeypatch):
    partition_counts = []

    def record_partition_counts(batch_df, _):
        partition_counts.extend(
            collect_tuples(
                batch_df.groupBy(F.spark_partition_id()).count().select("count")
            )
        )

    monkeypatch.setattr(
        live_carts, "once_per_batch", lambda *_: record_partition_counts
    )
    event_types = ["add_to_cart"] * 100 + ["checkout"] * 10

    rows = [
        make_event(event_type, event_id=str(n), product_id="p")
        for n, event_type in enumerate(event_types)
    ]
    feed("stream_cart_to_checkout", rows)

    assert (
        sum(count for (count,) in partition_counts) == 1000
        and len(partition_counts) == 2
    )


def test_drained_stream_compacts_its_table(spark, feed, tmp_path):
    feed("stream_open_carts", [make_event("add_to_cart", product_id="a")])
    append_parquet_file(
        tmp_path,
        "raw_events",
        [make_event("add_to_cart", timestamp_at(hours=1), product_id="a")],
    )
    events_df = stream_table(spark, str(tmp_path), "raw_events")

    carts = track_carts(events_df, str(tmp_path / "out"), UNTIL_DRAINED)

    assert carts.result().count() == len(carts.stores[0].table.parts()) == 1


def test_remove_from_cart_deletes_stored_row(spark, feed, tmp_path):
    feed(
        "stream_open_carts",
        [make_event("add_to_cart", product_id=product) for product in "ab"],
    )
    append_parquet_file(
        tmp_path, "raw_events", [make_event("remove_from_cart", product_id="a")]
    )
    events_df = stream_table(spark, str(tmp_path), "raw_events")

    carts = track_carts(events_df, str(tmp_path / "out"), UNTIL_DRAINED)

    assert collect_tuples(carts.result()) == [("u1", "b", timestamp_at(), None)]
    carts.compact()
    assert carts.stores[0].table.read().count() == 1


def test_deduplicates_before_shuffle_and_keeps_aqe_enabled_in_sinks(spark, tmp_path):
    append_parquet_file(tmp_path, "site_actions", actions(0) * 5000 + actions(1))
    deduplicated_df = deduplicate_before_join(
        stream_table(spark, str(tmp_path), "site_actions"), "event_id"
    )
    observed_batches = []

    def sink(batch_df, _):
        observed_batches.append(
            (
                batch_df.count(),
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
            )
        )

    query = start_stream(
        deduplicated_df, sink, str(tmp_path / "progress"), UNTIL_DRAINED
    )
    finish(query)

    assert observed_batches == [(2, "true")]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )
