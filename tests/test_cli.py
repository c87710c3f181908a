"""End-to-end tests for the command-line interface, using synthetic inputs."""

import json
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import START, append_parquet_file, make_event, create_events_df
from tillstream.cli import parse_job_settings, main
from tillstream.jobs import JOBS
from tillstream.sources.json_lines import write_json_lines


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its stdout."""

    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


@pytest.fixture
def saved(command, tmp_path_factory):
    """Provide a function that runs a CLI command with ``--save`` and returns the saved rows."""

    def run(*args):
        output_dir = tmp_path_factory.mktemp("saved") / "rows"
        command(*args, "--save", output_dir)
        return [tuple(row.values()) for row in pq.read_table(output_dir).to_pylist()]

    return run


def test_lists_and_runs_jobs(command, odd_data):
    assert [line.split()[0] for line in command("jobs").splitlines()] == list(JOBS)
    assert "--set as_of=" in command("jobs", "health_snapshot")

    output = command(
        "run", "templated_sql_report", odd_data, "--set", "devices=desktop"
    )

    assert "desktop" in output and "mobile" not in output


def test_parses_job_settings_to_declared_types():
    assert parse_job_settings(JOBS["raw_retention_90d"], {"keep": "30"}) == {
        "keep": timedelta(30)
    }
    assert parse_job_settings(
        JOBS["traffic_forecast"], {"start": "2026-03-01", "days": "7"}
    ) == {
        "start": date(2026, 3, 1),
        "days": 7,
    }
    with pytest.raises(SystemExit, match="no setting colour"):
        parse_job_settings(JOBS["brand_stats"], {"colour": "red"})


def test_publish_ingest_and_query_end_to_end(command, saved, tmp_path):
    product = {"id": "p1", "name": "Hat", "brand": "Acme", "price": 990, "url": "/p1"}
    catalog = tmp_path / "catalog.json"
    topic = tmp_path / "topic"
    warehouse = tmp_path / "dwh"
    catalog.write_text(
        json.dumps({"categories": [{"id": "c1", "products": [product]}]})
    )
    append_parquet_file(
        tmp_path,
        "site_actions",
        [make_event("checkout", event_id="e1", product_id="p1")] * 2,
    )
    actions_path = tmp_path / "site_actions.parquet"

    command("publish", actions_path, catalog, topic, tmp_path / "progress", "--once")
    command("ingest", warehouse, topic, "--once")

    query = "SELECT total_revenue FROM marts_brand_stats WHERE brand = :brand"
    assert saved("sql", warehouse, query, "--values", '{"brand": "Acme"}') == [
        (1980.0,)
    ]
    assert sorted(saved("health", warehouse)) == [("errors", "", 0.0), ("lag", "", 0.0)]
    (unique_event,) = saved("live", warehouse, "unique_events", topic, "--once")
    assert (unique_event[0], unique_event[-1]) == ("e1", 2)


def test_load_rebuild_and_expire(spark, command, saved, tmp_path):
    input_dir = tmp_path / "lines"
    warehouse = tmp_path / "dwh"
    write_json_lines(create_events_df(spark, [make_event("checkout")]), str(input_dir))
    timestamp = "2026-03-02 00:00:00.000"
    sparse_event = {
        "event_type": "checkout",
        "timestamp": timestamp,
        "processed_at": timestamp,
        "new": [1],
    }
    (input_dir / "more.json").write_text(json.dumps(sparse_event))

    for _ in range(2):
        command("load", warehouse, input_dir)
    stored_rows = saved(
        "sql", warehouse, "SELECT user_id, timestamp FROM dwh_raw_events"
    )
    assert sorted(stored_rows) == [("", START), ("u1", START)]

    dates = ("2026-03-01", "2026-03-02")
    rebuild_output = command(
        "rebuild", warehouse, "conversion_funnel", *dates, "--as-of", "2026-05-30"
    )
    assert json.loads(rebuild_output) == {"refused": [dates[0]], "rebuilt": [dates[1]]}

    maintain_output = command("maintain", warehouse, "--as-of", "2027-01-01")
    assert "raw_events/data/write=" in maintain_output
    assert saved("sql", warehouse, "SELECT count(*) AS n FROM dwh_raw_events") == [(0,)]
    assert saved("sql", warehouse, "SELECT checkouts FROM marts_conversion_funnel") == [
        (2,)
    ]


def test_quarantines_malformed_line_and_erases_user(command, saved, tmp_path):
    input_dir = tmp_path / "lines"
    warehouse = tmp_path / "dwh"
    users_path = tmp_path / "users.parquet"
    valid_lines = [
        json.dumps({"timestamp": "2026-03-02 00:00:00", "user_id": user})
        for user in "ab"
    ]
    input_dir.mkdir()
    (input_dir / "one.json").write_text(
        "\n".join([*valid_lines, "corrupted on purpose"])
    )
    pq.write_table(pa.table({"user_id": ["a"]}), users_path)

    assert json.loads(command("load", warehouse, input_dir)) == {
        "loaded": 1,
        "skipped": 0,
    }
    assert "raw_events/data/write=" in command(
        "erase", warehouse, users_path, "--as-of", "2026-03-03"
    )

    rejected_rows = saved(
        "sql", warehouse, "SELECT load, reason FROM dwh_rejected_lines"
    )
    assert rejected_rows == [("one.json", "bad_json")]
    join_query = "SELECT user_id, event_count FROM dwh_raw_events NATURAL JOIN marts_daily_events_summary"
    assert saved(
        "sql", warehouse, join_query, "--days", "2026-03-02", "2026-03-02"
    ) == [("b", 1)]


def test_upload_stores_revenue_plan_and_reports_rejected_files(saved, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    (upload_dir / "plan.tsv").write_text("header\n2026-03-02\tAcme\t100\t\n")
    (upload_dir / "notes.txt").write_text("not a plan")

    rejected_rows = saved("upload", tmp_path / "dwh", upload_dir)

    assert [(row[1], row[3]) for row in rejected_rows] == [
        ("notes.txt", "bad_file_type")
    ]
    plan_rows = saved(
        "sql",
        tmp_path / "dwh",
        "SELECT brand, planned_revenue FROM uploads_revenue_plan",
    )
    assert plan_rows == [("Acme", 100.0)]
