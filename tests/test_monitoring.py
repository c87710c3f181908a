"""Tests for metric scraping and exposition, counter rates and the dashboard."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from tests.support import (
    START,
    append_parquet_file,
    create_arrow_table,
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    create_df,
    collect_records,
    read_input_rows,
    run_sql,
    collect_tuples,
)
from tillstream.plans.monitoring import scraping
from tillstream.plans.monitoring.counters import compute_counter_rate
from tillstream.plans.monitoring.dashboard import build_panels, aggregate_series_by_step
from tillstream.plans.monitoring.series import LAG_METRIC, RECEIVED_METRIC
from tillstream.schemas import METRIC_SAMPLES
from tillstream.statements import statement

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)


def parse_line(line):
    """Parse a sample line into (metric, labels, value, timestamp), or return None if malformed."""
    try:
        metric, rest = re.fullmatch(r"([\w:]+)(.*)", line).groups()
        labels = {}
        while label_match := re.match(r'[{,](\w+)="((?:[^"\\]|\\.)*)"', rest):
            if label_match[1] in labels:
                return None
            labels[label_match[1]] = re.sub(
                r"\\(.)", lambda m: m[1].replace("n", "\n"), label_match[2]
            )
            rest = rest[label_match.end() :]
        value, millis = re.fullmatch(r"(?:{?})? (\S+)(?: (\d+))?", rest).groups()
        return (
            metric,
            labels,
            float(value),
            millis and EPOCH + int(millis) * MILLISECOND,
        )
    except (AttributeError, ValueError, OverflowError):
        return None


def reference_samples(data_dir):
    for page in read_input_rows(data_dir, "scrape_pages"):
        lines = [
            f"up {int(page['body'] is not None)}",
            *(page["body"] or "").split("\n"),
        ]
        for metric, labels, value, timestamp in filter(None, map(parse_line, lines)):
            labels |= {"job": page["job"], "instance": page["instance"]}
            yield {
                "scrape_id": page["scrape_id"],
                "metric": metric,
                "labels": labels,
                "series": format_series_name(labels),
                "ts": timestamp or page["scraped_at"],
                "value": value,
            }


def format_series_name(labels):
    return ",".join(f"{name}={labels[name]}" for name in sorted(labels))


def create_series_df(spark, metric, values_by_second):
    rows = [
        {
            "metric": metric,
            "labels": {},
            "ts": timestamp_at(seconds=second),
            "value": value,
        }
        for second, value in values_by_second.items()
    ]
    return create_df(spark, METRIC_SAMPLES, rows)


def compute_rates(spark, values):
    samples_df = create_series_df(
        spark, RECEIVED_METRIC, {15 * n: value for n, value in enumerate(values)}
    )
    return [
        row["rate"]
        for row in collect_records(
            compute_counter_rate(samples_df, RECEIVED_METRIC).orderBy("ts")
        )
    ]


def test_scraped_samples_match_reference_parser(spark, any_data):
    result_df = scraping.scrape_to_samples(spark, any_data)

    assert_same_rows(
        result_df,
        create_arrow_table(dict(result_df.dtypes), reference_samples(any_data)),
    )


def test_scrapes_are_stored_once_across_runs(spark, tmp_path):
    page = {"job": "j", "instance": "i", "scraped_at": START, "body": "a 1\r\n"}
    for scrape_id in (1, 2):
        append_parquet_file(
            tmp_path, "scrape_pages", [{**page, "scrape_id": scrape_id}]
        )
        stored_df = scraping.scrape_to_samples(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    expected = [(1, "a"), (1, "up"), (2, "a"), (2, "up")]
    assert collect_tuples(stored_df.select("scrape_id", "metric")) == expected


def test_dashboard_from_scrapes_matches_dashboard_from_samples(
    spark, any_data, tmp_path
):
    append_parquet_file(tmp_path, "metric_samples", reference_samples(any_data))

    result_df = scraping.scrape_to_dashboard(spark, any_data)

    assert_same_rows(result_df, run_reference_sql(tmp_path, "health_snapshot"))


def test_exposition_round_trips_latest_samples(spark, any_data, tmp_path):
    result_df = scraping.metrics_exposition(spark, any_data, str(tmp_path / "page"))

    latest_sql = f"""SELECT metric, series, max(ts) AS ts, arg_max(value, ts) AS value
                 FROM ({statement("metric_points")}) GROUP BY ALL"""
    assert_same_rows(result_df.drop("line"), run_sql(any_data, latest_sql))
    rows = collect_records(result_df)
    for row in rows:
        metric, labels, value, timestamp = parse_line(row["line"])
        assert (metric, format_series_name(labels), value) == (
            row["metric"],
            row["series"],
            row["value"],
        )
        assert timestamp <= row["ts"] < timestamp + MILLISECOND
    output_text = "".join(
        file.read_text("utf-8") for file in (tmp_path / "page").glob("*.txt")
    )
    assert sorted(output_text.splitlines()) == sorted(row["line"] for row in rows)


def test_rate_handles_counter_reset(spark):
    rates = compute_rates(spark, [0, 10, 20, 30, 40, 50, 5, 15, 25, 35, 45])

    assert rates == [None, *[40 / 60] * 5, *[35 / 60] * 4, 40 / 60]


def test_outlier_affects_only_windows_containing_it(spark):
    assert compute_rates(spark, [0, 1e300, 1, 2, 3, 4, 5, 6])[-3:] == [4 / 60] * 3


def test_series_becomes_stale_after_exactly_five_minutes(spark):
    totals = collect_records(
        aggregate_series_by_step(
            create_series_df(spark, LAG_METRIC, {0: 7.0}), LAG_METRIC
        )
    )

    assert sorted(row["ts"] for row in totals) == [
        timestamp_at(seconds=15 * n) for n in range(21)
    ]


def test_panels_ignore_future_samples_and_always_include_errors_and_lag(spark):
    samples_df = create_series_df(spark, LAG_METRIC, {0: 7.0, 301: 9.0})

    assert collect_tuples(build_panels(samples_df, timestamp_at(minutes=5))) == [
        ("errors", "", None),
        ("lag", "", 7.0),
    ]


@pytest.mark.parametrize(("pause", "gaps"), [(60, 0), (60.001, 1)])
def test_scrape_gap_must_exceed_one_minute(spark, pause, gaps):
    assert (
        scraping.find_scrape_gaps(
            create_series_df(spark, LAG_METRIC, {59: 1.0, 59 + pause: 1.0})
        ).count()
        == gaps
    )
