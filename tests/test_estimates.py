"""Accuracy tests for sketch-based jobs, on enough synthetic rows to make results approximate."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    timestamp_at,
    make_event,
    collect_records,
    read_input_rows,
)
from tillstream.plans.audits.arrivals import QUANTILES, arrival_delay_quantiles
from tillstream.plans.behaviour.affinity import estimate_audience_overlap


def test_delay_quantiles_are_within_rank_tolerance(spark, odd_data, tmp_path):
    rng, noon = Random(7), timestamp_at(hours=12)
    sampled_delays = (
        timedelta(milliseconds=int(rng.lognormvariate(9, 4)) - 500)
        for _ in range(20_000)
    )
    rows = [
        make_event("search", noon - delay, processed_at=noon)
        for delay in sampled_delays
    ]
    rows += read_input_rows(odd_data, "raw_events")
    for start in range(4):
        append_parquet_file(tmp_path, "raw_events", rows[start::4])
    events_by_date = defaultdict(list)
    for row in rows:
        events_by_date[row["processed_at"].date()].append(row)

    daily_stats = collect_records(arrival_delay_quantiles(spark, str(tmp_path)))

    assert sorted(stats["processed_date"] for stats in daily_stats) == sorted(
        events_by_date
    )
    for stats in daily_stats:
        events = events_by_date[stats["processed_date"]]
        late_events = [
            row for row in events if row["timestamp"].date() < stats["processed_date"]
        ]
        delays = [row["processed_at"] - row["timestamp"] for row in events]
        delays_ms = sorted(delay // timedelta(milliseconds=1) for delay in delays)
        assert (stats["events"], stats["late_events"]) == (
            len(events),
            len(late_events),
        )
        assert stats["max_ms"] == delays_ms[-1]
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(delays_ms, stats[name]) + 1
            max_rank = bisect_right(delays_ms, stats[name])
            tolerance = 0.005 * len(delays_ms) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays_ms)
                <= max_rank + tolerance
            )


def test_audience_size_and_overlap_estimates_are_within_three_percent(spark):
    audiences = {
        "a": range(200_000),
        "b": range(150_000, 300_000),
        "c": range(400_000, 400_010),
    }
    brand_cols = [
        F.when(F.col("id").between(ids[0], ids[-1]), name)
        for name, ids in audiences.items()
    ]
    events_df = spark.range(400_010).select(
        F.col("id").cast("string").alias("user_id"),
        F.explode(F.array(*brand_cols)).alias("brand"),
    )

    rows = collect_records(estimate_audience_overlap(events_df))

    assert sorted(row["brand_a"] + row["brand_b"] for row in rows) == ["ab", "ac", "bc"]
    for row in rows:
        users_a = set(audiences[row["brand_a"]])
        users_b = set(audiences[row["brand_b"]])
        assert (row["users_a"], row["users_b"]) == pytest.approx(
            (len(users_a), len(users_b)), rel=0.03
        )
        assert abs(row["shared_users"] - len(users_a & users_b)) <= 0.03 * len(
            users_a | users_b
        )
