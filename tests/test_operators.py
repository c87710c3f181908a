"""Compare the generic operators with brute-force results on synthetic data with a skewed key."""

import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby, permutations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    timestamp_at,
    run_reference_sql,
    make_event,
    create_events_df,
    create_df,
    get_physical_plan,
    collect_tuples,
)
from tillstream.jobs import JOBS
from tillstream.operators.asof import asof_join
from tillstream.operators.cooccurrence import build_basket_tiles, get_top_cooccurrences
from tillstream.operators.lookup import lookup_join, salted_join
from tillstream.operators.ranking import exact_median, top_n_per_group
from tillstream.operators.sequences import find_runs
from tillstream.plans.behaviour.funnel import count_users_by_step
from tillstream.session import configured

POINT_COLUMNS = {"key": "string", "timestamp": "timestamp", "value": "bigint"}
HALF_HOUR = timedelta(minutes=30)


def random_points(seed, count):
    rng = Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", "hot", "a", f"rare{rng.randrange(9)}"]),
            "timestamp": timestamp_at(
                minutes=rng.randrange(-400, 400, 10), microseconds=jitter
            ),
            "value": rng.choice([1, 1, 1, 2, 3]),
        }
        for jitter in rng.choices([0, 1], k=count)
    ]


@pytest.mark.parametrize(
    ("forward", "strict", "within"),
    [
        (False, False, None),
        (False, True, HALF_HOUR),
        (True, False, HALF_HOUR),
        (True, True, None),
    ],
)
def test_asof_join_finds_the_nearest_row(spark, forward, strict, within):
    left_rows = random_points(1, 300)
    right_rows = random_points(2, 80)

    def find_nearest_value(left_row):
        matches = []
        for right_row in right_rows:
            distance = (right_row["timestamp"] - left_row["timestamp"]) * (
                1 if forward else -1
            )
            within_tolerance = (
                timedelta(microseconds=strict) <= distance <= (within or timedelta.max)
            )
            if right_row["key"] == left_row["key"] and within_tolerance:
                matches.append((distance, right_row["value"]))
        return min(matches)[1] if matches else None

    left_df = create_df(spark, POINT_COLUMNS, left_rows).drop("value")
    right_df = create_df(spark, POINT_COLUMNS, right_rows)
    joined_df = asof_join(
        left_df,
        right_df,
        ["key"],
        "value",
        forward=forward,
        strict=strict,
        within=within,
    )

    expected = [
        (row["key"], row["timestamp"], find_nearest_value(row)) for row in left_rows
    ]
    assert Counter(collect_tuples(joined_df)) == Counter(expected)


@pytest.mark.parametrize("max_gap", [None, timedelta(minutes=20)])
def test_runs_span_hour_boundaries(spark, max_gap):
    points = {(row["key"], row["timestamp"]): row for row in random_points(3, 400)}
    expected = []
    for key, point_keys in groupby(sorted(points), lambda point_key: point_key[0]):
        runs = []
        for _, timestamp in point_keys:
            value = points[key, timestamp]["value"]
            last_value, timestamps = runs[-1] if runs else (None, [])
            if value == last_value and timestamp - timestamps[-1] <= (
                max_gap or timedelta.max
            ):
                timestamps.append(timestamp)
            else:
                runs.append((value, [timestamp]))
        next_starts = [timestamps[0] for _, timestamps in runs[1:]] + [None]
        for (value, timestamps), next_start in zip(runs, next_starts):
            expected.append(
                (key, value, timestamps[0], timestamps[-1], len(timestamps), next_start)
            )

    runs_df = find_runs(
        create_df(spark, POINT_COLUMNS, points.values()),
        ["key"],
        "timestamp",
        "value",
        max_gap,
    )

    assert Counter(collect_tuples(runs_df)) == Counter(expected)


def test_exact_median_over_many_bands(spark):
    rng, values_by_key = Random(4), defaultdict(list)
    for row in random_points(4, 300):
        values_by_key[row["key"]].append(rng.randrange(-50, 50))
    rows = [
        {"key": key, "value": value}
        for key in values_by_key
        for value in [*values_by_key[key], None]
    ]

    medians_df = exact_median(
        create_df(spark, POINT_COLUMNS, rows), ["key"], "value", band_width=7
    )

    assert dict(collect_tuples(medians_df)) == {
        key: statistics.median(values_by_key[key]) for key in values_by_key
    }


def test_top_n_per_group_limits_before_the_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") > 90)

    assert "3, Partial" in get_physical_plan(top_n_per_group(df, ["key"], ["id"], 3))


@pytest.mark.parametrize("baskets_per_task", [1000, 20])
def test_cooccurrences_are_exact_when_one_basket_contains_all_items(
    spark, baskets_per_task
):
    rng = Random(5)
    items = [f"item{i}" for i in range(40)] + ["", "я", "😀", "ｚ"]
    baskets = [set(items), {"alone"}] + [
        {"item0", *rng.sample(items, 3)} for _ in range(150)
    ]
    rows = [
        {"basket": basket_id, "item": item}
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in permutations(basket, 2)
    )
    expected = [
        (item, other_item, pair_counts[item, other_item], rank)
        for item in items
        for rank, other_item in enumerate(
            sorted(items, key=lambda x: (-pair_counts[item, x], x))[:3], 1
        )
    ]

    basket_items_df = create_df(spark, {"basket": "int", "item": "string"}, rows)
    actual_df = get_top_cooccurrences(
        basket_items_df, 3, items_per_block=15, baskets_per_task=baskets_per_task
    )

    assert Counter(collect_tuples(actual_df)) == Counter(expected)


def test_counts_from_large_and_small_baskets_are_summed_in_one_tile(spark):
    small_basket_df = spark.createDataFrame(
        [(1, "7"), (1, "399")], "basket int, item string"
    )
    basket_items_df = small_basket_df.union(
        spark.range(400).selectExpr("0", "string(id)")
    )

    actual = {
        row[0]: row[1:3]
        for row in collect_tuples(get_top_cooccurrences(basket_items_df, 1))
    }

    expected_overrides = {"0": ("1", 1), "7": ("399", 2), "399": ("7", 2)}
    assert actual == dict.fromkeys(map(str, range(400)), ("0", 1)) | expected_overrides


def test_large_basket_tiles_are_distributed_across_tasks(spark):
    slices_df = spark.range(12).selectExpr(
        "'crawler' AS basket", "id AS block", "array(id) AS items"
    )
    empty_hot_blocks_df = spark.createDataFrame([], "block long, shares long")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }

    with configured(spark, shuffle_conf):
        partition_counts = collect_tuples(
            build_basket_tiles(slices_df, empty_hot_blocks_df)
            .groupBy(F.spark_partition_id())
            .count()
        )

    assert (
        sum(row_count for _, row_count in partition_counts) == 144
        and len(partition_counts) >= 6
    )


@pytest.fixture
def facts(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 200)
    return spark.range(9000, numPartitions=12).select(key.alias("key"), "id")


@pytest.fixture
def names(spark):
    return spark.range(100).selectExpr("id AS key", "concat('name', id) AS name")


@pytest.mark.parametrize(("limit", "is_shuffled"), [(10_000, False), (100, True)])
def test_lookup_is_broadcast_only_below_the_limit(
    facts, names, monkeypatch, limit, is_shuffled
):
    monkeypatch.setattr("tillstream.operators.lookup.BROADCAST_LIMIT", limit)

    joined_df = lookup_join(facts, names, ["key"])

    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
    assert_same_rows(joined_df, facts.join(names, "key", "left"))


@pytest.mark.parametrize(
    "name",
    [
        "denormalise_products",
        "publish_actions_to_topic",
        "stream_lag_alerts",
        "page_flows",
        "click_depth",
        "checkout_reach_probability",
        "product_recommendations",
    ],
)
def test_job_results_are_unchanged_when_lookups_exceed_broadcast_limit(
    spark, odd_data, monkeypatch, name
):
    expected = JOBS[name](spark, odd_data).toArrow()
    monkeypatch.setattr("tillstream.operators.lookup.BROADCAST_LIMIT", -1)

    assert_same_rows(JOBS[name](spark, odd_data), expected)


def test_salted_join_distributes_hot_and_null_keys(spark, facts, names):
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.enabled": "false",
    }
    with configured(spark, shuffle_conf):
        joined_df = salted_join(facts, names, ["key"], facts_per_lane=250)
        result = joined_df.withColumn("task", F.spark_partition_id()).toArrow()

    assert max(Counter(result["task"].to_pylist()).values()) < 1200
    assert_same_rows(result.drop_columns("task"), facts.join(names, "key", "left"))


def test_funnel_is_exact_when_dense_time_buckets_are_pruned(spark, tmp_path):
    rng = Random(6)
    steps = ["page_view", "product_view", "add_to_cart", "checkout"]
    rows = [
        make_event(
            rng.choices(steps, weights)[0],
            timestamp_at(seconds=600 * bucket + rng.randrange(9)),
            user_id,
        )
        for user_id in map(str, range(150))
        for bucket in range(3)
        for weights in [rng.sample([1, 2, 4, 30], 4)]
        for _ in range(40)
    ]
    append_parquet_file(tmp_path, "raw_events", rows)

    funnel_df = count_users_by_step(create_events_df(spark, rows))

    assert_same_rows(funnel_df, run_reference_sql(tmp_path, "ordered_user_funnel"))
