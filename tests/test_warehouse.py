"""Tests for stored marts: builds, appends, compaction, rebuilds and raw data retention."""

from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START,
    assert_same_rows,
    timestamp_at,
    list_data_files,
    run_reference_sql,
    make_event,
    create_events_df,
    get_physical_plan,
    read_input_rows,
    collect_tuples,
)
from tillstream.defaults import AS_OF
from tillstream.jobs import JOBS
from tillstream.marts import BRAND_STATS, CONVERSION_FUNNEL, DAILY_EVENTS, MARTS
from tillstream.plans.marts.builds import brand_stats
from tillstream.plans.marts.corrections import reconcile_funnel
from tillstream.plans.marts.merges import rollup_monthly_users
from tillstream.plans.reports.workbench import BRAND_SHARE_SQL, Workbench
from tillstream.storage.table import Batch
from tillstream.streaming.service import end_of_yesterday
from tillstream.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture(scope="module")
def loaded(spark, odd_data):
    """Return a warehouse loaded with the edge-case events in two out-of-order batches."""
    rows = read_input_rows(odd_data, "raw_events")
    Random(2).shuffle(rows)
    warehouse = Warehouse(spark)
    for batch in (rows[:300], rows[300:]):
        warehouse.insert(create_events_df(spark, batch))
    return warehouse


def create_sales_df(spark, *day_offsets):
    rows = [
        make_event("checkout", timestamp_at(days=day), brand="Acme", price=10.0)
        for day in day_offsets
    ]
    return create_events_df(spark, rows)


@pytest.mark.parametrize("summary", MARTS, ids=lambda summary: summary.name)
def test_mart_reads_are_consistent_across_compaction(loaded, odd_data, summary):
    mart = loaded.mart(summary)
    expected = run_reference_sql(odd_data, summary.name)
    assert_same_rows(mart.read(), expected)
    pre_compaction_df = mart.read()

    mart.compact()

    assert_same_rows(pre_compaction_df, expected)
    assert_same_rows(mart.read(), expected)
    assert mart.table.read().count() == expected.num_rows


@pytest.mark.parametrize("name", ["cart_abandonment", "templated_sql_report"])
def test_jobs_accept_warehouse_as_data_dir(spark, loaded, odd_data, name):
    assert_same_rows(JOBS[name](spark, loaded.root), run_reference_sql(odd_data, name))


def test_mart_jobs_reconcile_with_raw_table(spark, loaded, odd_data):
    status_df = JOBS["mart_reconciliation"](spark, loaded.root).select("status")
    monthly_df = JOBS["monthly_unique_users"](spark, loaded.root)

    assert set(collect_tuples(status_df)) == {("equal",)}
    february_df = monthly_df.where(
        "month_key = 202602 AND event_type = '(all)' AND device = '(all)'"
    )
    users = [
        r["user_id"]
        for r in read_input_rows(odd_data, "raw_events")
        if r["timestamp"].month == 2
    ]
    assert collect_tuples(february_df.select("event_count", "unique_users")) == [
        (len(users), len(set(users)))
    ]


def test_tables_are_partitioned_by_period_and_sorted_by_key(loaded):
    partition_columns = {}
    for table in loaded.tables():
        for file in list_data_files(table):
            keys = pq.read_table(file, columns=list(table.layout.order))
            assert keys == keys.sort_by(
                [(name, "ascending") for name in keys.column_names]
            )
            partition_columns[table.path.rpartition("/")[2]] = (
                file.parent.name.partition("=")[0]
            )

    daily_tables = dict.fromkeys(["raw_events", "conversion_funnel"], "event_date")
    assert (
        partition_columns == {mart.name: "event_month" for mart in MARTS} | daily_tables
    )


def test_sql_reads_merged_marts_and_prunes_date_partitions(loaded, odd_data):
    workbench = Workbench.on_warehouse(loaded)
    assert_same_rows(
        workbench.sql(BRAND_SHARE_SQL),
        run_reference_sql(odd_data, "adhoc_sql_brand_share"),
    )

    query = "SELECT url FROM dwh_raw_events WHERE event_date = :day AND user_id = :user"
    plan = get_physical_plan(workbench.sql(query, day=date(2026, 2, 1), user="u1"))

    assert (
        "= 2026-02-01)], PushedFilters: [IsNotNull(user_id), EqualTo(user_id,u1)]"
        in plan
    )
    assert "ReadSchema: struct<user_id:string,url:string>" in plan


def get_scanned_partitions(df):
    return {file.split("/")[-2] for file in df.inputFiles()}


def test_period_reports_scan_only_matching_partitions(spark, loaded):
    day = date(2026, 2, 7)

    report_df = JOBS["warehouse_period_report"](spark, loaded.root, day, day)

    assert get_scanned_partitions(report_df) == {
        "event_date=2026-02-07",
        "event_month=2026-02-01",
    }
    assert report_df.first().raw_rows == report_df.first().summary_events > 0
    assert get_scanned_partitions(loaded.mart(BRAND_STATS).read(day, day)) == {
        "event_month=2026-02-01"
    }
    templated_report_df = JOBS["templated_sql_report"](spark, loaded.root, day, day)
    assert get_scanned_partitions(templated_report_df) == {"event_date=2026-02-07"}


@pytest.mark.parametrize("summary", MARTS, ids=lambda summary: summary.name)
def test_sql_returns_all_mart_rows(loaded, odd_data, summary):
    result_df = Workbench.on_warehouse(loaded).sql(
        f"SELECT * FROM marts_{summary.name}"
    )

    assert_same_rows(result_df, run_reference_sql(odd_data, summary.name))


@pytest.mark.parametrize(
    ("summary", "condition"),
    [
        (BRAND_STATS, "event_date = :day"),
        (DAILY_EVENTS, "event_date BETWEEN :day AND date_add(:day, 3)"),
        (
            CONVERSION_FUNNEL,
            "event_hour > :hour - INTERVAL 2 HOURS AND event_hour <= :hour",
        ),
    ],
)
def test_sql_where_clause_prunes_non_matching_mart_partitions(
    spark, warehouse, summary, condition
):
    mart = warehouse.mart(summary)
    mart.add(create_sales_df(spark, -40, 0, 45))
    earlier_file, _, later_file = sorted(list_data_files(mart.table))
    # Corrupt these files so that the scan fails unless their partitions are pruned.
    for file in (earlier_file, later_file):
        file.write_bytes(b"not parquet")

    query = f"SELECT * FROM marts_{summary.name} WHERE {condition}"
    result_df = Workbench.on_warehouse(warehouse).sql(
        query, day=START.date(), hour=START
    )

    assert len(collect_tuples(result_df)) == 1


def test_sql_includes_months_with_expired_raw_rows(spark, warehouse):
    warehouse.insert(create_sales_df(spark, -40, 0))
    warehouse.maintain(AS_OF)

    brand_share_df = JOBS["adhoc_sql_brand_share"](spark, warehouse.root)

    monthly_rows = collect_tuples(
        brand_share_df.select("month_key", "purchases", "buyers")
    )
    assert monthly_rows == [(202601, 1, 0), (202603, 1, 1)]


def test_scraped_samples_feed_monitoring_jobs_and_expire(spark, given_data, warehouse):
    panels_df = JOBS["scrape_to_dashboard"](spark, given_data, warehouse.root)

    snapshot_df = JOBS["health_snapshot"](spark, warehouse.root)

    assert_same_rows(snapshot_df, panels_df)
    assert get_scanned_partitions(snapshot_df) <= {"sample_date=2026-05-08"}
    assert JOBS["received_rate"](spark, warehouse.root).count() > 0
    assert sum(warehouse.maintain(AS_OF + timedelta(16)).values()) > 0
    assert warehouse.metrics.read().count() == 0


@pytest.mark.parametrize(
    "value", ["' OR ''='", "Acme' --", "${spark.app.name}", ":brand", "{x}"]
)
def test_query_parameters_prevent_sql_injection(spark, value):
    rows = [make_event("checkout", brand=brand) for brand in ("Acme", value)]
    workbench = Workbench.on_events(create_events_df(spark, rows))

    result_df = workbench.sql(
        "SELECT brand FROM dwh_raw_events WHERE brand = :brand", brand=value
    )

    assert collect_tuples(result_df) == [(value,)]


def test_mart_build_is_idempotent(spark, odd_data, tmp_path):
    brand_stats(spark, odd_data, str(tmp_path))

    assert_same_rows(
        brand_stats(spark, odd_data, str(tmp_path)),
        run_reference_sql(odd_data, "brand_stats"),
    )


def test_unique_user_estimate_for_overlapping_batches_is_within_three_percent(
    spark, warehouse
):
    mart = warehouse.mart(DAILY_EVENTS)
    constants = {
        "timestamp": F.lit(START),
        "event_type": F.lit("search"),
        "device": F.lit("mobile"),
    }
    for start_id in (0, 100_000):
        users_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "string(id) AS user_id"
        )
        mart.add(users_df.withColumns(constants))

    assert mart.read().first().unique_users == pytest.approx(300_000, rel=0.03)
    for row in rollup_monthly_users(mart.table.read()).collect():
        assert (row.event_count, row.unique_users) == (
            400_000,
            pytest.approx(300_000, rel=0.03),
        )


def test_upsert_is_idempotent_and_rewrites_only_affected_partitions(spark, warehouse):
    mart = warehouse.mart(BRAND_STATS)
    mart.build(create_sales_df(spark, -10, 0))
    february, march = mart.table.parts()
    late_increments_df = BRAND_STATS.increments(create_sales_df(spark, 0, 1))

    for _ in range(2):
        mart.upsert(late_increments_df, Batch("late events"))

    assert february in mart.table.parts() and march not in mart.table.parts()
    assert collect_tuples(mart.table.read().select("event_date", "purchases")) == [
        (date(2026, 2, 20), 1),
        (date(2026, 3, 2), 2),
        (date(2026, 3, 3), 1),
    ]


def test_rebuild_corrects_eligible_days_and_reports_rejected_days(
    spark, warehouse, caplog
):
    funnel = warehouse.mart(CONVERSION_FUNNEL)
    warehouse.raw.append(create_sales_df(spark, 0, 1, 3))
    funnel.add(create_sales_df(spark, 0, 0, 1, 1, 2, 3, 3))
    days = [timestamp_at(days=day).date() for day in range(4)]

    for _ in range(2):
        result = warehouse.rebuild(
            CONVERSION_FUNNEL, days[0], days[2], as_of=timestamp_at(days=90)
        )

    assert (result.refused, result.rebuilt) == (days[:1], days[1:3])
    assert "due to expire" in caplog.text
    status_df = reconcile_funnel(funnel.read(), warehouse.raw.read()).select(
        "event_date", "status"
    )
    assert collect_tuples(status_df) == [
        (days[0], "differs"),
        (days[1], "equal"),
        (days[3], "differs"),
    ]


def test_maintenance_expires_raw_rows_at_second_precision_and_preserves_marts(
    spark, warehouse
):
    cutoff = AS_OF - timedelta(days=90)
    timestamps = [
        cutoff + timedelta(seconds=seconds) for seconds in (-90_000, 0, 0.999, 1)
    ]
    warehouse.insert(
        create_events_df(spark, [make_event("checkout", ts) for ts in timestamps])
    )

    warehouse.maintain(AS_OF, grace=timedelta(0))

    assert collect_tuples(warehouse.raw.read().select("timestamp")) == [
        (timestamps[-1],)
    ]
    assert (
        warehouse.mart(CONVERSION_FUNNEL).read().agg(F.sum("checkouts")).first()[0] == 4
    )
    assert not any(table.leftovers() for table in warehouse.tables())


def test_service_maintenance_drops_whole_partitions_without_rewrites(spark, warehouse):
    as_of = end_of_yesterday()
    timestamps = [
        as_of - timedelta(days=90, seconds=-seconds) for seconds in (0.999, 1, 2)
    ]
    warehouse.raw.append(
        create_events_df(spark, [make_event("search", ts) for ts in timestamps])
    )
    _, retained_part = warehouse.raw.parts()

    warehouse.maintain(as_of)

    assert warehouse.raw.parts() == [retained_part]
