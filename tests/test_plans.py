"""Test the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from tests.support import get_physical_plan
from tillstream.jobs import JOBS
from tillstream.marts import BRAND_STATS, CONVERSION_FUNNEL
from tillstream.session import configured
from tillstream.sources.dataset import read_table
from tillstream.sources.payloads import get_valid_events, decode


@pytest.fixture(autouse=True)
def static_plans(spark):
    """Disable adaptive query execution so that plans show reused exchanges before they run."""
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield


def scanned_columns(plan):
    return [
        re.findall(r"(\w+):", schema)
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
    ]


def test_mart_uses_one_pruned_scan_and_one_shuffle_of_partial_aggregates(
    spark, given_data
):
    events_df = read_table(spark, given_data, "raw_events")

    funnel_plan, brand_plan = (
        get_physical_plan(mart.of(events_df))
        for mart in (CONVERSION_FUNNEL, BRAND_STATS)
    )

    assert scanned_columns(funnel_plan) == [["event_type", "timestamp"]]
    assert scanned_columns(brand_plan) == [
        ["event_type", "timestamp", "brand", "price"]
    ]
    assert "PushedFilters: [IsNotNull(brand)]" in brand_plan
    for plan in (funnel_plan, brand_plan):
        assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_filters_on_decoded_events_do_not_reparse_the_payload(spark, given_data):
    events_df = get_valid_events(
        decode(read_table(spark, given_data, "topic_messages"))
    )

    assert get_physical_plan(BRAND_STATS.of(events_df)).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "scans", "pushed"),
    [
        ("cart_abandonment", 2, "EqualTo(event_type,add_to_cart)"),
        ("purchase_attribution", 2, "StringStartsWith(referrer,https://)"),
        ("top_search_queries", 2, "EqualTo(event_type,search)"),
        ("revenue_rollup", 1, "EqualTo(event_type,checkout)"),
        ("ordered_user_funnel", 1, "In(event_type"),
        ("templated_sql_report", 1, "GreaterThanOrEqual(timestamp,"),
        ("received_rate", 1, "EqualTo(metric,"),
        ("health_snapshot", 2, "GreaterThanOrEqual(ts,"),
    ],
)
def test_each_input_is_scanned_once_with_predicate_pushdown(
    spark, given_data, name, scans, pushed
):
    plan = get_physical_plan(JOBS[name](spark, given_data))

    assert plan.count("FileScan") == scans
    assert pushed in plan
