"""Compare each job with its reference SQL on the provided, edge-case and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_reference_sql, get_physical_plan
from tillstream.jobs import JOBS
from tillstream.statements import has_statement

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
# These jobs are time-driven, so they emit rows even when the input is empty.
NEVER_EMPTY_JOBS = (
    "scrape_to_dashboard",
    "ingest_progress_metrics",
    "traffic_forecast",
)


@pytest.fixture(scope="module")
def outcome(spark, request):
    """Look up a job's rows and plan. Selected jobs run concurrently, as small jobs mostly wait."""

    def run_job(name, data_dir):
        result_df = JOBS[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = [
        item for item in request.session.items if "outcome" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, data): pool.submit(run_job, name, request.getfixturevalue(data))
            for name, data in cases
        }
        yield lambda name, data: futures[name, data].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["given_data", "odd_data", "empty_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcome, request, name, data):
    rows, plan = outcome(name, data)

    assert_same_rows(rows, run_reference_sql(request.getfixturevalue(data), name))
    assert rows.num_rows > 0 or data == "empty_data"
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize("data", ["empty_data"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(outcome, name, data):
    rows, _ = outcome(name, data)

    assert (rows.num_rows > 0) == (name in NEVER_EMPTY_JOBS)


def test_jobs_have_docstrings_and_require_only_spark_and_data_dir():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert inspect.getdoc(job)
