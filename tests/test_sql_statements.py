"""Tests that each job with a reference SQL query returns exactly the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbwatch.definitions import list_sql_definitions
from kerbwatch.jobs import discover_jobs
from tests.support import assert_same_table, run_reference_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_sql_definitions()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def results(spark, request) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected test cases concurrently, since a single job leaves most cores idle."""

    def run_job(name: str, input_dir: str) -> pa.Table:
        return JOBS[name](spark, input_dir).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["town", "odd_town", "empty_town"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, request, name, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert expected.num_rows > 0 or tables == "empty_town"
    assert_same_table(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_town"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_handles_empty_input(results, name, tables):
    has_row_per_peak_period = name == "bootstrap_delay_gap"
    assert results[name, tables].result().num_rows == (
        2 if has_row_per_peak_period else 0
    )
