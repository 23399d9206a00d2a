"""Tests that each job with an equivalent SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.jobs import JOBS, equivalent_sql
from tests.support import assert_same_table, run_sql

DATASETS = ("shop_tables", "odd_tables", "empty_tables")
MAX_CONCURRENT_JOBS = 6

FULL_SQL_BY_JOB = {
    name: sql for name, job in JOBS.items() if (sql := equivalent_sql(job))
}
# These queries omit columns that SQL cannot reproduce: surrogate keys and predictions.
PARTIAL_SQL_BY_JOB = {
    name: sql
    for name, job in JOBS.items()
    for suffix in ("_without_keys", "_observed")
    if (sql := equivalent_sql(job, suffix))
}
SQL_BY_JOB = FULL_SQL_BY_JOB | PARTIAL_SQL_BY_JOB


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one job on small data leaves most cores idle."""

    def run_job(name, source_dir):
        return JOBS[name](spark, str(source_dir)).toArrow()

    cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (name, dataset): pool.submit(run_job, name, request.getfixturevalue(dataset))
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_JOB)
@pytest.mark.parametrize("dataset", DATASETS)
def test_job_output_matches_equivalent_sql(request, results, dataset, name):
    expected = run_sql(SQL_BY_JOB[name], request.getfixturevalue(dataset))
    actual = results.pop((name, dataset)).result()
    assert_same_table(
        actual.select(expected.column_names) if name in PARTIAL_SQL_BY_JOB else actual,
        expected,
    )
