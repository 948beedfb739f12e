"""Tests that each job with a reference SQL query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from quayside import jobs
from tests.compare import assert_same_rows, collect_dicts, run_duckdb_query

JOB_MODULES = [
    import_module(f"{jobs.__name__}.{module_info.name}")
    for module_info in iter_modules(jobs.__path__)
]
SQL_BY_JOB = {
    getattr(module, name.removesuffix("_SQL").lower()): query
    for module in JOB_MODULES
    for name, query in vars(module).items()
    if name.endswith("_SQL")
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a mapping of each selected job to a future for its rows.

    Jobs run concurrently because a single small job leaves most cores idle.
    """

    def run_job(job) -> list[dict]:
        return collect_dicts(job(spark, data_dir))

    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(results, data_dir, job):
    assert_same_rows(results[job].result(), run_duckdb_query(SQL_BY_JOB[job], data_dir))
