"""Check that each job matches its reference SQL, if it has any, and handles empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from policylake.catalog import jobs, load_sql_statements
from tests.support.compare import assert_matches_sql
from tests.support.tables import LARGE_DATASET_CONFIG

JOBS = jobs()
SQL_JOB_NAMES = list(load_sql_statements())


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future per selected case. Run concurrently, as one small job leaves most cores idle."""

    def run_job(tables, name):
        session = spark.newSession()
        for key, value in (LARGE_DATASET_CONFIG if tables == "awkward" else {}).items():
            session.conf.set(key, value)
        return JOBS[name](session, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["tables"], case["name"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(results, folders, tables, name):
    assert_matches_sql(results[tables, name].result(), name, folders[tables])


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in SQL_JOB_NAMES])
def test_job_without_reference_sql_handles_empty_input(results, tables, name):
    expected_row_count = 3 * (name == "compact_store")
    assert len(results[tables, name].result()) == expected_row_count
