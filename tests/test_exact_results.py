"""Test every job with an exact result against its SQL or plain Python reference implementation."""

import pytest

from repocensus import restatements
from repocensus.jobs import discover_jobs
from tests.brute_force import results, trees
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    settings,
    run_concurrently,
)

JOBS = discover_jobs()
SQL_REFERENCE_JOBS = sorted(set(JOBS) & set(restatements.list_query_names()))
PYTHON_REFERENCES = {
    name: getattr(module, name)
    for module in (trees, results)
    for name in JOBS
    if hasattr(module, name)
}


@pytest.fixture(scope="session")
def outcomes(spark, data_set, data_dir):
    with settings(spark, LARGE_DATA_CONF if data_set == "awkward" else {}):
        return run_concurrently(
            lambda name: JOBS[name](spark, data_dir).toArrow(),
            [*SQL_REFERENCE_JOBS, *PYTHON_REFERENCES],
        )


@pytest.mark.parametrize("name", SQL_REFERENCE_JOBS)
def test_job_matches_sql_reference(outcomes, data_dir, name):
    actual = outcomes[name].result()
    expected = run_sql(data_dir, name)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", PYTHON_REFERENCES)
def test_job_matches_python_reference(outcomes, data_dir, name):
    assert_same_rows(outcomes[name].result(), PYTHON_REFERENCES[name](data_dir))
