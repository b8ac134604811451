"""Tests that streaming results are unaffected by batching, input order, duplicates and restarts."""

import random
from unittest import mock

import pytest

from repocensus import storage
from repocensus.jobs import discover_jobs
from repocensus.streaming.runner import Pace
from tests.brute_force import trees
from tests.helpers import assert_same_rows, run_sql, run_concurrently, write_tables

SOURCES = {
    "stream_latest_vuln_by_repo": "audit_records",
    "stream_daily_exposure": "audit_records",
    "stream_first_sightings": "audit_records",
    "stream_repo_metrics": "repo_archives",
    "stream_star_leaderboard": "search_pages",
    "stream_advisory_alerts": "advisory_updates",
}
JOBS_WITH_QUARANTINE = (
    "stream_latest_vuln_by_repo",
    "stream_repo_metrics",
    "stream_star_leaderboard",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def sittings(spark, awkward_tables, folder):
    """Run each stream three times, adding a third of its shuffled rows per run. The second run fails to commit."""

    def run_streams(select_batch, **other_tables):
        def run_stream(name):
            rows = awkward_tables[SOURCES[name]]
            batch_tables = {
                SOURCES[name]: select_batch(random.Random(1).sample(rows, len(rows)))
            }
            data_dir = write_tables(
                folder / name / "data", **other_tables | batch_tables
            )
            return discover_jobs()[name](
                spark, data_dir, folder / name / "out", Pace(files_per_batch=1)
            )

        return run_concurrently(run_stream, SOURCES)

    initial_runs = run_streams(lambda rows: rows[::3], **awkward_tables)
    with mock.patch.object(
        storage, "touch", side_effect=RuntimeError("stopped by the test")
    ):
        failed_runs = run_streams(lambda rows: rows[1::3])
    return initial_runs, failed_runs, run_streams(lambda rows: rows[2::3] + rows[::6])


@pytest.mark.parametrize("name", SOURCES)
def test_results_are_independent_of_batching_and_restarts(
    spark, awkward_dir, folder, sittings, name
):
    initial_run, failed_run, resumed_run = (runs[name] for runs in sittings)
    initial_run.result()
    with pytest.raises(Exception, match="stopped by the test"):
        failed_run.result()

    expected = (
        getattr(trees, name)(awkward_dir)
        if hasattr(trees, name)
        else run_sql(awkward_dir, name)
    )
    assert_same_rows(resumed_run.result(), expected)
    if name in JOBS_WITH_QUARANTINE:
        [quarantine_dir] = (folder / name / "out").glob("*_quarantine")
        assert (
            not spark.read.parquet(str(quarantine_dir))
            .filter("problem is not null")
            .isEmpty()
        )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
