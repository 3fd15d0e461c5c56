"""Tests that each job with an equivalent SQL query returns the same rows, columns and types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwise.cli import discover_jobs
from shelfwise.equivalents import get_equivalent_queries
from tests.support import assert_matches_sql, session_settings

SCENARIOS = {
    "sample tables": ("sample_dir", {}),
    "awkward rows, salted joins": (
        "awkward_dir",
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    ),
    "empty tables": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(spark, request):
    """Return a comparison future per job. Query planning dominates small jobs, so they run concurrently."""
    fixture_name, settings = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)

    def compare_with_sql(job):
        assert_matches_sql(discover_jobs()[job](spark, data_dir), job, data_dir)

    with session_settings(spark, settings), ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(compare_with_sql, job) for job in get_equivalent_queries()
        }


@pytest.mark.parametrize("job", get_equivalent_queries())
def test_job_matches_equivalent_sql(comparisons, job):
    comparisons[job].result()
