"""Tests that every job expressible in SQL returns the same rows as DuckDB on edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridlift.catalogue import discover_jobs
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons concurrently, since a single small job leaves most cores idle."""

    def compare_with_sql(job_name):
        assert_matches_sql(
            discover_jobs()[job_name](spark, awkward_dir), awkward_dir, job_name
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            job_name: pool.submit(compare_with_sql, job_name)
            for job_name in selected_jobs
        }


@pytest.mark.parametrize(
    "other",
    [[], [(1, 2.0)] * 2, [(1, 2.00001)], [(1, None)], [(1.0, 2.0)], [(1, 2.0, 3)]],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 2.0)], other)
