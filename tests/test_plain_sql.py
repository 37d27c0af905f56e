"""Test that each job with a reference SQL statement returns exactly the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coursemart.jobs import discover_jobs
from coursemart.operators import skew
from coursemart.plain_sql import load_statements
from tests.support import LARGE_TABLE_SETTINGS, assert_matches_sql, settings

JOBS, SQL = discover_jobs(), load_statements()
SQL_JOB_NAMES = [name for name in JOBS if name in SQL]


@pytest.fixture(scope="module", params=["medium", "damaged", "empty"])
def comparisons(spark, request):
    """Compare jobs with their SQL concurrently on one dataset and return completed futures by job name.

    The damaged dataset exercises the large-table code paths: no broadcast joins and a low hot-key threshold.
    """
    folder = request.getfixturevalue(request.param)
    simulate_large = request.param == "damaged"

    def compare(name):
        assert_matches_sql(JOBS[name](spark, folder), folder, SQL[name])

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, LARGE_TABLE_SETTINGS if simulate_large else {}
    ):
        if simulate_large:
            patch.setattr(skew, "HOT_GROUP_ROWS", 30)
        with ThreadPoolExecutor(6) as pool:
            return {name: pool.submit(compare, name) for name in SQL_JOB_NAMES}


@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
