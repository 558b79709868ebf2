"""Test that every job with a reference SQL query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tests.comparing import SQL_STATEMENTS, assert_same_rows, run_reference_sql
from tests.side_by_side import side_by_side
from tillsight.catalog import all_jobs
from tillsight.operators import skew

JOBS = all_jobs()

# The full refresh fits models and needs training data, so it is tested in a separate module.
JOB_NAMES = [name for name in SQL_STATEMENTS if name != "full_refresh"]


def run_selected_jobs(
    request, spark: SparkSession, data_dir: str
) -> Iterator[dict[str, Future]]:
    """Run the selected tests' jobs concurrently, since query planning dominates on small data."""
    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]

    def run_job(name: str):
        return JOBS[name](spark, data_dir).toArrow()

    job_names = [item.callspec.params["name"] for item in selected_tests]
    with side_by_side({name: partial(run_job, name) for name in job_names}) as futures:
        yield futures


@pytest.mark.parametrize("name", JOB_NAMES)
class TestSampleShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def sample_results(request, spark, small_dir):
        yield from run_selected_jobs(request, spark, small_dir)

    def test_matches_reference_sql(self, name, sample_results, small_dir):
        assert_same_rows(
            sample_results[name].result(), run_reference_sql(name, small_dir)
        )


@pytest.mark.parametrize("name", JOB_NAMES)
class TestAwkwardShopWithoutBroadcasts:
    @pytest.fixture(scope="class")
    @staticmethod
    def awkward_results(request, spread_spark, awkward_dir):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "BROADCAST_ROWS", 0)
            yield from run_selected_jobs(request, spread_spark, awkward_dir)

    def test_matches_reference_sql(self, name, awkward_results, awkward_dir):
        assert_same_rows(
            awkward_results[name].result(), run_reference_sql(name, awkward_dir)
        )


@pytest.mark.parametrize("name", JOB_NAMES)
class TestEmptyShop:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty_results(request, spark, empty_dir):
        yield from run_selected_jobs(request, spark, empty_dir)

    def test_matches_reference_sql(self, name, empty_results, empty_dir):
        assert_same_rows(
            empty_results[name].result(), run_reference_sql(name, empty_dir)
        )


def test_every_sql_statement_has_a_registered_job():
    assert set(SQL_STATEMENTS) <= set(JOBS)
