"""Tests that each job with a reference SQL query returns the same rows as that query."""

import pytest

from annals.crosscheck import build_check_sql
from annals.jobs import discover_jobs
from tests.compare import assert_matches_sql

JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if build_check_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, JOBS_WITH_REFERENCE_SQL[name], sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_shuffle_joins(
    spark, no_broadcast, odd_dir, name
):
    assert_matches_sql(spark, JOBS_WITH_REFERENCE_SQL[name], odd_dir)


@pytest.mark.parametrize("name", discover_jobs())
def test_handles_empty_tables(spark, empty_dir, name):
    grand_total_rows = 1 if name == "state_nature_rollup" else 0
    assert len(discover_jobs()[name](spark, empty_dir).collect()) == grand_total_rows
