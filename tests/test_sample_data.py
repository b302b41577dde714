"""Test every job that has a reference SQL query against that query's result in DuckDB."""

import pytest

from stockwright.plans.expected import load_expected_sql, list_sql_jobs
from stockwright.plans.registry import JOBS
from tests.support import assert_matches_sql, sample

parametrize_jobs = pytest.mark.parametrize("job", list_sql_jobs())


@pytest.mark.thorough
@parametrize_jobs
def test_job_matches_expected_sql_on_largest_sample(spark, job):
    input_dir = sample("sf0.1")
    assert (
        assert_matches_sql(
            JOBS[job](spark, input_dir), input_dir, load_expected_sql(job)
        )
        > 0
    )


@pytest.mark.thorough
@parametrize_jobs
def test_job_handles_empty_tables(spark, inputs, job):
    input_dir = inputs()
    assert_matches_sql(JOBS[job](spark, input_dir), input_dir, load_expected_sql(job))
