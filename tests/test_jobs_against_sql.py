"""Tests that every job expressible in SQL returns the same rows as its reference query."""

import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.sweeps import LARGE_SCALE_CONF, submit_for_selected_tests
from wellpanel.cli import available_jobs
from wellpanel.statements import list_sql_jobs, load_job_sql

JOBS = available_jobs()


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return submit_for_selected_tests(
        request, lambda name: JOBS[name](spark, sample_dir).toArrow()
    )


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    session = spark.newSession()
    for key, value in LARGE_SCALE_CONF.items():
        session.conf.set(key, value)
    return submit_for_selected_tests(
        request, lambda name: JOBS[name](session, awkward_dir).toArrow()
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_sample_data(sample_results, sample_dir, name):
    assert_same_rows(
        sample_results[name].result(), run_sql(load_job_sql(name), sample_dir)
    )


@pytest.mark.parametrize("name", list_sql_jobs())
def test_job_matches_sql_on_edge_cases_with_chunked_groups_and_salted_joins(
    awkward_results, awkward_dir, name
):
    expected = run_sql(load_job_sql(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)
