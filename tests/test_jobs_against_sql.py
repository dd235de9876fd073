"""Compare every job that has a reference SQL query with its DuckDB result."""

import pytest

from haulcast.check_sql import load_sql_sources
from haulcast.jobs import all_jobs
from tests.support import as_if_huge, assert_same_rows, run_reference_sql, run_jobs

JOBS = [name for name in all_jobs() if name in load_sql_sources()]


@pytest.fixture(scope="module")
def on_sample(spark, sample_dir):
    return run_jobs(spark, sample_dir, JOBS)


@pytest.fixture(scope="module")
def on_rough_tables(spark, rough_dir):
    with as_if_huge(spark):
        return run_jobs(spark, rough_dir, JOBS)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_on_sample_data(job, on_sample, sample_dir):
    assert_same_rows(on_sample(job), run_reference_sql(job, sample_dir))


@pytest.mark.parametrize("job", JOBS)
def test_large_data_paths_match_sql_on_dirty_skewed_tables(
    job, on_rough_tables, rough_dir
):
    expected = run_reference_sql(job, rough_dir)
    assert expected.num_rows
    assert_same_rows(on_rough_tables(job), expected)
