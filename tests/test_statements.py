"""Tests that each job with a reference SQL query returns exactly that query's rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobloom.catalog import jobs
from tests.support.duck import STATEMENTS, run_statement
from tests.support.tables import assert_rows_equal

JOBS = jobs()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def assert_matches_sql(data_dir: str) -> None:
        result_df = JOBS[name](spark, data_dir)
        expected = run_statement(name, data_dir)
        assert data_dir == empty_dir or result_df.columns == list(expected[0])
        assert_rows_equal(result_df, expected)

    # Query planning dominates on tables this small, so run the three comparisons concurrently.
    with ThreadPoolExecutor() as pool:
        sample_future = pool.submit(assert_matches_sql, sample_dir)
        edge_case_future = pool.submit(assert_matches_sql, awkward_dir)
        empty_future = pool.submit(assert_matches_sql, empty_dir)
    sample_future.result()
    edge_case_future.result()
    empty_future.result()
