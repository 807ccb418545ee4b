"""Check that each job with a reference SQL query returns the same rows as that query."""

import pytest

from rxtract.plans import jobs
from rxtract.plans.sql import load_statements
from rxtract.session import map_concurrently
from tests.support import assert_same_rows, run_duckdb_sql

JOBS, STATEMENTS = jobs(), load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, sample_data, awkward_data, empty_data, name):
    def assert_matches_sql(data_dir):
        try:
            assert_same_rows(
                JOBS[name](spark, data_dir), run_duckdb_sql(STATEMENTS[name], data_dir)
            )
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    map_concurrently(spark, assert_matches_sql, [sample_data, awkward_data, empty_data])
