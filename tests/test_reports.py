"""Every job with reference SQL gives the same rows as DuckDB on the small tables."""

import pytest

from tests.oracle import assert_same
from tripyard import jobs
from tripyard.sql import reference_sql

SQL = reference_sql()
SKIP_ON_ODD = set()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), SQL[name], sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), SQL[name], odd_dir)
