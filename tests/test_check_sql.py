"""Every job that has cross-check SQL returns the same bag of rows as the SQL, on the smallest tables."""

import pytest

from dropwatch import jobs
from dropwatch.sql_checks import all_check_sql
from tests.oracle import diff, duck

SQL = all_check_sql()


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_check_sql(spark, small_dir, con, name):
    result = diff(getattr(jobs, name)(spark, small_dir), con, SQL[name])
    assert result is None, result
