"""Each query with a SQL statement of its result returns exactly those rows."""

import pytest

from hourglass import jobs
from hourglass.expected_sql import PARTIAL_SQL, expected_sql
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("name", sorted(PARTIAL_SQL))
def test_query_matches_its_sql_without_clock_columns(spark, medium, name):
    (package, file), clock = PARTIAL_SQL[name]
    expected = duck(medium, expected_sql(package, file))
    assert_same_rows(getattr(jobs, name)(spark, medium).drop(*clock), expected)
