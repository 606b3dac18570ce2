"""Check that every query with a SQL definition returns the same result as that SQL."""

from __future__ import annotations

import pytest

from gradelake.queries import all_queries, sql_definitions
from tests.support import assert_same_rows, database

SQL_DEFINITIONS = sql_definitions()


@pytest.mark.parametrize("variant", ["sample", "rough", "empty"])
@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, data_dirs, name, variant):
    expected = database(data_dirs[variant]).sql(SQL_DEFINITIONS[name])
    result = all_queries()[name](spark, data_dirs[variant])
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
