"""Each query that SQL can state returns exactly that statement's columns and rows."""

import pytest

from tendertill.runtime import run_concurrently
from tests.sql_cases import SQL_CASES
from tests.support import SqlTables


@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_query_agrees_with_its_sql(spark, tables, odd_tables, query):
    def check(folder):
        SqlTables(folder).assert_matches(query(spark, folder), SQL_CASES[query])

    run_concurrently(spark, lambda: check(tables), lambda: check(odd_tables))
