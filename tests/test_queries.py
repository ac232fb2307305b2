"""Tests that every query with reference SQL matches that SQL and its declared columns."""

import inspect

import pytest
from linkloom.queries.catalog import all_queries
from tests.support import assert_matches_sql

WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "sql"), WITH_SQL)
def test_query_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, awkward_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
