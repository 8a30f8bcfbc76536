"""Check that each query with reference SQL returns the same rows as that SQL in DuckDB."""

from importlib import import_module

import pytest

from riskweir.cli import QUERIES
from tests.comparison import assert_same_rows, run_sql

SQL_QUERIES = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}

# Multi-batch queries take seconds regardless of input size, so each runs only once here.
BATCH_QUERY_NAMES = [
    name
    for name in SQL_QUERIES
    if not name.startswith(("stream_", "audit_incremental"))
]


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_matches_sql_on_edge_cases_with_skewed_keys_split(
    spark, odd_tables, as_if_large, name
):
    expected = run_sql(odd_tables, SQL_QUERIES[name])
    assert len(expected) > 0
    assert_same_rows(QUERIES[name](spark, odd_tables), expected)


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_same_rows(
        QUERIES[name](spark, small_tables), run_sql(small_tables, SQL_QUERIES[name])
    )


@pytest.mark.parametrize("name", BATCH_QUERY_NAMES)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    assert_same_rows(
        QUERIES[name](spark, empty_tables), run_sql(empty_tables, SQL_QUERIES[name])
    )
