"""Test that every query with a reference SQL statement returns exactly the same result."""

import pytest

from billflow.queries import get_named_queries
from billflow.queries.sql import render_sql, list_sql_queries
from tests.helpers import assert_same_rows, connect_duckdb, to_tuples

# Together, these queries cover every join whose strategy depends on input size.
SIZE_DEPENDENT = [
    "check_integrity",
    "correct_and_summarize",
    "ingest_bills",
    "masking_leak_audit",
    "rule_usage",
    "statement_chains",
]


def check(actual, query_name, data_dir):
    connection = connect_duckdb(data_dir)
    expected = connection.sql(render_sql(query_name)).to_arrow_table()
    assert expected.num_rows, "the tables give this query nothing to show"
    assert actual.schema.names == expected.schema.names
    assert connection.from_arrow(actual).types == connection.from_arrow(expected).types
    assert_same_rows(actual, to_tuples(expected))


@pytest.mark.parametrize(
    "name",
    [pytest.param(name, marks=pytest.mark.query(name)) for name in list_sql_queries()],
)
def test_query_matches_reference_sql(result, name, data_dir):
    check(result, name, data_dir)


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, name, awkward_dir, as_if_large
):
    check(get_named_queries()[name](spark, awkward_dir).toArrow(), name, awkward_dir)
