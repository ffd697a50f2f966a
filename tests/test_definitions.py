"""Compare each query that has a reference SQL definition with DuckDB's result for that SQL."""

import importlib

import pytest

from tests.comparison import assert_matches_definition
from towerlake.definitions import has_definition

MODULES = [
    importlib.import_module(f"towerlake.{package}.queries")
    for package in (
        "plans",
        "quality",
        "monitoring",
        "analytics",
        "streaming",
        "models",
    )
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in vars(module).items()
    if getattr(query, "__module__", None) == module.__name__
    and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, hostile_snapshot, name):
    assert_matches_definition(
        QUERIES[name](spark, hostile_snapshot), name, hostile_snapshot
    )


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_captured_data(spark, snapshot, name):
    assert_matches_definition(QUERIES[name](spark, snapshot), name, snapshot)


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_snapshot, name):
    result_df = QUERIES[name](spark, empty_snapshot)
    if name in QUERIES_WITH_SQL:
        assert_matches_definition(result_df, name, empty_snapshot)
    else:
        assert result_df.collect() == []
