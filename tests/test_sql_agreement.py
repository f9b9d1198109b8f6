"""Tests that each query with reference SQL returns the same rows as that SQL."""

import inspect

import pytest

from larkwood.cli import get_query_registry
from larkwood.session import session_settings
from tests import made_up
from tests.comparing import assert_matches_sql, run_queries

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in get_query_registry().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward-cramped", "empty"]
)
def outcomes(request, spark):
    if request.param == "sample":
        data_dir = request.getfixturevalue("sample_data") / "sf0.001"
    else:
        data_dir = request.getfixturevalue(f"{request.param.split('-')[0]}_tables")
    with session_settings(
        spark, made_up.LOW_LIMIT_SETTINGS if "cramped" in request.param else {}
    ):
        queries = {name: query for name, (query, _) in QUERIES_WITH_SQL.items()}
        return data_dir, run_queries(spark, queries, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(outcomes, name):
    data_dir, results = outcomes
    _, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(results[name].result(), sql, data_dir)
