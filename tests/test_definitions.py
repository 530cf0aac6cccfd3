"""Check that each query with a SQL definition returns exactly the same rows as that SQL."""

import pytest

from claimsflow.catalog import QUERIES
from claimsflow.definitions import definition, find_definition_files
from tests.comparison import assert_same_rows, run_queries, run_sql

QUERIES_WITH_DEFINITIONS = sorted(QUERIES.keys() & find_definition_files().keys())


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = {item.callspec.params["name"] for item in module_tests}
    return run_queries(
        spark, {name: QUERIES[name] for name in sorted(selected_names)}, data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(outcomes, data_dir, name):
    assert_same_rows(outcomes[name].result(), run_sql(definition(name), data_dir))
