"""Check that every query with a plain SQL equivalent returns the same rows as that SQL."""

import pytest

from chartloom.catalog import QUERY_PACKAGES, discover_queries
from chartloom.plans.attempts import map_concurrently
from chartloom.session import settings_applied
from chartloom.sql import load_statements
from tests.compare import RESERIALIZED_JSON_COLUMNS, assert_same_rows, run_sql
from tests.conftest import NO_BROADCAST_SETTINGS

STATEMENTS = {
    name: sql
    for package in QUERY_PACKAGES
    for name, sql in load_statements(package).items()
}


@pytest.fixture(scope="module", params=["sample", "awkward rows without broadcasts"])
def scenario(request, data_root, awkward_dir):
    """Return the data directory and Spark settings for the scenario."""
    if request.param == "sample":
        return str(data_root / "sf0.001"), {}
    return awkward_dir, NO_BROADCAST_SETTINGS


@pytest.fixture(scope="module")
def results(spark, scenario):
    """Return each query's rows or error, run concurrently as small jobs leave most cores idle."""
    (data_dir, settings), queries = scenario, discover_queries()

    def run_query(name):
        return queries[name](spark, data_dir).toArrow()

    with settings_applied(spark, settings):
        return map_concurrently(spark, run_query, STATEMENTS)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(scenario, results, name):
    data_dir, _ = scenario
    expected = run_sql(STATEMENTS[name], data_dir)
    assert_same_rows(
        results[name].result(), expected, RESERIALIZED_JSON_COLUMNS.get(name, ())
    )
