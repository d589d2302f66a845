"""Tests that every query with a SQL definition returns the same schema and rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shiftloom.queries.catalog import QUERIES
from shiftloom.queries.definitions import load_sql_definitions
from tests.support.datasets import assert_same_rows

DEFINITIONS = load_sql_definitions()


def run(name, dataset):
    return QUERIES[name](dataset.spark, str(dataset.path)).toArrow()


@pytest.fixture(scope="module")
def results(dataset, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [test for test in request.session.items if "results" in test.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run, name, dataset) for name in query_names}


def assert_matches_sql_definition(actual, name, dataset):
    expected = dataset.sql(DEFINITIONS[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(name, dataset, results):
    assert_matches_sql_definition(results[name].result(), name, dataset)


@pytest.mark.parametrize(
    "name",
    [
        "machine_runs",
        "machine_status_periods",
        "throttle_disruptions",
        "dispatch_best_rule",
    ],
)
def test_core_queries_match_sql_definitions_on_sample_tables(name, sample):
    assert_matches_sql_definition(run(name, sample), name, sample)
