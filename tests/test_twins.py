"""Test that each query matches its reference SQL implementation, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eventfold.registry import discover_queries
from eventfold.twins import get_reference_sql
from tests.helpers import assert_same_rows, run_sql

QUERIES = [query for query in discover_queries().values() if get_reference_sql(query)]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, since small jobs spend most of their time idle."""

    def run_query(query, folder):
        return query(spark, folders[folder]).toArrow()

    selected_tests = request.session.items
    cases = [
        item.callspec.params for item in selected_tests if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["folder"]): pool.submit(run_query, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["awkward", "sf0.001"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(results, folders, query, folder):
    expected = run_sql(folders[folder], get_reference_sql(query))
    assert expected.num_rows > 0
    assert_same_rows(results[query, folder].result(), expected)
