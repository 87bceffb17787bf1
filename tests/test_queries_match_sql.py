"""Run every query on sample, edge-case and empty tables, and compare it with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF, assert_rows, run_reference_sql, settings
from townsift.queries import all_queries
from townsift.queries.statements import has_statement


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(tables, data_root, odd_dir, empty_dir):
    return {"given": data_root / "sf0.01", "odd": odd_dir, "empty": empty_dir}[tables]


@pytest.fixture(scope="module")
def results(request, spark, tables, data_dir):
    """Submit the selected queries concurrently, since running them serially on small data leaves most cores idle."""
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [case["name"] for case in cases if case["tables"] == tables]

    def run_query(name):
        return all_queries()[name](spark, str(data_dir)).toArrow()

    with settings(
        spark, LARGE_DATA_CONF if tables == "odd" else {}
    ), ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", all_queries())
def test_query_runs_and_matches_reference_sql(results, tables, data_dir, name):
    actual = results[name].result()
    assert actual.num_rows > 0 or tables == "empty"
    if has_statement(name):
        expected = run_reference_sql(data_dir, name)
        assert actual.column_names == expected.column_names
        assert_rows(actual, expected)
