"""Check every query with a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from metricloom.plans.catalog import all_queries
from tests.support import assert_same_rows, collect_dicts, query_duckdb

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

WAREHOUSES = ["sample", "odd", "empty"]


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir, empty_dir):
    """Yield futures holding the Spark and DuckDB rows for each selected test case.

    Spark query planning dominates the runtime on small tables, so queries run concurrently.
    """
    warehouse_dirs = dict(zip(WAREHOUSES, [sample_dir, odd_dir, empty_dir]))

    def run_case(name, warehouse):
        warehouse_dir = warehouse_dirs[warehouse]
        return collect_dicts(QUERIES[name](spark, warehouse_dir)), query_duckdb(
            warehouse_dir, STATEMENTS[name]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["warehouse"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("warehouse", WAREHOUSES)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, name, warehouse):
    assert_same_rows(*results.pop((name, warehouse)).result())
