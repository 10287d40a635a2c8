"""Test that each query with a reference SQL file matches that file's DuckDB output."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flowlens.catalog import find_queries, find_sql_files
from tests.support import assert_matches_sql

QUERIES = find_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons in a thread pool, since small queries leave most cores idle."""

    def check_query(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, name)

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for item in selected_tests:
        name, dataset = item.callspec.params["name"], item.callspec.params["tables"]
        futures[name, dataset] = pool.submit(
            check_query, name, request.getfixturevalue(f"{dataset}_dir")
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & find_sql_files().keys()))
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
