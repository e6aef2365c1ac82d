"""Test every query that has a SQL equivalent against it on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from basketlens.plans import (
    customers_sql,
    feeds_sql,
    lines_sql,
    sales_sql,
    segments_sql,
    uploads_sql,
)
from basketlens.plans.catalog import discover_queries
from tests.support import CLUSTER_LIKE_CONF, assert_matches_sql, session_settings

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        lines_sql,
        customers_sql,
        sales_sql,
        segments_sql,
        uploads_sql,
        feeds_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
}
SPARK_CONF_BY_DATASET = {
    "sample_dir": {},
    "awkward_dir": CLUSTER_LIKE_CONF,
    "empty_dir": {},
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_DATASET)
def started(request, spark):
    """Yield a data directory and a future for each selected query.

    The queries run concurrently because each spends most of its time waiting.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = [
        test for test in request.session.items if "started" in test.fixturenames
    ]
    test_params = [test.callspec.params for test in selected_tests]
    query_names = [
        params["name"] for params in test_params if params["started"] == request.param
    ]
    with session_settings(
        spark, SPARK_CONF_BY_DATASET[request.param]
    ), ThreadPoolExecutor(6) as pool:
        yield data_dir, {
            name: pool.submit(QUERIES[name], spark, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(started, name):
    data_dir, futures = started
    assert_matches_sql(futures[name].result(), SQL_STATEMENTS[name], data_dir)
