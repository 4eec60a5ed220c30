"""Fixtures that run a test module's queries concurrently, since small queries mostly wait on Spark."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tillwise.queries.catalog import named_queries


@pytest.fixture(scope="module")
def started(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[str, Future]]:
    """Submit queries for the module's selected tests that use `result`; yield futures by node ID."""

    def run_query(name: str, folder: str) -> pa.Table:
        return named_queries()[name](spark, folder).toArrow()

    def get_query_args(test: pytest.Function) -> tuple[str, str]:
        (name,) = test.get_closest_marker("query").args
        return name, request.getfixturevalue(test.callspec.params["dataset"])

    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            test.nodeid: pool.submit(run_query, *get_query_args(test))
            for test in tests
            if "result" in test.fixturenames
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(
    started: dict[str, Future], dataset: str, request: pytest.FixtureRequest
) -> pa.Table:
    """Return the result of the query named in the test's ``query`` marker, run on its dataset."""
    return started[request.node.nodeid].result()
