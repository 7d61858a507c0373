"""Run many small queries concurrently, since running them sequentially would leave most cores idle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tickloom.plans.catalog import QUERIES
from tickloom.session import settings

_MAX_CONCURRENT_QUERIES = 5


@contextmanager
def sweep(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    chosen: Mapping[str, str] | None = None,
    call: Callable = operator.call,
) -> Iterator[dict[str, Future[pa.Table]]]:
    """Submit the queries needed by the calling fixture and yield their futures, keyed by query name.

    Query names come from the ``name`` parameter of the selected tests that use the fixture. Each query is run by
    `call` in its own session with the `chosen` config overrides. A query's exception is raised in the test that
    reads its result.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    query_names = [item.callspec.params["name"] for item in dependent_tests]
    # Start the Py4J callback server up front so streaming queries don't race to start it.
    ensure_callback_server_started(spark.sparkContext._gateway)

    def run_query(name: str) -> pa.Table:
        session = spark.newSession()
        with settings(session, chosen or {}):
            return call(QUERIES[name], session, data_dir).toArrow()

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run_query, name) for name in query_names}
    finally:
        pool.shutdown(cancel_futures=True)
