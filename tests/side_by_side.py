"""Helpers for running test queries concurrently, since queries on small tables mostly wait on Spark."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, SparkSession

from shoplore.queries import Query
from shoplore.runtime import run_concurrently


@contextmanager
def started(
    request: pytest.FixtureRequest, work: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit `work` for the `name` parameter of each selected test that uses the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    try:
        yield {
            name: pool.submit(work, name)
            for name in dict.fromkeys(item.callspec.params["name"] for item in tests)
        }
    finally:
        pool.shutdown(cancel_futures=True)


def run_queries(
    spark: SparkSession, *calls: tuple[Query, str]
) -> dict[tuple[Query, str], DataFrame]:
    """Run the (query, data directory) pairs concurrently and return the results keyed by pair."""
    return dict(
        zip(calls, run_concurrently(spark, lambda call: call[0](spark, call[1]), calls))
    )
