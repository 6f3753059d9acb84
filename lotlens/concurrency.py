"""Helpers for running independent Spark actions concurrently, so small jobs do not leave the cluster idle."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from functools import cache
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_as_completed(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_threads: int = 16,
) -> Iterator[tuple[int, Result]]:
    """Apply ``action`` to the items concurrently and yield ``(index, result)`` pairs in completion order."""
    pool = ThreadPoolExecutor(max_threads)
    try:
        future_to_index = {
            pool.submit(inheritable_thread_target(spark)(action), item): i
            for i, item in enumerate(items)
        }
        for future in as_completed(future_to_index):
            yield future_to_index[future], future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_threads: int = 16,
) -> list[Result]:
    """Apply ``action`` to the items concurrently and return the results in input order."""
    results = dict(map_as_completed(spark, action, items, max_threads))
    return [results[i] for i in range(len(results))]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize(action: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe wrapper that runs ``action`` once, on first use, and caches the result."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Result:
        with lock:
            return cached_action()

    return get_result
