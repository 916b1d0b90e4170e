"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_parallel(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run the actions concurrently and return their results, raising only after all have finished.

    Writing a small table leaves most of a cluster idle, so independent writes should overlap.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    # Each thread needs its own copy of the caller's job group and scratch scope.
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def map_parallel(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply ``action`` to each item concurrently and return the results."""
    return run_parallel(spark, *(partial(action, item) for item in items))
