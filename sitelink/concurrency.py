"""Submit independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    Each thread inherits the caller's job group, so cancelling the caller's jobs cancels these too.
    """

    def run_with_active_session(action: Callable[[], Result]) -> Result:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return action()

    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_with_active_session),
                action,
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
