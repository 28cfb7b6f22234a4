"""Run independent Spark actions concurrently.

This keeps executors busy while an action's last tasks finish, and overlaps its query planning with
the execution of other actions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a ``submit(action, *args)`` function and wait for all submitted actions on exit.

    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[..., Any], *args: Any) -> Future:
            return pool.submit(inheritable_thread_target(spark)(action), *args)

        yield submit


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions to completion, then return their results in order or raise the first error."""
    with background(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


class LazyResult:
    """A lazy value computed by the first calling thread while others block. Errors are not cached."""

    def __init__(self):
        self._lock = Lock()
        self._is_done = False
        self._result = None

    def result(self, action: Callable[[], Any]) -> Any:
        with self._lock:
            if not self._is_done:
                self._result, self._is_done = action(), True
            return self._result
