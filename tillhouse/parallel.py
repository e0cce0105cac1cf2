"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 6


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    Small jobs and straggler tasks leave most of a cluster idle, so other jobs can use the spare
    capacity. If an action fails, its exception is raised after all actions have finished.
    """
    with started(spark, *actions) as futures:
        return [future.result() for future in futures]


@contextmanager
def started(spark: SparkSession, *actions: Callable[[], Any]) -> Iterator[list[Future]]:
    """Run the actions in background threads, yield their futures, and wait for all on exit."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
