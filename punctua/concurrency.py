"""Concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], object], at_once: int = 32
) -> list:
    """Run tasks in a thread pool and return their results in submission order.

    This lets one task's small stages use executors that another leaves idle. Each task inherits
    the caller's job group, scheduler pool and working tables. If any fail, the first error in
    submission order is raised after all tasks have finished.
    """
    if len(tasks) < 2:
        return [task() for task in tasks]
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(min(len(tasks), at_once)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
