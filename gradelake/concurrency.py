"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Sized for the largest fan-out (3 tree depths x 3 folds); additional tasks are queued.
MAX_THREADS = 9

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the tasks in a thread pool and return their results in submission order.

    The threads inherit the caller's job group, so cancelling the group also cancels their jobs.
    If any tasks fail, the first error in submission order is raised after all tasks finish.
    """
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [pool.submit(with_job_group(task)) for task in tasks]
    return [future.result() for future in futures]
