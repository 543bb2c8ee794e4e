"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def usable_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to every item using up to ``max_workers`` threads, and return the results in input order.

    The threads inherit the caller's scratch scope, job group and tags, so cancelling the caller cancels them too.
    """
    if len(items) <= 1 or max_workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers or len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
