"""Concurrent execution of independent Spark actions, so that small jobs share the cluster."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run each task in a Spark job group named after it, and return the completed futures.

    A failed task or cancelled job group does not affect the others. Tasks inherit the caller's
    scheduler pool and job tags, and their jobs are cancelled if the caller is interrupted.
    """
    sc = spark.sparkContext

    def run_in_job_group(name: str) -> object:
        sc.setJobGroup(name, name)
        return tasks[name]()

    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run,
                inheritable_thread_target(spark)(run_in_job_group),
                name,
            )
            for name in tasks
        }
        try:
            wait(futures.values())
        except KeyboardInterrupt:
            for name, future in futures.items():
                future.cancel()
                sc.cancelJobGroup(name)
            raise
    return futures
