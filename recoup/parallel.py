"""Concurrent execution of independent job steps, so small steps do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps concurrently and return their results in argument order.

    Waits for every step to finish before raising the first error, if any.
    """
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
    return [future.result() for future in futures]
