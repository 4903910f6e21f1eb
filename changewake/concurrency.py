"""Run independent Spark actions concurrently."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool, wait for all, and return their results or raise the first error.

    The actions inherit the caller's job group, so stopping a stream also cancels them.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
