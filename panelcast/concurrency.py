"""Run independent Spark actions concurrently so that small stages can use otherwise idle executors."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Session config key and default value for the maximum number of concurrent actions.
PARALLEL_ACTIONS = ("spark.panelcast.parallelActions", "4")


def run_concurrently[Result](
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run the actions in a thread pool and return their results in input order.

    Each action inherits the caller's job group, scheduler pool and scratch scope. ``max_workers`` can lower the
    session's concurrency limit but not raise it.
    """
    session_limit = int(spark.conf.get(*PARALLEL_ACTIONS))
    with ThreadPoolExecutor(min(session_limit, max_workers or session_limit)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
