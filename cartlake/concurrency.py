"""Submit independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_ACTIONS = 8


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` concurrently to a few items, such as tables, and return the results in order.

    Overlapping the jobs keeps the cluster busy while one table's last tasks finish. Actions inherit
    the caller's job group. If one fails, its exception is raised after the others complete.
    """
    with ThreadPoolExecutor(MAX_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently[R](spark: SparkSession, *actions: Callable[[], R]) -> list[R]:
    """Run zero-argument actions with ``map_concurrently`` and return the results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
