"""Submit independent Spark jobs concurrently and broadcast values to their tasks."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, threads: int
) -> list:
    """Map ``func`` over items, running their Spark jobs concurrently in the caller's job group."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value with its class definitions, since executors may not have this package."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC to free finished writes' shuffle files before Spark's half-hourly GC."""
    spark._jvm.System.gc()
