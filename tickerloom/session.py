"""SparkSession setup and helpers that depend on the deployment environment."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow fact tables partitioned only by stock to join on stock and date without a reshuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Listing a few hundred directories on the driver is faster than one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
}

_PARTITION_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def build_session(app_name: str = "tickerloom") -> SparkSession:
    """Get or create a session, applying any recommended settings that spark-submit left unset."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for setting, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(setting, spark.conf.get(setting, value))
    return spark


def task_count(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, with a minimum of one task per core."""
    partition_counts = (
        int(spark.conf.get(setting, None) or 0) for setting in _PARTITION_SETTINGS
    )
    min_partitions = (
        1 if is_local_mode(spark) else int(spark.conf.get(_PARTITION_SETTINGS[0]))
    )
    return max(min_partitions, spark.sparkContext.defaultParallelism, *partition_counts)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
