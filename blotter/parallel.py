"""Improve cluster utilization by running actions concurrently and repartitioning small scans."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 16
# Above this many tasks per input split, partitions are too small to justify the task overhead.
_MAX_TASKS_PER_SPLIT = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all before raising any error.

    The actions inherit the caller's job group, so stopping a stream also cancels them.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def suggest_partition_count(df: DataFrame) -> int | None:
    """Return a partition count for a scan that would leave most cores idle, otherwise None."""
    num_splits = df.rdd.getNumPartitions()
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT)
        if 0 < 2 * num_splits <= num_cores
        else None
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan before expensive per-row work. Large scans are returned unchanged."""
    num_partitions = suggest_partition_count(df)
    return df.repartition(num_partitions) if num_partitions else df
