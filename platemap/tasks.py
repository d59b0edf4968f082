"""Parallelism helpers for workloads where Spark's size-based partitioning leaves cores idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_COSTLY_ROWS_PER_TASK = 500_000


def parallelism(spark: SparkSession) -> int:
    """Return the default parallelism: the task count a stage needs to use the whole cluster."""
    return spark.sparkContext.defaultParallelism


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate the task count for a compute-intensive stage with the given number of rows."""
    return max(parallelism(spark), rows // _COSTLY_ROWS_PER_TASK)


def repartition_for_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a small scan or checkpoint across all cores before compute-intensive work."""
    min_partitions = parallelism(rows.sparkSession)
    return (
        rows.repartition(min_partitions)
        if rows.rdd.getNumPartitions() < min_partitions
        else rows
    )


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
