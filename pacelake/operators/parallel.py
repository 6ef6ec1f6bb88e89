"""Increase parallelism when a single input or job is too small to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def repartition_across_cores(
    df: DataFrame, unique_key: str, source: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` to one partition per core, but only if its source has fewer partitions than cores.

    Spark sizes input partitions by compressed bytes, a poor estimate of the cost of parsing a message
    or writing a file for it. If ``df`` is not a plain scan, pass its underlying scan as ``source``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if source is None else source).rdd.getNumPartitions()
    return df.repartition(num_cores, unique_key) if num_partitions < num_cores else df


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent jobs concurrently to use cores that would be idle between stages.

    Returns results in submission order. If a job fails, its exception is raised after all jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
