"""Increase parallelism by repartitioning small inputs and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wakeline.sources import files

MAX_CONCURRENT_JOBS = 8

SPLIT_BYTES = 128 * 1024 * 1024
"""The typical size of a Parquet row group, which is the smallest unit that a task can read."""

Result = TypeVar("Result")


def repartition_if_small(df: DataFrame, *unique_by: str) -> DataFrame:
    """Repartition `df` across all cores if its input files are too few and too small to use them all.

    Call this before expensive per-row work. Large tables are returned without a shuffle.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    inputs = [] if df.isStreaming else df.inputFiles()
    if (
        0 < len(inputs) < cores
        and sum(files.get_stored_bytes(spark, unquote(uri)) for uri in inputs)
        < cores * SPLIT_BYTES
    ):
        return df.repartition(cores, *unique_by)
    return df


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, waiting for all to finish before raising the first failure."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
