"""Utilities for limiting the memory and disk usage of corpus jobs. None of them affect results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.scratch import materialize_and_clean_up
from wakeline.sources import files

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_BYTES = 4 << 20
PARTITION_BYTES = 128 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Set an Arrow batch size limit suited to long texts, unless the session already configures one."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))


def compute_partition_count(spark: SparkSession, total_bytes: float) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed `PARTITION_BYTES`."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(total_bytes // PARTITION_BYTES) + 1,
    )


def resolve_arrow_uri(spark: SparkSession, path: str) -> str:
    """Resolve `path` as Spark does and return a PyArrow-compatible URI."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    uri = urlsplit(file_system.makeQualified(hadoop_path).toUri().toASCIIString())
    return uri._replace(scheme={"s3a": "s3"}.get(uri.scheme, uri.scheme)).geturl()


def run_in_steps(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a multi-step job, materialize its result, and clean up its intermediate tables and shuffle files."""
    limit_batch_bytes(spark)
    with shuffles_freed(spark):
        return materialize_and_clean_up(spark, job)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
