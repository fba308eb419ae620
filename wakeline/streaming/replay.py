"""Replay a stored table through a streaming job, to backfill its tables or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame

from wakeline.sources import files
from wakeline.sources.inbox import Inbox
from wakeline.sources.tables import Table
from wakeline.streaming.job import StreamJob

MIN_BATCHES = 3
STORED_BYTES_PER_BATCH = 64 * 1024**3
STORED_BYTES_PER_PARTITION = 16 * 1024 * 1024


def build_range_predicates(
    df: DataFrame, order_by: str, num_batches: int = MIN_BATCHES
) -> list[str]:
    """Build SQL predicates that split all values of the integer `order_by` into ranges with similar row counts."""
    quantiles_sql = ", ".join(
        f"{batch_number}D / {num_batches}" for batch_number in range(1, num_batches + 1)
    )
    boundaries = (
        df.selectExpr(
            f"percentile_approx({order_by}, array({quantiles_sql}), {32 * num_batches})"
        ).first()[0]
        or []
    )
    boundary_predicates = [
        "true",
        *(f"{order_by} > {boundary}L" for boundary in boundaries[:-1]),
        "false",
    ]
    return [
        f"{above_lower} AND NOT {above_upper}"
        for above_lower, above_upper in pairwise(boundary_predicates)
    ]


def replay(
    job: StreamJob,
    table: Table,
    data_dir: str,
    order_by: str,
    after_batch: Callable[[int], None] | None = None,
) -> DataFrame:
    """Stream a table through `job` in ascending `order_by` ranges, restarting after each batch, and return the result.

    `after_batch` is called with the number of remaining batches while the job is stopped.
    """
    spark = job.spark
    inbox = Inbox(job.spark, table, job.output)
    df = table.load(spark, data_dir)
    stored_bytes = files.get_stored_bytes(spark, table.path_in(data_dir))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        stored_bytes // STORED_BYTES_PER_PARTITION,
    )
    predicates = build_range_predicates(
        df, order_by, max(MIN_BATCHES, stored_bytes // STORED_BYTES_PER_BATCH)
    )
    for batch_number, predicate in enumerate(predicates, 1):
        job.drain(inbox.land(df.where(predicate)), max_partitions=num_partitions)
        if after_batch:
            after_batch(len(predicates) - batch_number)
    return job.result()
