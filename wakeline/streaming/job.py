"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wakeline.plans.scratch import scratch_scope
from wakeline.sources import files

ARROW_BATCH_BYTES = 2 * 1024 * 1024
"""Maximum size of an Arrow batch sent to a Python worker, unless the session configures its own."""

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_POLL_SECONDS = 0.2
_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and results under `output`.

    No state is kept in memory between batches, so a new instance on the same directory resumes where
    the previous one stopped or crashed. Spark then retries the unfinished batch with the same batch id.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output
        self._failure: Exception | None = None
        self._query: StreamingQuery | None = None
        self._last_begun: int | None = None
        self._is_stopping = False
        self._beginning = threading.Lock()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the prepared stream. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of its last completed batch."""

    def conclude(self) -> None:
        """Finalize a run after its query has stopped cleanly, raising any errors deferred to keep it running."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        max_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. `1 minute`), or with `availableNow` if none is given.

        `max_partitions` caps the session's shuffle partitions for this query. Operator state is committed
        per partition in every batch, and adaptive query execution cannot coalesce those partitions.
        """
        self._query, self._last_begun, self._is_stopping = None, None, False
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(self._process_in_scope)
        )
        with _override_session_conf(self.spark, max_partitions):
            self._query = writer.start()
        return self._query

    def drain(self, stream: DataFrame, max_partitions: int | None = None) -> None:
        """Process all available data and stop cleanly. If a batch fails, re-raise its original exception."""
        self._failure = None
        try:
            self.start(stream, max_partitions=max_partitions).awaitTermination()
        except StreamingQueryException as query_error:
            if self._failure is None:
                raise
            raise self._failure from query_error
        self.conclude()

    def request_stop(self) -> None:
        """Prevent new batches from starting. The query then idles until `stop` terminates it."""
        with self._beginning:
            self._is_stopping = True

    def stop(self, query: StreamingQuery) -> None:
        """Stop a running query gracefully: wait for the in-flight batch to commit without starting another."""
        self.request_stop()
        commit_path = f"{self.output}/checkpoint/commits/{self._last_begun}"
        while (
            self._last_begun is not None
            and query.isActive
            and not files.exists(self.spark, commit_path)
        ):
            query.awaitTermination(timeout=_POLL_SECONDS)
        query.stop()
        query.awaitTermination()

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with self._beginning:
            can_start = not self._is_stopping
            if can_start:
                self._last_begun = batch_id
        if not can_start:
            # Block until the query stops, since returning would commit an unprocessed batch.
            while self._query is None or self._query.isActive:
                time.sleep(_POLL_SECONDS)
            _raise_interruption(self.spark)
        try:
            with scratch_scope(self.spark):
                self.process(batch, batch_id)
        except Exception as error:
            self._failure = error
            raise


def _raise_interruption(spark: SparkSession) -> None:
    """Abort a stopped query's batch with a JVM interrupt, the only exception Spark does not treat as a failure."""
    try:
        spark._jvm.Thread.currentThread().interrupt()
        spark._jvm.Thread.sleep(1000)
    except Py4JJavaError as interrupt_error:
        # Spark detects interrupts by pattern matching on the message, which overflows the stack on a long trace.
        empty_stack_trace = spark.sparkContext._gateway.new_array(
            spark._jvm.StackTraceElement, 0
        )
        interrupt_error.java_exception.setStackTrace(empty_stack_trace)
        raise
    raise InterruptedError("the query was stopped before this batch began")


@contextmanager
def _override_session_conf(
    spark: SparkSession, max_partitions: int | None
) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can be restored right after."""
    with _query_start_lock:
        overrides = {
            _ARROW_BATCH_BYTES_CONF: spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
            or ARROW_BATCH_BYTES
        }
        if max_partitions is not None and max_partitions < int(
            spark.conf.get(_SHUFFLE_PARTITIONS_CONF)
        ):
            overrides[_SHUFFLE_PARTITIONS_CONF] = max_partitions
        original_conf = {name: spark.conf.get(name, None) for name in overrides}
        try:
            for name, value in overrides.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, original_value in original_conf.items():
                if original_value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)
