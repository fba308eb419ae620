"""Streaming jobs on the live feed that use a watermark to bound their state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wakeline.columns import MESSAGE_KEY
from wakeline.operators.changes import DEDUP_KEY
from wakeline.operators.envelopes import ROW_DIGEST
from wakeline.operators.feed import (
    ENVELOPE,
    KEYLESS_ROW_JSON,
    get_feed_envelopes,
    parse_payloads,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.thinning import deduplicate_within_batches
from wakeline.sinks.batches import BatchLog, KeyedTable
from wakeline.streaming.job import StreamJob

MAX_LATENESS = timedelta(hours=48)
"""Maximum time a row may lag behind the latest event time seen in its stream."""


class DedupeStream(StreamJob):
    """Deduplicates changes and appends them to `output/changes`, retaining state only for `horizon`."""

    def __init__(
        self, spark: SparkSession, output: str, horizon: timedelta = MAX_LATENESS
    ) -> None:
        super().__init__(spark, output)
        self._horizon = horizon
        schema = (
            "source_id STRING, schema_name STRING, table_name STRING, lsn BIGINT, op STRING, row_identity STRING, "
            "stream_seq BIGINT, payload STRING"
        )
        self.changes = BatchLog(spark, f"{output}/changes", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        envelopes_df = get_feed_envelopes(
            stream_df, row_json=KEYLESS_ROW_JSON
        ).withColumn("row_digest", expr(ROW_DIGEST))
        changes_df = envelopes_df.selectExpr(
            *DEDUP_KEY,
            "coalesce(row_key, row_json) AS row_identity",
            "stream_seq",
            "payload",
            "published_at",
        )
        return _deduplicate_within_watermark(changes_df, DEDUP_KEY, self._horizon)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.changes.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.changes.read().drop("batch_id")


class RateStream(StreamJob):
    """Upserts message and byte counts per source, subject and sliding window (even if open) into `output/rates`."""

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: str = "1 hour",
        slide: str = "15 minutes",
        lateness: timedelta = MAX_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._window = window
        self._slide = slide
        self._lateness = lateness
        schema = (
            "source_id STRING, subject STRING, window_start TIMESTAMP, messages BIGINT, inserts BIGINT, "
            "updates BIGINT, deletes BIGINT, payload_bytes BIGINT"
        )
        key_columns = ["source_id", "subject", "window_start"]
        self.rates = KeyedTable(
            spark, f"{output}/rates", schema, key_columns, keep_history=False
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = parse_payloads(stream_df).selectExpr(
            *MESSAGE_KEY,
            "subject",
            "published_at",
            f"if(message_type = '{ENVELOPE}', op, NULL) AS op",
            "coalesce(octet_length(payload), 0) AS size",
        )
        windowed_df = aggregate(
            _deduplicate_within_watermark(messages_df, MESSAGE_KEY, self._lateness),
            [
                "source_id",
                "subject",
                F.window("published_at", self._window, self._slide),
            ],
            messages="count(*)",
            inserts="count_if(op = 'insert')",
            updates="count_if(op = 'update')",
            deletes="count_if(op = 'delete')",
            payload_bytes="sum(size)",
        )
        return windowed_df.withColumn("window_start", col("window.start"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rates.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()


def _deduplicate_within_watermark(
    df: DataFrame, keys: Sequence[str], lateness: timedelta
) -> DataFrame:
    # Spark drops rows that fall exactly on the watermark, so add one second to the delay.
    delay = f"{lateness // timedelta(seconds=1) + 1} seconds"
    return (
        deduplicate_within_batches(df, keys)
        .withWatermark("published_at", delay)
        .dropDuplicatesWithinWatermark(list(keys))
    )
