"""Streaming jobs that monitor for missing claim objects and replication slot lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from wakeline.columns import MESSAGE_KEY
from wakeline.functions.table_names import EVENTS_TABLE
from wakeline.functions.times import to_micros
from wakeline.operators.claims import CLAIM_URI
from wakeline.operators.feed import get_feed_envelopes
from wakeline.operators.slots import (
    ALERT_ABOVE_BYTES,
    CLEAR_AT_BYTES,
    detect_lag_alerts,
    compute_sample_metrics,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import add_running_aggregates, next_non_null
from wakeline.sinks.batches import KeyedTable, StateTable
from wakeline.streaming.job import StreamJob
from wakeline.streaming.traffic import MAX_LATENESS


class ClaimArrivalStream(StreamJob):
    """Maintains `output/verdicts`, which classifies each new event's claim object as `ready`, `late` or `absent`.

    An object matches if it was stored between `earliest` before the event was published and `latest` after.
    A stream-stream join would pair every event with every version of a shared object. Instead, both are buffered
    on one timeline per URI, and a forward as-of match finds the first object from the start of each event's window.
    """

    _WAITER = ("claim_uri", "at_us", "is_object", *MESSAGE_KEY)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        earliest: timedelta = timedelta(hours=24),
        latest: timedelta = timedelta(hours=1),
        lateness: timedelta = MAX_LATENESS,
    ) -> None:
        super().__init__(spark, output)
        self._lead_us = to_micros(earliest)
        self._window_us = to_micros(earliest + latest)
        self._lateness_us = to_micros(lateness)
        event_schema = "source_id STRING, stream_seq BIGINT, claim_uri STRING"
        state_schema = (
            f"{event_schema}, at_us BIGINT, is_object BOOLEAN, found_us BIGINT"
        )
        verdict_schema = f"{event_schema}, stored_at TIMESTAMP, status STRING"
        self.waiting = StateTable(spark, f"{output}/waiting", state_schema)
        self.verdicts = KeyedTable(
            spark, f"{output}/verdicts", verdict_schema, MESSAGE_KEY, keep_history=False
        )

    def combine(self, messages: DataFrame, objects: DataFrame) -> DataFrame:
        """Union the broker feed and the object listing into the job's input stream."""
        inserts = get_feed_envelopes(messages, EVENTS_TABLE, claim_uri=CLAIM_URI).where(
            "op = 'insert'"
        )
        events = inserts.selectExpr(
            *MESSAGE_KEY,
            "claim_uri",
            f"unix_micros(published_at) - {self._lead_us} AS at_us",
            "false AS is_object",
        )
        stored_objects = objects.selectExpr(
            "uri AS claim_uri", "unix_micros(stored_at) AS at_us", "true AS is_object"
        )
        return events.unionByName(stored_objects, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous_state = self.waiting.latest(batch_id).withColumn("judged", lit(True))
        combined = batch.withColumn("judged", lit(False)).unionByName(
            previous_state, allowMissingColumns=True
        )
        state = materialize(
            aggregate(
                combined, self._WAITER, known_us="min(found_us)", judged="any(judged)"
            )
        )
        next_object = next_non_null(expr("if(is_object, at_us, NULL)"))
        timeline = add_running_aggregates(
            state,
            ["claim_uri"],
            ["at_us", "is_object", "stream_seq"],
            next_us=next_object,
        )
        match_time_sql = f"least(known_us, if(NOT is_object AND next_us <= at_us + {self._window_us}, next_us, NULL))"
        matched = materialize(timeline.withColumn("found_us", expr(match_time_sql)))

        verdicts = matched.where(
            "NOT is_object AND NOT (judged AND found_us <=> known_us)"
        ).selectExpr(
            *MESSAGE_KEY,
            "claim_uri",
            "timestamp_micros(found_us) AS stored_at",
            f"CASE WHEN found_us IS NULL THEN 'absent' WHEN found_us <= at_us + {self._lead_us} THEN 'ready' "
            "ELSE 'late' END AS status",
        )
        run_concurrently(
            self.spark,
            lambda: self.verdicts.upsert(verdicts, batch_id),
            lambda: self.waiting.write(self._still_matchable(matched), batch_id),
        )

    def result(self) -> DataFrame:
        return self.verdicts.read()

    def _still_matchable(self, state: DataFrame) -> DataFrame:
        """Evict state rows that the other stream can no longer match, even with the maximum allowed lateness."""
        max_event_us, max_object_us = (
            state.where(side_filter).selectExpr("max(at_us)").scalar()
            for side_filter in ("NOT is_object", "is_object")
        )
        lag_us = when(col("is_object"), max_event_us).otherwise(
            max_object_us - self._window_us
        ) - col("at_us")
        return state.where(coalesce(lag_us <= self._lateness_us, lit(True)))


class SlotAlertStream(StreamJob):
    """Maintains `output/alerts` from slot samples that arrive in time order per source."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        alert_above: int = ALERT_ABOVE_BYTES,
        clear_at: int = CLEAR_AT_BYTES,
    ) -> None:
        super().__init__(spark, output)
        self._thresholds = (alert_above, clear_at)
        self._clocks = StateTable(
            spark, f"{output}/clocks", "source_id STRING, seen_until TIMESTAMP"
        )
        schema = "source_id STRING, opened_at TIMESTAMP, cleared_at TIMESTAMP, samples BIGINT, peak_lag_bytes BIGINT"
        self.alerts = KeyedTable(
            spark,
            f"{output}/alerts",
            schema,
            ["source_id", "opened_at"],
            keep_history=False,
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        high_watermarks = self._clocks.latest(batch_id)
        new_samples = (
            compute_sample_metrics(batch)
            .join(high_watermarks, "source_id", "left")
            .where(
                "lag_bytes IS NOT NULL AND (seen_until IS NULL OR sampled_at > seen_until)"
            )
            .selectExpr("source_id", "sampled_at", "lag_bytes", "1L AS samples")
        )
        # Carry each open alert forward as a single row that aggregates all its samples so far.
        open_alerts = self.alerts.read(before=batch_id).where("cleared_at IS NULL")
        samples = materialize(
            new_samples.union(
                open_alerts.select(
                    "source_id", "opened_at", "peak_lag_bytes", "samples"
                )
            )
        )
        timestamps = samples.select("source_id", "sampled_at").union(high_watermarks)
        run_concurrently(
            self.spark,
            lambda: self.alerts.upsert(
                detect_lag_alerts(samples, *self._thresholds), batch_id
            ),
            lambda: self._clocks.write(
                aggregate(timestamps, ["source_id"], seen_until="max(sampled_at)"),
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
