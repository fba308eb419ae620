"""Connector queries: enforcing size limits, routing, storing and publishing messages, and tracking progress."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import LOCATION_COLUMNS
from wakeline.jobs import publishing, recovery, replication, retention
from wakeline.operators import metrics, progress
from wakeline.operators.envelopes import decode_capture
from wakeline.operators.gate import DEAD_LETTER, apply_size_gate
from wakeline.operators.ledger import IS_SENT, MESSAGE_COLUMNS, Ledger
from wakeline.operators.settings import (
    DEFAULT_LIMIT_BYTES,
    broker_settings,
    resolve_settings,
    get_broker_sources,
    uniform_settings,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import scratch_scope
from wakeline.queries.defaults import DEFAULT_MOMENT, resolve_output_folder
from wakeline.sinks.stand_ins import flaky_broker
from wakeline.sinks.subject_store import STORED_COLUMNS
from wakeline.sinks.text_log import TextLog
from wakeline.sources.tables import CONNECTORS, WAL_EVENTS
from wakeline.streaming import drills

DEFAULT_CUTOFF = datetime(2025, 9, 5, tzinfo=UTC)


def run_connectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run every connector: validate its settings, replicate to its sink and report its final status.

    Returns one row per connector, with its sink, status, envelopes delivered, notices sent, failed runs and
    applied LSN.
    """
    capture_path = WAL_EVENTS.path_in(data_dir)
    connectors_path = CONNECTORS.path_in(data_dir)
    return replication.run_connectors(
        spark, capture_path, connectors_path, resolve_output_folder(spark, output)
    )


def replicate_to_broker(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the broker sources' messages by subject, with size limits, dead-lettering and progress tracking.

    This is the main job. Returns one row per stored message: a published envelope on its own subject, or a notice
    on the dead-letter subject. Replays are stored too, since delivery is at least once.
    """
    with scratch_scope(spark):
        store = replication.replicate(
            *_load_broker_inputs(spark, data_dir), resolve_output_folder(spark, output)
        ).store
    return store.read().select(*STORED_COLUMNS)


def replicate_to_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Perform a dry run that writes every envelope as a JSON line, with no routing or size limit.

    Returns one row per line written, with its location in the capture. Connector settings are ignored.
    """
    return replication.dry_run(
        WAL_EVENTS.load(spark, data_dir), resolve_output_folder(spark, output)
    )


def subject_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the subject store and return message counts and payload bytes per subject."""
    return aggregate(
        replicate_to_broker(spark, data_dir, output),
        ["subject"],
        sources="count(DISTINCT source_id)",
        messages="count(*)",
        notices=f"count_if(outcome = '{DEAD_LETTER}')",
        payload_bytes="sum(octet_length(payload))",
    )


def log_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replicate the sources that write a log (dry-run and mirrored sources) and read the log back.

    Returns one row per line. A source without settings is treated as a dry run.
    """
    output_dir = resolve_output_folder(spark, output)
    events_df = WAL_EVENTS.load(spark, data_dir)
    sources_df = (
        events_df.select("source_id")
        .distinct()
        .join(CONNECTORS.load(spark, data_dir), "source_id", "left")
    )
    with scratch_scope(spark):
        replication.replicate(
            events_df, resolve_settings(sources_df).where("writes_log"), output_dir
        )
    return TextLog(spark, output_dir).lines()


def size_gate_stall(
    spark: SparkSession, data_dir: str, limit_bytes: int = 16_384
) -> DataFrame:
    """Apply the default stall policy to all sources: each run stops at its first oversized payload, skipping nothing.

    Returns one row per envelope. The run's first oversized envelope is `stalled`, earlier ones are `published`
    and later ones are `withheld`.
    """
    gated_df = apply_size_gate(
        decode_capture(WAL_EVENTS.load(spark, data_dir)).withColumns(
            uniform_settings(limit_bytes)
        )
    )
    return Ledger(gated_df, "subject", "payload_bytes").envelopes.select(
        *LOCATION_COLUMNS, "subject", "payload_bytes", "outcome"
    )


def size_gate_dead_letter(
    spark: SparkSession, data_dir: str, limit_bytes: int = 4096
) -> DataFrame:
    """Apply the dead-letter policy to all sources: a small notice replaces each oversized payload.

    Returns one row per envelope, with its outgoing subject and payload. If a notice itself exceeds the limit,
    both are null from that envelope to the end of its run.
    """
    settings = uniform_settings(limit_bytes, dead_letter_oversized=True)
    gated_df = apply_size_gate(
        decode_capture(WAL_EVENTS.load(spark, data_dir)).withColumns(settings)
    )
    return Ledger(gated_df, *MESSAGE_COLUMNS, "payload_bytes").envelopes.selectExpr(
        *LOCATION_COLUMNS,
        "payload_bytes AS envelope_bytes",
        "outcome",
        f"if({IS_SENT}, destination, NULL) AS subject",
        f"if({IS_SENT}, body, NULL) AS payload",
    )


def stall_then_drain(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    low_limit: int = 2500,
    high_limit: int = DEFAULT_LIMIT_BYTES,
) -> DataFrame:
    """Stall under a low size limit, then restart with a higher one and deliver the backlog without gaps.

    Returns one row per envelope, with the pass that stored it. Envelopes that exceed both limits remain stalled.
    """
    output_dir = resolve_output_folder(spark, output)
    decoded_df = recovery.materialize_backlog_input(
        decode_capture(WAL_EVENTS.load(spark, data_dir))
    )
    recovery.deliver_backlog(decoded_df, low_limit, output_dir)
    return recovery.deliver_backlog(decoded_df, high_limit, output_dir)


def publish_acked(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish every message in order to a simulated flaky broker, and report its attempts and retry delays.

    Returns one row per acknowledged message. To publish to a real broker, call `wakeline.jobs.publishing.publish`
    with your own sender.
    """
    receipts_df = publishing.publish(
        *_load_broker_inputs(spark, data_dir),
        flaky_broker(),
        resolve_output_folder(spark, output),
    )
    return receipts_df.drop("payload")


def resume_publishing(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = DEFAULT_MOMENT,
    broker: str = "broker-1",
) -> DataFrame:
    """Publish in three calls that each send only unacknowledged messages, simulating a broker outage in the first.

    Brokers whose URL contains `broker` go down at `moment`. Returns one row per message, with the call in which it
    was acknowledged.
    """
    affected_sources = get_broker_sources(CONNECTORS.load(spark, data_dir), broker)
    return drills.partial_outage_drill(
        *_load_broker_inputs(spark, data_dir),
        affected_sources,
        moment,
        resolve_output_folder(spark),
    )


def release_confirmed_capture(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Write a pruned capture that omits events processed before `cutoff` but can still be decoded.

    Returns one row per run, with where and why pruning stopped, what was removed and what was retained.
    """
    retained_capture = retention.RetainedCapture(
        spark, resolve_output_folder(spark, output)
    )
    retained_capture.release(*_load_fleet_inputs(spark, data_dir), cutoff)
    return retained_capture.report()


def ordered_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write outgoing messages in arrival order per source and subject, with sequence numbers for gap detection.

    Returns one row per message. `source_no` and `subject_no` start at 1, and `previous_source_no` references the
    previous message on the same subject.
    """
    return replication.deliver_in_order(
        *_load_broker_inputs(spark, data_dir), resolve_output_folder(spark, output)
    ).drop("payload")


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover dead-lettered changes from the capture and report which are safe to republish.

    Returns one row per change that was never published in full, with its complete envelope. Republishing a
    `superseded` change would overwrite newer data.
    """
    return recovery.redrive_dead_letters(
        *_load_broker_inputs(spark, data_dir), resolve_output_folder(spark, output)
    )


def delivery_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each connector's published, dead-lettered, stalled and withheld envelopes by subject and operation.

    Envelopes are counted with their original subject and size, even when a notice replaced them.
    """
    return metrics.count_deliveries(*_load_broker_inputs(spark, data_dir))


def applied_lsn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the LSN that each connector can safely confirm to its server after each event.

    Returns one row per commit and chunk. Only `handled` events advance the LSN, and it never decreases.
    """
    return progress.trace_applied_lsn(*_load_fleet_inputs(spark, data_dir))


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of the latest commit and chunk that each run processed.

    Returns one row per run. A position is null if the run processed no event of that kind.
    """
    return progress.get_last_positions(*_load_fleet_inputs(spark, data_dir))


def source_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each connector's replication lag, in WAL bytes behind the head of its capture.

    Returns one row per source. Keep-alives advance the head but not the applied LSN, so a stalled source's lag
    keeps growing.
    """
    return progress.compute_source_lag(*_load_fleet_inputs(spark, data_dir))


def _load_broker_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return WAL_EVENTS.load(spark, data_dir), broker_settings(
        CONNECTORS.load(spark, data_dir)
    )


def _load_fleet_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return WAL_EVENTS.load(spark, data_dir), resolve_settings(
        CONNECTORS.load(spark, data_dir)
    )
