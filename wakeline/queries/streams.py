"""Queries that run the streaming jobs over stored tables.

Each query replays its input table in several micro-batches, restarting the job between them, and returns the
table that the job writes to a new output folder. For live input, start the job class on a stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import LOCATION_COLUMNS, RUN_KEY
from wakeline.operators.settings import (
    DEFAULT_LIMIT_BYTES,
    broker_settings,
    resolve_settings,
    get_broker_sources,
)
from wakeline.queries.defaults import DEFAULT_MOMENT, resolve_output_folder
from wakeline.sinks.subject_store import DEFAULT_FILE_BYTES
from wakeline.sources.inbox import Inbox
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CLAIM_OBJECTS,
    CONNECTORS,
    SLOT_SAMPLES,
    WAL_EVENTS,
)
from wakeline.streaming import drills
from wakeline.streaming.connectors import (
    BrokerStream,
    EnvelopeStream,
    FleetStream,
    LogStream,
    MetricsStream,
)
from wakeline.streaming.mirrors import MirrorStream
from wakeline.streaming.monitors import ClaimArrivalStream, SlotAlertStream
from wakeline.streaming.replay import build_range_predicates, replay
from wakeline.streaming.replicas import (
    HistoryStream,
    JoinedPaymentsStream,
    PaymentTotalsStream,
    ReplicaStream,
)
from wakeline.streaming.traffic import DedupeStream, RateStream
from wakeline.streaming.transactions import TransactionStream

_PUBLICATION_TIME = "unix_micros(published_at)"


def stream_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally decode captured WAL events into a table of change envelopes.

    The result matches a single batch decode, regardless of micro-batch boundaries.
    """
    return replay(
        EnvelopeStream(spark, resolve_output_folder(spark)), WAL_EVENTS, data_dir, "seq"
    )


def stream_replicate_to_broker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run broker replication as a stream, tracking schemas, open transactions and failures across batches.

    The stored messages match the output of `replicate_to_broker`.
    """
    job = BrokerStream(
        spark,
        resolve_output_folder(spark),
        broker_settings(CONNECTORS.load(spark, data_dir)),
    )
    return replay(job, WAL_EVENTS, data_dir, "seq")


def compact_subject_store(
    spark: SparkSession, data_dir: str, target_bytes: int = DEFAULT_FILE_BYTES
) -> DataFrame:
    """Compact the small files appended to a subject store without changing its messages.

    Compaction runs before and after the last batch. Returns one row per message, with its final file name.
    """
    job = BrokerStream(
        spark,
        resolve_output_folder(spark),
        broker_settings(CONNECTORS.load(spark, data_dir)),
    )

    def compact_around_last_batch(remaining_batches: int) -> None:
        if remaining_batches <= 1:
            job.messages.compact(target_bytes)

    replay(job, WAL_EVENTS, data_dir, "seq", compact_around_last_batch)
    return job.messages.read().select(
        *LOCATION_COLUMNS, "subject", "payload", "file_name"
    )


def free_delivered_log(
    spark: SparkSession,
    data_dir: str,
    low_limit: int = 2500,
    middle_limit: int = 4096,
    high_limit: int = DEFAULT_LIMIT_BYTES,
) -> DataFrame:
    """Bound connector storage by purging spooled WAL events once delivered and backlogs once drained.

    Events are streamed with the low size limit, then drained with the middle and high limits. Returns one row per
    run and stage, showing what the spool files still retain and why.
    """
    limits = low_limit, middle_limit, high_limit
    reports = drills.spool_drill(
        WAL_EVENTS.load(spark, data_dir), limits, resolve_output_folder(spark)
    )
    return reports.select(
        *RUN_KEY,
        "stage",
        "kept_events",
        "kept_bytes",
        "first_kept_seq",
        "reason",
        "stored_messages",
    )


def stream_replicate_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream in dry-run mode, appending every envelope to its source's log across restarts.

    Returns one row per line read back from the logs, with its envelope and per-source line number.
    """
    return replay(
        LogStream(spark, resolve_output_folder(spark)), WAL_EVENTS, data_dir, "seq"
    )


def stream_run_connectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all connectors as a stream, each writing to its broker store, its log or both.

    Returns one row per connector, with its status, a summary of its stored output, failed runs and applied LSN.
    """
    job = FleetStream(
        spark,
        resolve_output_folder(spark),
        resolve_settings(CONNECTORS.load(spark, data_dir)),
    )
    return replay(job, WAL_EVENTS, data_dir, "seq")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changes through a sender, tolerating lost acknowledgements and a graceful shutdown with a backlog.

    Returns one row per send received by a fake broker, numbered per source and subject. To publish to a real
    broker, run `follow publish` with your own sender.
    """
    settings = broker_settings(CONNECTORS.load(spark, data_dir))
    return drills.clean_stop_drill(
        WAL_EVENTS.load(spark, data_dir), settings, resolve_output_folder(spark)
    )


def stream_slot_feedback(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = DEFAULT_MOMENT,
    broker: str = "broker-1",
) -> DataFrame:
    """Confirm each slot's LSN from its own acknowledgements, so one broker's outage does not block other slots.

    Brokers whose URL contains `broker` go down at `moment` and recover before the job restarts. Returns one row per
    source and job start, with acknowledged and pending message counts, the blocked position and the confirmed LSN.
    """
    events = WAL_EVENTS.load(spark, data_dir)
    connectors = CONNECTORS.load(spark, data_dir)
    affected_sources = get_broker_sources(connectors, broker)
    feedback = drills.feedback_drill(
        events,
        broker_settings(connectors),
        affected_sources,
        moment,
        resolve_output_folder(spark),
    )
    return feedback.select(
        "source_id",
        "start_no",
        "acknowledged",
        "pending",
        "blocked_seq",
        "confirmed_lsn",
    )


def drain_stalled_stream(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = DEFAULT_MOMENT,
    low_limit: int = 2500,
    high_limit: int = DEFAULT_LIMIT_BYTES,
) -> DataFrame:
    """Recover a stream stalled on oversized rows: raise the size limit, drain the backlog and resume without gaps.

    The limit is raised at `moment`. Returns one row per stored message, with the job start or drain that wrote it.
    """
    return drills.stall_drill(
        WAL_EVENTS.load(spark, data_dir),
        low_limit,
        high_limit,
        moment,
        resolve_output_folder(spark),
    )


def stream_connector_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of events, envelopes, acknowledgements and dead letters per connector.

    Returns one row per source. A failed run is counted up to and including the failing chunk.
    """
    job = MetricsStream(
        spark,
        resolve_output_folder(spark),
        resolve_settings(CONNECTORS.load(spark, data_dir)),
    )
    return replay(job, WAL_EVENTS, data_dir, "seq")


def stream_committed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer changes until commit, so that consumers see only complete transactions, each exactly once.

    Returns one row per emitted envelope. Incomplete transactions and replays of committed ones are never emitted.
    """
    return replay(
        TransactionStream(spark, resolve_output_folder(spark)),
        WAL_EVENTS,
        data_dir,
        "seq",
    )


def stream_typed_mirrors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror each captured table into its own typed table, handling schema evolution, renames and re-creation.

    Returns one row per mirrored row, read back from its typed table and serialized as JSON, along with that
    table's column types.
    """
    return replay(
        MirrorStream(spark, resolve_output_folder(spark)), WAL_EVENTS, data_dir, "seq"
    )


def stream_resume(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Stop, crash and restart the streaming connector without losing or duplicating changes.

    Returns one row per stored message; `resumed` flags those stored after the stop at `moment`.
    """
    settings = broker_settings(CONNECTORS.load(spark, data_dir))
    return drills.crash_drill(
        WAL_EVENTS.load(spark, data_dir), settings, moment, resolve_output_folder(spark)
    )


def resume_after_broker_outage(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Fail the job on a sustained broker outage, then restart it and deliver every message at least once.

    The broker goes down at `moment`. Returns one row per message, with its acknowledgement count.
    """
    settings = broker_settings(CONNECTORS.load(spark, data_dir))
    return drills.outage_drill(
        WAL_EVENTS.load(spark, data_dir), settings, moment, resolve_output_folder(spark)
    )


def stream_dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered changes in the change feed, retaining state for a limited time.

    Returns one row per emitted change. A duplicate arriving more than 48 hours later may be emitted again.
    """
    return replay(
        DedupeStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        _PUBLICATION_TIME,
    )


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message and byte rates per source and subject over sliding windows, including late data.

    Returns one row per one-hour window, sliding every 15 minutes. Messages may arrive up to 48 hours late.
    """
    return replay(
        RateStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        _PUBLICATION_TIME,
    )


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes to a replica of all tables, handling late, duplicate and replayed messages.

    Returns one row per existing key. The result is independent of arrival order.
    """
    return replay(
        ReplicaStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        _PUBLICATION_TIME,
    )


def stream_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an SCD Type 2 row history, closing each version when the next one arrives.

    Returns one row per version, valid from its `stream_seq` until the next change to the same key.
    """
    return replay(
        HistoryStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        "stream_seq",
    )


def stream_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running payment totals, retracting a row's previous contribution on update or delete.

    Returns one row per source, currency and status with at least one payment.
    """
    return replay(
        PaymentTotalsStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        "stream_seq",
    )


def stream_joined_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a left join of current payments to current accounts, updating it when either side changes.

    Returns one row per current payment. The account columns are null while there is no matching account.
    """
    return replay(
        JoinedPaymentsStream(spark, resolve_output_folder(spark)),
        BROKER_MESSAGES,
        data_dir,
        "stream_seq",
    )


def stream_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and clear replication slot lag alerts, using hysteresis to avoid flapping.

    Returns one row per alert. An alert opens above 1 GiB of lag and clears at 256 MiB or less.
    """
    return replay(
        SlotAlertStream(spark, resolve_output_folder(spark)),
        SLOT_SAMPLES,
        data_dir,
        "unix_micros(sampled_at)",
    )


def stream_claim_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the event stream with the object listing stream to flag events whose object is late or missing.

    Returns one row per message that inserts an event. An object matches if it was stored between 24 hours before
    and 1 hour after the message was published.
    """
    job = ClaimArrivalStream(spark, resolve_output_folder(spark))
    messages = BROKER_MESSAGES.load(spark, data_dir).selectExpr(
        "*", f"{_PUBLICATION_TIME} AS arrival"
    )
    objects = CLAIM_OBJECTS.load(spark, data_dir).selectExpr(
        "*", "unix_micros(stored_at) AS arrival"
    )
    message_inbox = Inbox(spark, BROKER_MESSAGES, job.output)
    object_inbox = Inbox(spark, CLAIM_OBJECTS, job.output)
    for predicate in build_range_predicates(messages, "arrival"):
        message_stream = message_inbox.land(messages.where(predicate).drop("arrival"))
        object_stream = object_inbox.land(objects.where(predicate).drop("arrival"))
        job.drain(job.combine(message_stream, object_stream))
    return job.result()
