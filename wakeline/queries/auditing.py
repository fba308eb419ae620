"""Audit queries that detect lost, out-of-order and orphaned data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.auditing import audit_broker, write_audit_results
from wakeline.operators import audits, claims, event_table, history
from wakeline.queries.defaults import resolve_output_folder
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CLAIM_OBJECTS,
    CONNECTORS,
    LOG_LINES,
    SNAPSHOT_ROWS,
    WAL_EVENTS,
)


def delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify that every source row reached the broker at least once, and report gaps and duplicates.

    Returns one row per snapshot row created since its replication slot was set up. Only `missing` fails a source.
    """
    inputs = [
        table.load(spark, data_dir)
        for table in (SNAPSHOT_ROWS, BROKER_MESSAGES, CONNECTORS)
    ]
    return audit_broker(*inputs, resolve_output_folder(spark, output))


def capture_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report whether the connector delivers each source row across crashes and restarts, with the reason if not.

    `status` is `delivered`, `dead_letter`, `held` (blocked by a stall), or `missing` from the valid capture data.
    """
    inputs = [
        table.load(spark, data_dir) for table in (SNAPSHOT_ROWS, WAL_EVENTS, CONNECTORS)
    ]
    return write_audit_results(
        audits.audit_capture_deliveries(*inputs),
        "status = 'delivered'",
        resolve_output_folder(spark, output),
    )


def log_delivery_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Verify that every correlation id in the source table appears in the dry-run log.

    Returns one row per source and correlation id, marked `complete` if all its rows were logged.
    """
    inputs = [
        table.load(spark, data_dir) for table in (SNAPSHOT_ROWS, LOG_LINES, CONNECTORS)
    ]
    return write_audit_results(
        audits.audit_log_deliveries(*inputs),
        "complete",
        resolve_output_folder(spark, output),
    )


def reconcile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows where the replica built from the feed has drifted from the source snapshot.

    `finding` is `extra` (only in the replica), `missing` (only in the snapshot), or `differs` (in the listed columns).
    """
    inputs = [
        table.load(spark, data_dir)
        for table in (SNAPSHOT_ROWS, BROKER_MESSAGES, CONNECTORS)
    ]
    return event_table.detect_snapshot_drift(*inputs)


def dead_letter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes replaced by dead-letter notices and flag those that still need recovery.

    A change is `lost` unless its oversized envelope appears somewhere in the feed.
    """
    return audits.audit_dead_letter_recoveries(BROKER_MESSAGES.load(spark, data_dir))


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect signs of lost or out-of-order messages using only the feed.

    Each change is checked against the previous change to the same row. Returns one row per finding:
    `insert_of_present`, `change_of_absent`, `lsn_went_back` or `old_row_mismatch`.
    """
    return history.find_sequence_anomalies(BROKER_MESSAGES.load(spark, data_dir))


def orphan_claim_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored objects that no current event references, as candidates for cleanup.

    Returns one row per URI that is at least a day old. Nothing is deleted.
    """
    inputs = [
        table.load(spark, data_dir)
        for table in (CLAIM_OBJECTS, SNAPSHOT_ROWS, BROKER_MESSAGES)
    ]
    return claims.find_orphaned_objects(*inputs)
