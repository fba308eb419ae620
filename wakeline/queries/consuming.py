"""Consumer queries over the broker feed: replicas, history tables and cross-table views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import MESSAGE_KEY, TABLE_KEY
from wakeline.jobs import ingestion, replicas
from wakeline.operators import billing, claims, event_table, feed, history, traffic
from wakeline.queries.defaults import DEFAULT_MOMENT, resolve_output_folder
from wakeline.sinks.tables import BY_TABLE, replace_table
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CLAIM_OBJECTS,
    CONNECTORS,
    SNAPSHOT_ROWS,
    SUBSCRIPTIONS,
)
from wakeline.streaming.replay import build_range_predicates


def parse_broker_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse broker messages into a typed change table, separating out dead-letter notices and invalid payloads.

    Returns one row per message. `message_type` is determined by the payload alone.
    """
    classified_df = ingestion.ingest_messages(
        BROKER_MESSAGES.load(spark, data_dir), resolve_output_folder(spark, output)
    )
    return classified_df.selectExpr(
        *MESSAGE_KEY,
        "message_type",
        "lsn",
        "tx_xid",
        "op",
        *TABLE_KEY,
        "rel_id",
        "row_key",
        "row_json",
        "old_row_json",
    )


def dedupe_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered messages by business key and log position.

    Returns the first delivery of each change, with its delivery count in `copies`.
    """
    return feed.count_deliveries_per_change(BROKER_MESSAGES.load(spark, data_dir))


def apply_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild each source's current, typed events table, ignoring redeliveries.

    Returns one row per event in the final state. A null field preserves the column's previous value.
    """
    events_df = event_table.get_current_events(BROKER_MESSAGES.load(spark, data_dir))
    return replace_table(
        events_df, f"{resolve_output_folder(spark, output)}/current_events"
    )


def merge_into_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a replica from a snapshot and merge later changes, to include rows that predate the replication slot.

    Returns one row per event. `origin` distinguishes unchanged `snapshot` rows from `updated` and `inserted` ones.
    """
    inputs = [
        table.load(spark, data_dir)
        for table in (SNAPSHOT_ROWS, BROKER_MESSAGES, CONNECTORS)
    ]
    return replicas.merge_into_snapshot(*inputs, resolve_output_folder(spark, output))


def merge_late_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, parts: int = 3
) -> DataFrame:
    """Backfill a replica in `parts` batches, newest first, and report which message each value came from.

    Recent rows are correct after the first batch, and older batches never overwrite newer values. Returns one row per
    event, with the `stream_seq` that set each column; it is null if the value came from the snapshot or is absent.
    """
    snapshot_df = SNAPSHOT_ROWS.load(spark, data_dir)
    connectors_df = CONNECTORS.load(spark, data_dir)
    messages_df = BROKER_MESSAGES.load(spark, data_dir)
    replica = replicas.SnapshotReplica(spark, resolve_output_folder(spark, output))
    for predicate in reversed(
        build_range_predicates(messages_df, "unix_micros(published_at)", parts)
    ):
        replica.merge(snapshot_df, messages_df.where(predicate), connectors_df)
    return replica.events().drop(*event_table.VALUE_COLUMNS)


def incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each day's changes into a persisted replica of all tables, and report metrics for each merge.

    Returns one row per source, table and day. A rerun with the same `output` merges only from the earliest day
    with new messages.
    """
    replica = replicas.DailyReplica(spark, resolve_output_folder(spark, output))
    replica.merge(BROKER_MESSAGES.load(spark, data_dir))
    return replica.report()


def compact_change_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the feed to the latest record per key, so that new consumers can bootstrap quickly.

    Returns one row per key in the feed: its latest row, or a tombstone.
    """
    compacted_df = history.compact_changes(BROKER_MESSAGES.load(spark, data_dir))
    return replace_table(
        compacted_df, f"{resolve_output_folder(spark, output)}/compacted_log", BY_TABLE
    )


def row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 table of every row version with its validity interval, for audits and time travel.

    `ended_by` is `replaced`, `deleted` or `moved`, or null for a current version.
    """
    versions_df = history.build_row_versions(BROKER_MESSAGES.load(spark, data_dir))
    return replace_table(
        versions_df, f"{resolve_output_folder(spark, output)}/row_history"
    )


def table_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_MOMENT
) -> DataFrame:
    """Return each source's typed accounts table as consumers saw it at `moment`.

    Returns one row per account that existed at that time. Values that do not fit their column type are null.
    """
    return billing.get_accounts_as_of(BROKER_MESSAGES.load(spark, data_dir), moment)


def temporal_join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new payment to its account's state as of that payment.

    `account_state` is `found`, `removed` or `unknown`. Later changes to the account never alter a row.
    """
    return billing.join_payments_to_accounts(BROKER_MESSAGES.load(spark, data_dir))


def subject_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out messages into an ordered feed per consumer, according to its subject filter.

    Returns one row per subscription and matching message, numbered from 1 for each consumer.
    """
    return traffic.consumer_feeds(
        BROKER_MESSAGES.load(spark, data_dir), SUBSCRIPTIONS.load(spark, data_dir)
    )


def correlation_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each workflow's events into a trace with its event order, duration and event kinds.

    Returns one row per source and correlation id, based on inserts into the events table.
    """
    return traffic.workflow_traces(BROKER_MESSAGES.load(spark, data_dir))


def resolve_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new event to the stored object it references, and verify size and checksum.

    `status` is `ok`, `unverified`, `missing`, `size_mismatch` or `checksum_mismatch`.
    """
    return claims.resolve_event_claims(
        BROKER_MESSAGES.load(spark, data_dir), CLAIM_OBJECTS.load(spark, data_dir)
    )


def key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each row back to its original key, so that its history can be joined across key changes.

    Returns one row per key change, with the first key of its chain and the number of `hops` from it. A reused key
    starts a new chain.
    """
    return history.trace_key_lineage(BROKER_MESSAGES.load(spark, data_dir))


def independent_transaction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each source's transactions into groups that share no rows and can be applied in parallel.

    Returns one row per transaction. A group is identified by `group_seq`, the position of its first change.
    """
    return history.group_dependent_transactions(BROKER_MESSAGES.load(spark, data_dir))
