"""Queries for each stage of decoding a raw WAL capture into change envelopes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import LOCATION_COLUMNS, RUN_KEY, TABLE_KEY
from wakeline.jobs import landing
from wakeline.operators import catalog, inspection
from wakeline.operators.events import filter_live_events
from wakeline.operators.ledger import Ledger
from wakeline.operators.selection import get_change_envelopes, get_publication_envelopes
from wakeline.queries.defaults import DEFAULT_MOMENT, resolve_output_folder
from wakeline.sources.tables import PUBLICATION_TABLES, WAL_EVENTS


def wal_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Land the capture by source and day, flag suspect events, and summarize the landed data.

    Returns one row per source and UTC day. A table with a missing or mistyped column fails schema validation.
    """
    events_df = WAL_EVENTS.read_checked(spark, WAL_EVENTS.path_in(data_dir))
    return landing.land_capture(events_df, resolve_output_folder(spark, output))


def event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the events a connector ignores: keep-alives, logical messages and anything after a run's stop.

    Returns one row per remaining begin, commit and chunk, and one for the stop event itself.
    """
    events_df = filter_live_events(WAL_EVENTS.load(spark, data_dir))
    return events_df.selectExpr(
        *RUN_KEY, "seq", "kind", "xid", "lsn", "bigint(length(data)) AS data_bytes"
    )


def stamp_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotate each chunk with the transaction that was open when it arrived.

    `tx_xid` and `begin_seq` are null between transactions. Chunks are emitted without waiting for a commit.
    """
    return inspection.annotate_chunks_with_transactions(
        WAL_EVENTS.load(spark, data_dir)
    )


def decode_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the relation, insert, update and delete messages in the binary chunks, in every wire format.

    Returns one row per message, or a single row with an `error` for a chunk that fails to parse.
    """
    return inspection.list_messages(WAL_EVENTS.load(spark, data_dir))


def relation_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versioned schema catalog from the capture.

    Returns one row per Relation message, with its columns and the position of the next version in its run.
    """
    return catalog.relation_versions(WAL_EVENTS.load(spark, data_dir))


def schema_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row change to its table schema as of arrival, keeping changes with a missing or mismatched schema.

    `status` is `ok`, `unknown_relation` or `column_count`.
    """
    return inspection.match_messages_to_relations(WAL_EVENTS.load(spark, data_dir))


def type_text_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All text, null and unchanged cells, named and typed, marking values that their type does not allow.

    One row per cell, with its value as canonical JSON. `status` is `ok`, `null`, `unchanged` or `bad`.
    """
    return inspection.decode_text_cells(WAL_EVENTS.load(spark, data_dir))


def type_binary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode binary cells with their column names and types, falling back to base64 for types with no decoder.

    Returns one row per cell, with its value as canonical JSON. `status` is `ok`, `fallback` or `bad`.
    """
    return inspection.decode_binary_cells(WAL_EVENTS.load(spark, data_dir))


def change_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the capture's insert, update and delete envelopes, including details lost in JSON serialization.

    Returns one row per row change up to its run's stop or first bad chunk, including replays.
    """
    return get_change_envelopes(WAL_EVENTS.load(spark, data_dir))


def insert_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insert envelopes, for consumers of an append-only outbox."""
    return get_change_envelopes(WAL_EVENTS.load(spark, data_dir), "insert").drop(
        "old_row_json", "old_kind"
    )


def update_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update envelopes, each with the key or full old row if the server sent one."""
    return get_change_envelopes(WAL_EVENTS.load(spark, data_dir), "update")


def delete_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delete envelopes, for propagating deletes downstream. `row_json` holds the key or the full old row."""
    return get_change_envelopes(WAL_EVENTS.load(spark, data_dir), "delete").drop(
        "old_row_json"
    )


def envelope_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's JSON payload as consumers receive it, with its size in bytes."""
    ledger = Ledger.of(WAL_EVENTS.load(spark, data_dir), "payload", "payload_bytes")
    return ledger.envelopes.select(*LOCATION_COLUMNS, "payload", "payload_bytes")


def label_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index changes by LSN, in both hexadecimal and numeric form."""
    ledger = Ledger.of(
        WAL_EVENTS.load(spark, data_dir), "lsn_hex", *TABLE_KEY, "row_key"
    )
    return ledger.envelopes.select(
        *LOCATION_COLUMNS, "lsn", "lsn_hex", *TABLE_KEY, "op", "row_key"
    )


def reject_bad_chunks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine every chunk that cannot be decoded, and report how much of its run it blocks.

    Returns one row per bad chunk. `ends_run` marks the first in each run, where the connector aborts.
    """
    return landing.quarantine_bad_chunks(
        WAL_EVENTS.load(spark, data_dir), resolve_output_folder(spark, output)
    )


def table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter changes to the tables in each source's publication.

    Names must match exactly. A source that lists no tables defaults to `public.events`.
    """
    return get_publication_envelopes(
        WAL_EVENTS.load(spark, data_dir), PUBLICATION_TABLES.load(spark, data_dir)
    )


def backfill_capture_day(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_MOMENT.date(),
) -> DataFrame:
    """Backfill one day of the envelope table, handling runs and transactions that began before that day.

    Returns one row per envelope captured on that UTC day, identical to the result of decoding the full capture.
    """
    return landing.backfill_day(
        WAL_EVENTS.load(spark, data_dir), day, resolve_output_folder(spark, output)
    )
