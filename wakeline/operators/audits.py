"""At-least-once delivery audits: every row created since the replication slot was created must appear downstream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.columns import MESSAGE_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.strict_json import STRING
from wakeline.functions.table_names import EVENTS_TABLE, is_table
from wakeline.operators.event_table import EVENT_KEY
from wakeline.operators.feed import (
    ENVELOPE,
    INVALID,
    NOTICE,
    NOTICE_BYTES,
    NOTICE_LIMIT,
    get_feed_envelopes,
    parse_payloads,
)
from wakeline.operators.gate import DEAD_LETTER, PUBLISHED
from wakeline.operators.ledger import Ledger
from wakeline.operators.logs import parse_logged_envelopes
from wakeline.operators.settings import resolve_settings
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import repartition_if_small
from wakeline.plans.scratch import broadcast_if_small, materialize


def audit_broker_deliveries(
    snapshot: DataFrame, messages: DataFrame, connectors: DataFrame
) -> DataFrame:
    """Count the broker deliveries of each expected row's insert and classify it as `missing`, `once` or `repeated`."""
    inserts = (
        get_feed_envelopes(messages, EVENTS_TABLE)
        .where("op = 'insert'")
        .withColumnRenamed("row_key", "id")
    )
    deliveries = aggregate(
        inserts,
        EVENT_KEY,
        found="count(DISTINCT stream_seq)",
        first_stream_seq="min(stream_seq)",
    )
    return (
        _get_expected_rows(snapshot, messages, connectors)
        .join(deliveries, EVENT_KEY, "left")
        .selectExpr(
            *EVENT_KEY,
            "coalesce(found, 0) AS deliveries",
            "CASE WHEN found IS NULL THEN 'missing' WHEN found = 1 THEN 'once' ELSE 'repeated' END AS status",
            "first_stream_seq",
        )
    )


def audit_capture_deliveries(
    snapshot: DataFrame,
    events: DataFrame,
    connectors: DataFrame,
    layout: Layout | None = None,
) -> DataFrame:
    """Report whether the connector publishes each expected row's insert from the capture, and if not, why."""
    envelopes = Ledger.of_fleet(
        events, resolve_settings(connectors), *TABLE_KEY, "row_key", layout=layout
    ).envelopes
    outcomes = aggregate(
        envelopes.where(is_table(EVENTS_TABLE))
        .where("op = 'insert'")
        .withColumnRenamed("row_key", "id"),
        EVENT_KEY,
        published=f"count_if(outcome = '{PUBLISHED}')",
        dead_lettered=f"any(outcome = '{DEAD_LETTER}')",
        first_run_id=f"min(run_id) FILTER (WHERE outcome = '{PUBLISHED}')",
    )
    return (
        _get_expected_rows(snapshot, events, connectors)
        .join(outcomes, EVENT_KEY, "left")
        .selectExpr(
            *EVENT_KEY,
            "coalesce(published, 0) AS deliveries",
            "CASE WHEN published > 0 THEN 'delivered' WHEN dead_lettered THEN 'dead_letter' "
            "WHEN published = 0 THEN 'held' ELSE 'missing' END AS status",
            "first_run_id",
        )
    )


def audit_log_deliveries(
    snapshot: DataFrame, log_lines: DataFrame, connectors: DataFrame
) -> DataFrame:
    """Count the expected rows that appear in the log for each workflow of the dry-run sources."""
    broker_sources = broadcast_if_small(
        connectors.where("broker_url IS NOT NULL").select("source_id")
    )
    dry_run_lines = log_lines.join(broker_sources, "source_id", "left_anti")
    envelopes = parse_logged_envelopes(
        dry_run_lines, correlation_id=("row.correlation_id", STRING)
    )
    inserts = (
        envelopes.where("valid AND op = 'insert'")
        .where(is_table(EVENTS_TABLE))
        .withColumnRenamed("row_key", "id")
    )
    line_counts = aggregate(inserts, [*EVENT_KEY, "correlation_id"], lines="count(*)")
    return aggregate(
        _get_expected_rows(snapshot, dry_run_lines, connectors).join(
            line_counts, [*EVENT_KEY, "correlation_id"], "left"
        ),
        ["source_id", "correlation_id"],
        expected_rows="count(*)",
        logged_rows="count(lines)",
        logged_lines="coalesce(sum(lines), 0)",
        complete="count(lines) = count(*)",
    )


def audit_dead_letter_recoveries(messages: DataFrame) -> DataFrame:
    """Report each change replaced by a dead-letter notice and whether its oversized envelope was ever delivered."""
    change_key = [*SOURCE_TABLE_KEY, "lsn", "op"]
    parsed = parse_payloads(
        repartition_if_small(messages, *MESSAGE_KEY),
        bytes=NOTICE_BYTES,
        max_bytes=NOTICE_LIMIT,
    )
    headers = materialize(
        parsed.where(f"message_type != '{INVALID}'").selectExpr(
            *change_key,
            "stream_seq",
            "published_at",
            "message_type",
            "bytes",
            "max_bytes",
            "octet_length(payload) AS size",
        )
    )
    dead_letters = aggregate(
        headers.where(f"message_type = '{NOTICE}'").distinct(),
        change_key,
        notices="count(*)",
        first_stream_seq="min(stream_seq)",
        first_published_at="min_by(published_at, stream_seq)",
        envelope_bytes="max(bytes)",
        limit_bytes="min(max_bytes)",
    )
    dead_letters = materialize(dead_letters)
    exceeds_min_limit = (
        col("size") > dead_letters.selectExpr("min(limit_bytes)").scalar()
    )
    large_envelopes = headers.where(f"message_type = '{ENVELOPE}'").where(
        exceeds_min_limit
    )
    envelope_sizes = aggregate(
        large_envelopes, [*change_key, "size"], first_seq="min(stream_seq)"
    )
    oversized = envelope_sizes.join(dead_letters, change_key).where(
        "size > limit_bytes"
    )
    recovered = aggregate(oversized, change_key, recovered_stream_seq="min(first_seq)")
    return dead_letters.join(recovered, change_key, "left").selectExpr(
        "*", "recovered_stream_seq IS NULL AS lost"
    )


def _get_expected_rows(
    snapshot: DataFrame, feed: DataFrame, connectors: DataFrame
) -> DataFrame:
    """Return the snapshot rows for the sources in `feed`, except those that predate the slot and were never captured."""
    slots = connectors.select("source_id", "slot_created_at")
    sources = broadcast_if_small(
        feed.select("source_id").distinct().join(slots, "source_id", "left")
    )
    return snapshot.join(sources, "source_id").where(
        "slot_created_at IS NULL OR created_at >= slot_created_at"
    )
