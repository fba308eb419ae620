"""The typed `public.events` table, rebuilt from the feed and compared with the source's own export.

The source allows no nulls in this table, so a null or absent member means that the value did not change.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, lit, struct

from wakeline.functions.json_text import parse_json_string
from wakeline.functions.strict_json import JSON, canonical_json
from wakeline.functions.table_names import EVENTS_TABLE
from wakeline.functions.times import server_time
from wakeline.operators.changes import IS_PUT, effects
from wakeline.operators.feed import get_keyed_changes
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import repartition_if_small
from wakeline.plans.scratch import broadcast_if_small

EVENT_KEY = ["source_id", "id"]
VALUE_COLUMNS = ("correlation_id", "kind", "claim_uri", "claim_meta", "created_at")
SEQ_COLUMNS = tuple(f"{name}_seq" for name in VALUE_COLUMNS)
"""For each value column, the `stream_seq` of the change that last set it."""

_VALUES_SCHEMA = "correlation_id STRING, kind STRING, claim_uri STRING, claim_meta STRING, created_at TIMESTAMP"
MEMBERS_SCHEMA = ", ".join(f"{name} STRING" for name in VALUE_COLUMNS)
MERGED_EVENT_SCHEMA = (
    f"source_id STRING, id STRING, {_VALUES_SCHEMA}, origin STRING, present BOOLEAN, "
    f"{', '.join(f'{name} BIGINT' for name in (*SEQ_COLUMNS, 'put_seq', 'removal_seq'))}, "
    f"exported STRUCT<{_VALUES_SCHEMA}>"
)
"""An event schema that supports out-of-order merges. After the first merge, `exported` holds the snapshot values."""


def get_event_changes(messages: DataFrame) -> DataFrame:
    """Return the keyed changes of the events table, with each value column as JSON text."""
    return get_keyed_changes(
        messages,
        EVENTS_TABLE,
        **{name: (f"row.{name}", JSON) for name in VALUE_COLUMNS},
    )


def build_event_patches(event_effects: DataFrame) -> DataFrame:
    """Aggregate the effects on each event into one patch.

    `present` is true if the last effect is an upsert. The `patch` struct holds each column's latest typed value
    since the last removal, and `sent` holds that value's `stream_seq`, or null if there was none.
    """
    seq_exprs = {
        name: f"if({IS_PUT} AND {name} IS NOT NULL, stream_seq, NULL)"
        for name in VALUE_COLUMNS
    }
    latest_values = {name: f"max_by({name}, {seq})" for name, seq in seq_exprs.items()}
    latest_seqs = {f"{name}_seq": f"max({seq})" for name, seq in seq_exprs.items()}
    aggregated = aggregate(
        event_effects.withColumnRenamed("key", "id"),
        ["id", "source_id"],
        put_seq=f"max(if({IS_PUT}, stream_seq, NULL))",
        removal_seq=f"max(if({IS_PUT}, NULL, stream_seq))",
        **latest_values,
        **latest_seqs,
    )
    seq_fields = ", ".join(
        f"if({name}_seq < removal_seq, NULL, {name}_seq) AS {name}"
        for name in VALUE_COLUMNS
    )
    raw_patches = aggregated.selectExpr(
        *EVENT_KEY,
        "put_seq",
        "removal_seq",
        "coalesce(put_seq > removal_seq, removal_seq IS NULL) AS present",
        f"struct({seq_fields}) AS sent",
        *(
            f"if({name}_seq < removal_seq, NULL, {name}) AS {name}"
            for name in VALUE_COLUMNS
        ),
    )
    return raw_patches.withColumn("patch", _typed_members()).drop(*VALUE_COLUMNS)


def get_current_events(messages: DataFrame) -> DataFrame:
    """Return the events that exist after applying the whole feed to an empty table."""
    patches = build_event_patches(effects(get_event_changes(messages)))
    return patches.where("present").selectExpr(
        *EVENT_KEY, "patch.*", "put_seq AS stream_seq"
    )


def get_snapshot_sources(messages: DataFrame, connectors: DataFrame) -> DataFrame:
    """Return the feed's sources that have a snapshot, with `snapshot_lsn` and `slot_created_at`, broadcast if small."""
    snapshot_sources = connectors.where("snapshot_lsn IS NOT NULL").select(
        "source_id", "snapshot_lsn", "slot_created_at"
    )
    return broadcast_if_small(
        messages.select("source_id").distinct().join(snapshot_sources, "source_id")
    )


def get_snapshot_events(snapshot: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the snapshot rows of `sources`, with `claim_meta` normalized from the server's JSON to canonical JSON."""
    snapshot_events = repartition_if_small(
        snapshot.join(sources, "source_id", "left_semi"), *EVENT_KEY
    )
    return snapshot_events.withColumn("claim_meta", canonical_json(col("claim_meta")))


def to_merged_event_schema(snapshot_events: DataFrame) -> DataFrame:
    """Convert snapshot events to the storage schema of merged events."""
    null_seqs = {
        name: lit(None).cast("long")
        for name in (*SEQ_COLUMNS, "put_seq", "removal_seq")
    }
    return snapshot_events.withColumns(null_seqs).selectExpr(
        "*",
        "'snapshot' AS origin",
        "true AS present",
        f"CAST(NULL AS STRUCT<{_VALUES_SCHEMA}>) AS exported",
    )


def apply_event_patches(
    patches: DataFrame, stored_events: DataFrame, reset_keys: DataFrame
) -> DataFrame:
    """Upsert `patches` into `stored_events`. Events in `reset_keys` are first reset to their snapshot values.

    Each column takes the value with the highest `stream_seq`, unless a removal has a higher one, so the merge
    is order-independent and idempotent. A removed event is stored as a tombstone, without values.
    """
    is_unmodified = "origin = 'snapshot' AND present"
    with_snapshot = stored_events.withColumn(
        "exported",
        expr(f"if({is_unmodified}, struct({', '.join(VALUE_COLUMNS)}), exported)"),
    )
    seq_columns = (*SEQ_COLUMNS, "put_seq", "removal_seq")
    previous_state = with_snapshot.join(
        reset_keys.withColumn("afresh", lit(True)), EVENT_KEY, "left"
    ).selectExpr(
        *EVENT_KEY,
        "exported",
        *(
            f"if(afresh, exported.{name}, {name}) AS old_{name}"
            for name in VALUE_COLUMNS
        ),
        *(f"if(afresh, NULL, {name}) AS old_{name}" for name in seq_columns),
    )
    merged = patches.join(previous_state, EVENT_KEY, "full").withColumns(
        {name: greatest(name, f"old_{name}") for name in ("put_seq", "removal_seq")}
        | {
            f"{name}_seq": greatest(f"sent.{name}", f"old_{name}_seq")
            for name in VALUE_COLUMNS
        }
    )

    def null_if_removed(name: str, value: str) -> str:
        return f"if(removal_seq IS NULL OR {name}_seq > removal_seq, {value}, NULL)"

    latest_values = {
        name: f"if(sent.{name} = {name}_seq, patch.{name}, old_{name})"
        for name in VALUE_COLUMNS
    }
    return merged.selectExpr(
        *EVENT_KEY,
        *(
            f"{null_if_removed(name, value)} AS {name}"
            for name, value in latest_values.items()
        ),
        "CASE WHEN put_seq IS NULL THEN 'snapshot' WHEN exported IS NULL THEN 'inserted' ELSE 'updated' END AS origin",
        "coalesce(put_seq > removal_seq, removal_seq IS NULL AND (origin = 'inserted' OR exported IS NOT NULL)) "
        "AS present",
        *(
            f"{null_if_removed(name, f'{name}_seq')} AS {name}_seq"
            for name in VALUE_COLUMNS
        ),
        "put_seq",
        "removal_seq",
        "exported",
    )


def detect_snapshot_drift(
    snapshot: DataFrame, messages: DataFrame, connectors: DataFrame
) -> DataFrame:
    """Return the events that differ between the snapshot and the feed replayed up to the snapshot LSN."""
    sources = get_snapshot_sources(messages, connectors)
    changes = (
        get_event_changes(messages)
        .join(sources, "source_id")
        .where("lsn <= snapshot_lsn")
    )
    snapshot_events = get_snapshot_events(snapshot, sources).join(sources, "source_id")
    column_diffs = ", ".join(
        f"if(sent.{name} IS NULL OR patch.{name} = {name}, NULL, '{name}')"
        for name in VALUE_COLUMNS
    )
    return (
        build_event_patches(effects(changes))
        .where("present")
        .join(snapshot_events, EVENT_KEY, "full")
        .selectExpr(
            *EVENT_KEY,
            "CASE WHEN snapshot_lsn IS NULL THEN 'extra' WHEN present IS NULL THEN 'missing' ELSE 'differs' END "
            "AS finding",
            f"if(finding = 'differs', concat_ws(',', {column_diffs}), NULL) AS differing_columns",
            "coalesce(created_at < slot_created_at, false) AS predates_slot",
        )
        .where(
            "finding = 'extra' OR finding = 'missing' AND NOT predates_slot OR differing_columns != ''"
        )
        .drop("predates_slot")
    )


@cache
def _typed_members() -> Column:
    return struct(
        *(
            parse_json_string(col(name)).alias(name)
            for name in ("correlation_id", "kind", "claim_uri")
        ),
        "claim_meta",
        server_time(parse_json_string(col("created_at"))).alias("created_at"),
    )
