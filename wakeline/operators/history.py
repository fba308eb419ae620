"""The change history of each replicated row, derived from the broker feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from wakeline.columns import MESSAGE_KEY, ROW_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from wakeline.functions.json_text import JSON_NULL
from wakeline.functions.strict_json import MEMBERS, parse_json_fields
from wakeline.operators.changes import (
    IS_MOVE,
    IS_ON_REPLACED_ROW,
    IS_PUT,
    MOVED,
    PUT,
    ROW_AFTER,
    effects,
)
from wakeline.operators.feed import (
    OLD_ROW_JSON,
    ROW_JSON,
    TX_XID,
    get_feed_changes,
    get_keyed_changes,
)
from wakeline.plans.graphs import find_chain_roots, find_connected_components
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import (
    add_running_aggregates,
    next_non_null,
    previous_non_null,
    running_count,
)

_ORDER_COLUMNS = ["stream_seq"]


def compact_changes(messages: DataFrame) -> DataFrame:
    """Return the latest record per key, including tombstones. Applying these is equivalent to applying every change."""
    row_effects = effects(get_keyed_changes(messages, row_json=ROW_JSON)).selectExpr(
        *ROW_KEY, "stream_seq", "lsn", f"NOT {IS_PUT} AS tombstone", ROW_AFTER
    )
    return last_per_group(
        row_effects, ROW_KEY, _ORDER_COLUMNS, superseded="count(*) - 1"
    ).withColumnRenamed("key", "row_key")


def build_row_versions(messages: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per upsert, valid from its change until the next effect on its key."""
    versions = add_running_aggregates(
        effects(materialize(get_keyed_changes(messages, row_json=ROW_JSON))),
        ROW_KEY,
        _ORDER_COLUMNS,
        version_no=running_count(IS_PUT),
        successor=next_non_null(struct("stream_seq", "published_at", "effect")),
    )
    return versions.where(IS_PUT).selectExpr(
        *SOURCE_TABLE_KEY,
        "row_key",
        "version_no",
        "row_json",
        "stream_seq AS from_seq",
        "successor.stream_seq AS to_seq",
        "published_at AS valid_from",
        "successor.published_at AS valid_to",
        f"if(successor.effect = '{PUT}', 'replaced', successor.effect) AS ended_by",
    )


def find_sequence_anomalies(messages: DataFrame) -> DataFrame:
    """Find changes that conflict with the previous effect on their row, which indicates lost or reordered messages."""
    changes = materialize(
        get_keyed_changes(messages, row_json=ROW_JSON, old_row_json=OLD_ROW_JSON)
    )
    state = expr(f"struct(stream_seq, lsn, {IS_PUT} AS present, row_json)")
    with_prior = add_running_aggregates(
        effects(changes), ROW_KEY, _ORDER_COLUMNS, prior=previous_non_null(state)
    )
    with_prior = with_prior.where(f"prior IS NOT NULL AND {IS_ON_REPLACED_ROW}")

    images_json = expr(
        """if(op = 'update' AND prior.present AND old_row_json != prior.row_json,
              concat('{"claimed":', old_row_json, ',"known":', prior.row_json, '}'), NULL)"""
    )
    images = parse_json_fields(
        images_json, {name: (name, MEMBERS) for name in ("claimed", "known")}
    )
    anomaly_checks = {
        "insert_of_present": "op = 'insert' AND prior.present",
        "change_of_absent": "op != 'insert' AND NOT prior.present",
        "lsn_went_back": "lsn < prior.lsn",
        "old_row_mismatch": "exists(map_entries(claimed), member -> "
        f"member.value != '{JSON_NULL}' AND known[member.key] NOT IN ('{JSON_NULL}', member.value))",
    }
    finding_exprs = ", ".join(
        f"if({condition}, '{finding}', NULL)"
        for finding, condition in anomaly_checks.items()
    )
    return with_prior.select("*", inline(array(images))).selectExpr(
        *MESSAGE_KEY,
        f"explode(array_compact(array({finding_exprs}))) AS finding",
        *TABLE_KEY,
        "op",
        "key AS row_key",
        "prior.stream_seq AS previous_stream_seq",
    )


def trace_key_lineage(messages: DataFrame) -> DataFrame:
    """Trace each key change back through the row's earlier key changes to its original key."""
    key_operations = materialize(
        get_keyed_changes(messages).where(f"op != 'update' OR {IS_MOVE}")
    )
    incoming_move = expr(
        f"struct(if({IS_PUT} AND {IS_MOVE}, stream_seq, NULL) AS by_move)"
    )
    moves = (
        add_running_aggregates(
            effects(key_operations),
            ROW_KEY,
            _ORDER_COLUMNS,
            arrived=previous_non_null(incoming_move),
        )
        .where(f"effect = '{MOVED}'")
        .selectExpr(
            "source_id",
            "stream_seq AS node",
            "arrived.by_move AS parent",
            *TABLE_KEY,
            "old_key",
            "row_key",
        )
    )
    moves = materialize(moves)
    origins = moves.where("parent IS NULL").selectExpr(
        "source_id", "node AS start", "old_key AS origin_key"
    )
    moves_with_roots = moves.join(
        find_chain_roots(moves, ["source_id"]), ["source_id", "node"]
    )
    return (
        LookupTable(origins)
        .join_to(moves_with_roots, ["source_id", "start"], salt_by=["node"])
        .selectExpr(
            "source_id",
            "node AS stream_seq",
            *TABLE_KEY,
            "old_key",
            "row_key AS new_key",
            "origin_key",
            "start AS origin_seq",
            "distance + 1 AS hops",
        )
    )


def group_dependent_transactions(messages: DataFrame) -> DataFrame:
    """Assign each transaction to a connected component of transactions linked through shared rows.

    A transaction is linked only to the first transaction that modified each of its rows, not to all of them,
    so a hot row adds just one edge per transaction.
    """
    changes = materialize(
        get_feed_changes(messages, tx_xid=TX_XID).where("tx_xid IS NOT NULL")
    )
    transaction_key = ["source_id", "tx_xid"]
    transactions = LookupTable(
        aggregate(changes, transaction_key, node="min(stream_seq)", changes="count(*)")
    )
    row_writes = transactions.join_to(
        effects(changes), transaction_key, salt_by=["stream_seq"]
    )
    row_writes = materialize(row_writes.select(*ROW_KEY, "node"))
    first_writers = LookupTable(
        aggregate(row_writes, ROW_KEY, parent="min(node)", last="max(node)").where(
            "parent < last"
        )
    )
    roots = find_connected_components(
        first_writers.join_to(row_writes, ROW_KEY, salt_by=["node"]).where(
            "parent < node"
        ),
        ["source_id"],
    )

    grouped = transactions.rows.join(roots, ["source_id", "node"], "left").selectExpr(
        *transaction_key,
        "node AS first_seq",
        "changes",
        "coalesce(root, node) AS group_seq",
    )
    group_sizes = LookupTable(
        aggregate(roots, ["source_id", expr("root AS group_seq")], others="count(*)")
    )
    with_sizes = group_sizes.join_to(
        grouped, ["source_id", "group_seq"], "left", salt_by=["first_seq"]
    )
    return with_sizes.selectExpr(
        *grouped.columns, "coalesce(others, 0) + 1 AS group_size"
    )
