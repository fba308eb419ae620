"""Deduplicate an at-least-once feed into changes and expand them into per-key effects.

Envelopes are *duplicates* if they match on source, table, LSN, operation and key (or the whole row if there
is no key). A *change* is the first envelope in a set of duplicates. Its *effects* upsert (`put`) or remove keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr

from wakeline.columns import (
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    SOURCE_TABLE_KEY,
    TABLE_KEY,
)
from wakeline.operators.ledger import Ledger
from wakeline.plans.grouping import first_per_group

DEDUP_KEY = (*SOURCE_TABLE_KEY, "lsn", "op", "row_key", "row_digest")
"""The columns that identify duplicate envelopes."""

DEDUP_KEY_SCHEMA = "source_id STRING, schema_name STRING, table_name STRING, lsn BIGINT, op STRING, row_key STRING, row_digest STRING"

CAPTURE_DEDUP_KEY = (*DEDUP_KEY, "change_idx")
"""In a capture, duplicates must also have the same index among the row changes of their chunk."""

CHANGE_COLUMNS = (*TABLE_KEY, "change_idx", "row_key", "old_key", "row_digest")
"""The ledger columns required by `get_captured_changes`."""

PUT = "put"
DELETED = "deleted"
MOVED = "moved"

IS_PUT = f"effect = '{PUT}'"

ROW_AFTER = f"if({IS_PUT}, row_json, NULL) AS row_json"
"""The after image of an effect: the row for an upsert, null for a removal."""

IS_MOVE = "coalesce(op = 'update' AND old_key != row_key, false)"
"""True for an update that changes its row's key."""

IS_ON_REPLACED_ROW = f"(effect = '{MOVED}' OR NOT {IS_MOVE})"
"""True for the one effect per change that applies to the key the row had before the change."""


def get_captured_changes(ledger: Ledger, *extra_columns: str) -> DataFrame:
    """Deduplicate a ledger's envelopes, keeping each first occurrence and its `extra_columns` from the ledger."""
    envelopes = ledger.envelopes.selectExpr(
        *LOCATION_COLUMNS, "lsn", "op", *CHANGE_COLUMNS, *extra_columns
    )
    return first_per_group(envelopes, CAPTURE_DEDUP_KEY, POSITION_COLUMNS)


def effects(changes: DataFrame) -> DataFrame:
    """Explode each keyed change into one row per `effect`, with the affected `key`.

    An insert or update yields `put`, a delete yields `deleted`, and a key change also yields `moved` for the old key.
    """
    return (
        changes.where("row_key IS NOT NULL")
        .withColumn("effect", explode(_effect_kinds()))
        .withColumn("key", expr(f"if(effect = '{MOVED}', old_key, row_key)"))
    )


def _effect_kinds() -> Column:
    return expr(
        f"CASE WHEN op = 'delete' THEN array('{DELETED}') "
        f"WHEN {IS_MOVE} THEN array('{PUT}', '{MOVED}') ELSE array('{PUT}') END"
    )
