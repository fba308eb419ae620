"""Rekey stored rows when a table's key definition changes.

A key definition (the `keying` column) specifies how a row's key is derived from its values. It changes with the
table's replica identity or primary key and, under full replica identity, with any column change. The server then
identifies existing rows by the new definition, so stored rows must be rekeyed before further changes are applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    map_contains_key,
    sha2,
    when,
)

from wakeline.columns import POSITION_COLUMNS, POSITION_TYPE
from wakeline.functions.json_text import JSON_NULL, key_value, build_json_object
from wakeline.operators.messages import KEY_COLUMN
from wakeline.operators.mirror_schema import (
    IS_KEYED_BY_ID,
    HAS_FULL_IDENTITY,
    RELATION_KEY,
)
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import Scan, Timeline, previous_non_null, running_count

KEY_DEFINITION = (
    f"struct({IS_KEYED_BY_ID} AS by_id, {HAS_FULL_IDENTITY} AS is_full, "
    f"filter(relation.names, (name, at) -> relation.key_flags[at] OR {HAS_FULL_IDENTITY}) AS names) AS keying"
)
"""The key definition of an envelope's relation: whether `id` takes precedence, and the key column `names`."""

KEY_DEFINITIONS_SCHEMA = (
    "source_id STRING, rel_id BIGINT, keying STRUCT<by_id BOOLEAN, is_full BOOLEAN, names ARRAY<STRING>>, "
    f"last_used {POSITION_TYPE}, only_ids BOOLEAN, has_turned BOOLEAN"
)

ROW_COLUMNS = (*RELATION_KEY, "key", *POSITION_COLUMNS, "lsn", "copies", "members")
"""The columns of a stored row. A row with null `members` is a tombstone for its key."""

# A key column that takes the position of a column that no longer exists is treated as a rename.
_PREVIOUS_NAME = """
    if(size(keying.names) = size(previous.names) AND keying.is_full = previous.is_full,
       get(previous.names, int(array_position(keying.names, name)) - 1), NULL)
"""
_CARRIED_MEMBERS = f"""
    map_filter(
        map_from_arrays(defined, transform(defined, name ->
            coalesce(members[name], if(array_contains(defined, {_PREVIOUS_NAME}), NULL, members[{_PREVIOUS_NAME}])))),
        (name, value) -> value IS NOT NULL)
"""
_KEY_VALUES = f"transform(keying.names, name -> coalesce(members[name], '{JSON_NULL}'))"
_DIGEST = f"""
    if(size(keying.names) > 0 AND (keying.is_full OR NOT array_contains({_KEY_VALUES}, '{JSON_NULL}')),
       sha2(array_join({_KEY_VALUES}, ','), 256), NULL)
"""


def update_key_definitions(
    stored_definitions: DataFrame, key_usages: DataFrame
) -> DataFrame:
    """Return each relation's latest key definition, with `has_turned` set if it changed in `key_usages`.

    Changes are ignored for relations whose rows have only ever been keyed by `id`, as `only_ids` records per usage.
    """
    new_definitions = key_usages.selectExpr(
        *RELATION_KEY, "keying", "struct(seq, msg_idx) AS last_used", "only_ids"
    )
    return aggregate(
        new_definitions.unionByName(stored_definitions.drop("has_turned")),
        RELATION_KEY,
        has_turned="min(keying) != max(keying) AND NOT every(only_ids)",
        keying="max_by(keying, last_used)",
        last_used="max(last_used)",
        only_ids="every(only_ids)",
    )


def assign_key_epochs(changes: DataFrame, stored_definitions: DataFrame) -> DataFrame:
    """Add an `epoch` to materialized `changes` that increments whenever the key definition changes.

    Epoch 0 continues under the stored definition. `previous` holds the prior definition on the first change of
    each later epoch, and is null on all other changes.
    """
    timeline = Timeline(changes, RELATION_KEY, POSITION_COLUMNS)
    lagged = timeline.annotate(
        changes, Scan({"previous": previous_non_null(col("keying"))})
    )
    lagged = lagged.join(
        stored_definitions.selectExpr(*RELATION_KEY, "keying AS stored_keying"),
        list(RELATION_KEY),
        "left",
    )
    transitions = lagged.withColumn(
        "previous", expr("nullif(coalesce(previous, stored_keying), keying)")
    )
    return timeline.annotate(
        materialize(transitions), Scan({"epoch": running_count("previous IS NOT NULL")})
    )


def rekey_rows(stored_rows: DataFrame, transitions: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that apply key definition `transitions` to `stored_rows`.

    Rows that become identical under full replica identity have their `copies` summed. Rows that share a declared
    key are deduplicated to the latest. A row that is missing a value of its new key cannot match any change, so it
    is kept under a fallback key of `?` followed by a digest.
    """
    definitions = transitions.selectExpr(
        *RELATION_KEY, "keying", "previous", "array_distinct(columns.name) AS defined"
    )
    migrated = stored_rows.join(definitions, list(RELATION_KEY)).withColumns(
        {
            "members": expr(_CARRIED_MEMBERS),
            "had_id": map_contains_key("members", KEY_COLUMN),
        }
    )
    with_candidate_keys = migrated.withColumns(
        {
            "id": when(col("keying.by_id"), key_value(col("members")[KEY_COLUMN])),
            "digest": expr(_DIGEST),
        }
    )
    fallback_key = concat(lit("?"), sha2(build_json_object(col("members")), 256))
    rekeyed = with_candidate_keys.withColumns(
        {"old_key": col("key"), "key": coalesce("id", "digest", fallback_key)}
    )
    upserts = rekeyed.selectExpr(
        *ROW_COLUMNS,
        "old_key",
        "id IS NULL AND (keying.is_full OR digest IS NULL) AS adds_up",
        "had_id AND id <=> old_key AS stays",
    )
    tombstones = rekeyed.where("key != old_key").selectExpr(
        *RELATION_KEY, "old_key AS key", "false AS stays"
    )
    latest = last_per_group(
        upserts.unionByName(tombstones, allowMissingColumns=True),
        [*RELATION_KEY, "key"],
        [*POSITION_COLUMNS, "old_key"],
        all_copies="sum(copies)",
        is_unchanged="every(stays)",
    )
    return latest.where("NOT is_unchanged").withColumn(
        "copies", expr("if(adds_up, all_copies, 1L)")
    )
