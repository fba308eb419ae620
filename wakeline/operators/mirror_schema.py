"""Resolve typed mirror schemas: map source relations to tables and determine their columns and types."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    get,
    lit,
    map_filter,
    shiftright,
    struct,
    transform,
    transform_values,
    when,
)

from wakeline.columns import POSITION_COLUMNS, RUN_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from wakeline.functions.binary_cells import decode_binary_fallback
from wakeline.functions.cells import (
    DATE,
    NUMERIC,
    TIMESTAMP,
    TIMESTAMPTZ,
    get_cell_kind,
    get_value_type,
)
from wakeline.functions.json_text import JSON_NULL, key_value, parse_json_string
from wakeline.operators.ledger import ADVANCES_PROGRESS, Ledger
from wakeline.operators.messages import KEY_COLUMN, NEW
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.scratch import broadcast_if_small
from wakeline.plans.timeline import add_running_aggregates, running_sum

RELATION_KEY = ("source_id", "rel_id")

SCHEMA_VERSION_KEY = (*RELATION_KEY, *TABLE_KEY, "columns")
"""Identifies a relation's schema version. The catalog has one row per version, with its `last_used` position."""

MIRROR_KEY = ("_source_id", "_rel_id", "_key")
_METADATA_SCHEMA = "_source_id STRING, _rel_id BIGINT, _key STRING, _lsn BIGINT, _copies BIGINT, _unconverted MAP<STRING, STRING>"
_RESERVED_NAMES = (
    *MIRROR_KEY,
    "_lsn",
    "_copies",
    "_unconverted",
    "_gone",
    "_removed",
    "_hash",
    "_chosen",
    "batch_id",
)

HAS_FULL_IDENTITY = "relation.replica_identity = ascii('f')"
"""True for a REPLICA IDENTITY FULL table, whose rows are identified by all their values and may be duplicated."""

_NON_ID_KEY_FLAGS = f"zip_with(relation.key_flags, relation.names, (is_key, name) -> is_key AND name != '{KEY_COLUMN}')"
IS_KEYED_BY_ID = (
    f"({HAS_FULL_IDENTITY} OR NOT array_contains({_NON_ID_KEY_FLAGS}, true))"
)
"""True for a table whose rows are keyed by `id` when they have one."""

# Common column type across sources: the shared type if all agree, a wide enough decimal, or otherwise string.
_PRECISION, _SCALE = (
    rf"try_cast(regexp_extract(type, r'(\d+),(\d+)', {group}) AS INT)"
    for group in (1, 2)
)
_REQUIRED_PRECISION = f"max({_PRECISION} - {_SCALE}) + max({_SCALE})"
_COMMON_TYPE = f"""
    CASE WHEN min(type) = max(type) THEN min(type)
         WHEN every(startswith(type, 'decimal')) AND {_REQUIRED_PRECISION} <= 38
             THEN format_string('decimal(%d,%d)', {_REQUIRED_PRECISION}, max({_SCALE}))
         ELSE 'string' END
"""


@cache
def readable_values(image: str) -> Column:
    """Return a tuple's values, decoding base64 fallbacks whose binary format is known."""
    kinds, cells, values = (
        col(f"{image}{name}") for name in ("kinds", "cells", "values")
    )

    def decode_value(value: Column, idx: Column) -> Column:
        decoded = decode_binary_fallback(col("relation.type_oids")[idx], cells[idx])
        return coalesce(when(get_cell_kind(kinds, idx) == "b", decoded), value)

    return when(kinds.contains("b"), transform(values, decode_value)).otherwise(values)


@cache
def typed_columns() -> Column:
    """Return the name and mirror type of each column in an envelope's relation."""

    def build_field(name: Column, idx: Column) -> Column:
        type_oid = col("relation.type_oids")[idx]
        modifier = col("relation.type_mods")[idx].cast("long") - 4
        precision = shiftright(modifier, 16)
        scale = modifier.bitwiseAND(0xFFFF)
        fits_decimal = (
            (type_oid == NUMERIC) & precision.between(1, 38) & (scale <= precision)
        )
        mirror_type = (
            when(fits_decimal, format_string("decimal(%d,%d)", precision, scale))
            .when(type_oid == DATE, "date")
            .when(type_oid == TIMESTAMP, "timestamp_ntz")
            .when(type_oid == TIMESTAMPTZ, "timestamp_ltz")
            .otherwise(get_value_type(type_oid))
        )
        return struct(name.alias("name"), mirror_type.alias("type"))

    return transform("relation.names", build_field)


@cache
def row_identity(image: str) -> Column:
    """Return a row's identity: its table's declared key, hashed unless the key is just `id`.

    Tables with full replica identity have no key, so their rows use `id` or fall back to a hash of all values.
    A table with none of these is insert-only, and its rows are identified by their position in the capture.
    """
    value = "old_values[at]"
    if image == NEW:
        value = (
            f"coalesce(if(substr(kinds, at + 1, 1) = 'u', {value}, NULL), values[at])"
        )
    key_values = f"transform(relation.key_flags, (is_key, at) -> if(is_key OR {HAS_FULL_IDENTITY}, {value}, NULL))"
    return coalesce(
        when(
            expr(IS_KEYED_BY_ID),
            key_value(get(f"{image}values", col("relation.key_place"))),
        ),
        expr(f"sha2(nullif(array_join({key_values}, ','), ''), 256)"),
        expr("seq || '/' || msg_idx" if image == NEW else "NULL"),
    )


def count_duplicate_rows(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the `copies` remaining after `changes` for each row that is identified by all its values.

    The values are returned as `twin`. Deleting an unseen row that predates the replication slot is a no-op.
    """
    key_columns = [*RELATION_KEY, "key"]
    full_identity_changes = changes.where("has_full_identity")

    def select_deltas(condition: str, key: str, delta: str, members: str) -> DataFrame:
        columns = f"{key} AS key", f"{delta} AS change", f"{members} AS members"
        return full_identity_changes.where(condition).selectExpr(
            *RELATION_KEY, *POSITION_COLUMNS, *columns
        )

    row_deltas = select_deltas(
        "row_key IS NULL", "identity", "if(op = 'delete', -1L, 1L)", "members"
    )
    retractions = select_deltas(
        "op = 'update' AND if(old_identity IS NULL, row_key, old_key) IS NULL",
        "coalesce(old_identity, identity)",
        "-1L",
        "old_members",
    )
    deltas = row_deltas.union(retractions)
    existing = stored.join(deltas, key_columns, "left_semi").selectExpr(
        *key_columns, *POSITION_COLUMNS, "copies AS change", "members"
    )
    running_totals = add_running_aggregates(
        deltas.unionByName(existing),
        key_columns,
        [*POSITION_COLUMNS, "change"],
        balance=running_sum(col("change")),
    )
    last_values = "max_by(members, struct(seq, msg_idx, change)) FILTER (WHERE members IS NOT NULL)"
    counts = aggregate(
        running_totals,
        key_columns,
        copies="sum(change) - least(min(balance), 0)",
        twin=last_values,
    )
    return counts.withColumn(
        "twin",
        transform_values("twin", lambda _, value: coalesce(value, lit(JSON_NULL))),
    )


def update_catalog(
    catalog: DataFrame,
    changes: DataFrame,
    declared: DataFrame,
    ledger: Ledger,
    runs: DataFrame,
) -> DataFrame:
    """Return `catalog` updated with the schema versions used by a batch's `changes` or `declared` in its `ledger`.

    A Relation message takes effect without waiting for a row change. However, each run starts by replaying
    old Relation messages, so redeclaring a known version only counts once the run has passed the highest LSN
    reached by the source's earlier `runs`.
    """
    declared = declared.join(_find_replay_ends(ledger, runs), list(RUN_KEY), "left")
    position = "struct(seq, msg_idx)"
    versions = (
        declared.selectExpr(
            *SCHEMA_VERSION_KEY,
            f"if(seq >= replay_end, {position}, NULL) AS last_used",
            f"{position} AS declared_at",
        )
        .unionByName(
            changes.selectExpr(*SCHEMA_VERSION_KEY, f"{position} AS last_used"),
            allowMissingColumns=True,
        )
        .unionByName(
            catalog.selectExpr("*", "true AS is_known"), allowMissingColumns=True
        )
    )
    return aggregate(
        versions,
        SCHEMA_VERSION_KEY,
        last_used="greatest(max(last_used), if(any(is_known), NULL, min(declared_at)))",
    )


def _find_replay_ends(ledger: Ledger, runs: DataFrame) -> DataFrame:
    """Find the first `seq` in the batch at which each run is past the LSN high-water mark of all earlier runs."""
    handled = ledger.rows.where(ADVANCES_PROGRESS).select(*RUN_KEY, "seq", "lsn")
    prior_progress = runs.selectExpr(
        *RUN_KEY, "last_seq AS seq", "applied_lsn AS lsn", "applied_lsn"
    )
    run_progress = aggregate(
        handled.unionByName(prior_progress, allowMissingColumns=True),
        RUN_KEY,
        **{name: f"max({name})" for name in ("seq", "lsn", "applied_lsn")},
    )
    earlier_runs = "PARTITION BY source_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    high_water_marks = broadcast_if_small(
        run_progress.selectExpr(
            *RUN_KEY, "applied_lsn", f"max(lsn) OVER ({earlier_runs}) AS horizon"
        )
    )
    after_replay = handled.join(high_water_marks, list(RUN_KEY)).where(
        "horizon IS NULL OR greatest(lsn, applied_lsn) > horizon"
    )
    return aggregate(after_replay, RUN_KEY, replay_end="min(seq)")


def get_current_relations(catalog: DataFrame) -> DataFrame:
    """Return the current relation for each source table, with the table's `merged_columns`.

    A renamed relation is listed under its latest name. If relations share a name, the most recently used
    one supersedes the others. A column stays in the merged schema as long as any source has it.
    `visible_after` gives, per column, the position up to which rows have no value for it.
    """
    current = last_per_group(
        last_per_group(catalog, RELATION_KEY, ["last_used"]),
        SOURCE_TABLE_KEY,
        ["last_used"],
    )
    columns = current.selectExpr(*RELATION_KEY, *TABLE_KEY, "inline_outer(columns)")
    common_types = aggregate(columns, [*TABLE_KEY, "name"], type=_COMMON_TYPE)
    merged_schemas = aggregate(
        common_types, TABLE_KEY, merged_columns=_collect_per_column("type")
    )

    column_visibility = aggregate(
        columns.join(
            catalog.select(*RELATION_KEY, "columns", "last_used"), list(RELATION_KEY)
        ),
        [*RELATION_KEY, *TABLE_KEY, "name"],
        absent_until="max(last_used) FILTER (WHERE NOT array_contains(columns.name, name))",
    )
    relations = aggregate(
        column_visibility,
        [*RELATION_KEY, *TABLE_KEY],
        visible_after=_collect_per_column("absent_until"),
    )
    return relations.join(merged_schemas, list(TABLE_KEY))


def visible_members() -> Column:
    """Return a row's non-null `members`, excluding columns dropped since it was written, even if later re-added."""
    is_current_column = "col -> col.name = name AND (col.absent_until IS NULL OR struct(seq, msg_idx) > col.absent_until)"
    is_visible = (
        f"value != '{JSON_NULL}' AND exists(visible_after, {is_current_column})"
    )
    return expr(f"map_filter(members, (name, value) -> {is_visible})")


class MirrorSchema:
    """The schema of a mirror table. Column names that would collide in Spark are suffixed with underscores."""

    def __init__(self, merged_columns: Sequence[tuple[str, str]]) -> None:
        used_names = set(_RESERVED_NAMES)
        self._columns: dict[str, tuple[str, str]] = {}
        for source_name, mirror_type in merged_columns:
            name = source_name.replace("`", "_")
            while name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            self._columns[name] = (source_name, mirror_type)

    @property
    def names(self) -> list[str]:
        """The quoted names of the data columns, excluding metadata columns."""
        return [f"`{name}`" for name in self._columns]

    @property
    def description(self) -> str:
        """A human-readable list of the data columns and their types."""
        return ", ".join(
            f"{name} {mirror_type}" for name, (_, mirror_type) in self._columns.items()
        )

    @property
    def schema(self) -> str:
        """The DDL schema of the stored table. JSON is stored as canonical text."""
        data_fields = [
            f"`{name}` {'string' if mirror_type == 'json' else mirror_type}"
            for name, (_, mirror_type) in self._columns.items()
        ]
        return ", ".join([_METADATA_SCHEMA, *data_fields])

    def convert(self, rows: DataFrame) -> DataFrame:
        """Expand `members` into typed columns. Values that fail to cast, such as `NaN`, are kept in `_unconverted`."""
        typed_values = {
            name: (
                col("members")[source_name]
                if mirror_type == "json"
                else col("texts")[source_name].try_cast(mirror_type)
            )
            for name, (source_name, mirror_type) in self._columns.items()
        }
        null_columns = [
            when(typed_values[name].isNull(), source_name)
            for name, (source_name, _) in self._columns.items()
        ]
        return rows.withColumn("texts", _member_texts()).select(
            *(
                col(name).alias(f"_{name}")
                for name in (*RELATION_KEY, "key", "lsn", "copies", "gone")
            ),
            map_filter(
                "members",
                lambda source_name, _: source_name.isin(null_columns).eqNullSafe(True),
            ).alias("_unconverted"),
            *(value.alias(name) for name, value in typed_values.items()),
        )


def _collect_per_column(value_column: str) -> str:
    return f"sort_array(collect_list(struct(name, {value_column})) FILTER (WHERE name IS NOT NULL))"


@cache
def _member_texts() -> Column:
    return transform_values(
        "members", lambda _, json: coalesce(parse_json_string(json), json)
    )
