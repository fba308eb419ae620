"""The schema catalog built from a capture's Relation messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from wakeline.columns import (
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    RUN_KEY,
    SOURCE_TABLE_KEY,
    TABLE_KEY,
)
from wakeline.functions.cells import get_value_type
from wakeline.functions.framing import Layout
from wakeline.operators.events import filter_live_events
from wakeline.operators.ledger import Ledger
from wakeline.operators.messages import parse_relation_messages
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import (
    add_running_aggregates,
    next_non_null,
    previous_non_null,
)


def relation_versions(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return one row per Relation message in a live chunk, valid until its run redefines that `rel_id`."""
    relations = materialize(
        parse_relation_messages(filter_live_events(events), layout=layout).select(
            *LOCATION_COLUMNS, "rel_id", "definition"
        )
    )
    versions = add_running_aggregates(
        relations,
        [*RUN_KEY, "rel_id"],
        POSITION_COLUMNS,
        successor=next_non_null(struct(*POSITION_COLUMNS)),
    )
    column_text = "concat_ws(':', col.name, string(col.type_oid), string(col.type_mod), if(col.is_key, '1', '0'))"
    return versions.selectExpr(
        *LOCATION_COLUMNS,
        "rel_id",
        "definition.schema_name",
        "definition.table_name",
        "definition.replica_identity",
        "array_size(definition.columns) AS column_count",
        f"array_join(transform(definition.columns, col -> {column_text}), ',') AS column_list",
        "successor.seq AS valid_to_seq",
        "successor.msg_idx AS valid_to_msg_idx",
    )


def get_valid_definitions(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the table definitions that a connector processed, one row per Relation message."""
    ledger_rows = Ledger.of(events, "rel_id", "definition", layout=layout).rows
    return ledger_rows.where("sound AND definition IS NOT NULL").select(
        *LOCATION_COLUMNS, "rel_id", "definition.*"
    )


def detect_schema_changes(definitions: DataFrame) -> DataFrame:
    """Return the differences between successive definitions of each relation, from `get_valid_definitions`.

    Only the first occurrence of a definition counts, so resends and replays are not reported as changes.
    """
    typed_columns = "transform(columns, col -> struct(col.name AS name, col.type_oid || ':' || col.type_mod AS type))"
    schemas = definitions.withColumn(
        "shape",
        expr(
            f"struct(schema_name, table_name, replica_identity, {typed_columns} AS columns)"
        ),
    )
    first_occurrences = aggregate(
        schemas, ["source_id", "rel_id", "shape"], first="min(struct(seq, msg_idx))"
    )
    schema_pairs = add_running_aggregates(
        materialize(
            first_occurrences.select("source_id", "rel_id", "first.*", "shape")
        ),
        ["source_id", "rel_id"],
        POSITION_COLUMNS,
        prior=previous_non_null(col("shape")),
    ).where("prior IS NOT NULL")

    def build_diff_expr(change_type: str, column_name: str, value_template: str) -> str:
        old = value_template.format("prior")
        new = value_template.format("shape")
        return f"struct({change_type} AS aspect, {column_name} AS column_name, {old} AS old_value, {new} AS new_value)"

    name_diff = build_diff_expr(
        "'renamed'", "''", "{0}.schema_name || '.' || {0}.table_name"
    )
    identity_diff = build_diff_expr("'identity'", "''", "string({0}.replica_identity)")
    type_diff = build_diff_expr(
        "'retyped'",
        "wanted",
        "try_element_at(filter({0}.columns, col -> col.name = wanted), -1).type",
    )
    column_diffs = f"transform(array_union(prior.columns.name, shape.columns.name), wanted -> {type_diff})"
    return (
        schema_pairs.selectExpr(
            "source_id",
            "rel_id",
            *POSITION_COLUMNS,
            f"inline(array({name_diff}, {identity_diff}) || {column_diffs})",
        )
        .where("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "source_id",
            "rel_id",
            *POSITION_COLUMNS,
            "CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'dropped' ELSE aspect END "
            "AS change_type",
            "column_name",
            "old_value",
            "new_value",
        )
    )


def merge_schemas(definitions: DataFrame) -> DataFrame:
    """Resolve one compatible type per column across `get_valid_definitions` rows and count the sources that have it."""
    distinct_schemas = materialize(
        aggregate(
            definitions,
            [*SOURCE_TABLE_KEY, "columns"],
            last="max(struct(seq, msg_idx))",
        )
    )
    source_tables = aggregate(
        distinct_schemas, SOURCE_TABLE_KEY, table_last="max(last)"
    )
    columns = distinct_schemas.join(source_tables, list(SOURCE_TABLE_KEY)).selectExpr(
        *SOURCE_TABLE_KEY, "last = table_last AS is_current", "inline(columns)"
    )
    merged = aggregate(
        columns.withColumns(
            {"column_name": col("name"), "value_type": get_value_type(col("type_oid"))}
        ),
        [*TABLE_KEY, "column_name"],
        type_oids="array_join(CAST(sort_array(collect_set(type_oid)) AS ARRAY<STRING>), ',')",
        target_type="if(min(value_type) = max(value_type), min(value_type), 'string')",
        conflict="min(value_type) != max(value_type)",
        column_sources="count(DISTINCT source_id)",
        current_sources="count(DISTINCT source_id) FILTER (WHERE is_current)",
    )
    return merged.join(
        aggregate(source_tables, TABLE_KEY, table_sources="count(*)"), list(TABLE_KEY)
    ).selectExpr(
        *TABLE_KEY,
        "column_name",
        "type_oids",
        "target_type",
        "conflict",
        "table_sources",
        "column_sources",
        "current_sources",
    )
