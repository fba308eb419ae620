"""Split chunks into messages and match row messages to their table definitions."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_size,
    col,
    concat,
    contains,
    expr,
    inline_outer,
    lit,
    octet_length,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from wakeline.functions.cells import number_to_json
from wakeline.functions.common_cells import NEEDS_SLOW_PATH, common_cells_to_json
from wakeline.functions.framing import Layout, chunk_messages
from wakeline.functions.json_text import quoted
from wakeline.operators.events import (
    CHUNK,
    kind_is,
    filter_live_events,
    build_run_timeline,
)
from wakeline.plans.parallel import repartition_if_small
from wakeline.plans.timeline import Scan, previous_non_null

KEY_COLUMN = "id"

# Column prefixes for a message's new and old row images. Only updates can have an old image.
NEW = ""
OLD = "old_"


def split_messages(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Explode chunks into one row per message. Other events and empty chunks keep one row with a null `msg_idx`."""
    messages = chunk_messages(when(kind_is(CHUNK), col("data")), layout)
    return (
        repartition_if_small(events, "source_id", "seq")
        .select("*", inline_outer(messages))
        .drop("data")
    )


def parse_relation_messages(
    events: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Parse the Relation messages in a capture, skipping chunks that lack the tag byte."""
    candidates = events.where(kind_is(CHUNK) & contains("data", lit(b"R")))
    return split_messages(candidates, layout).where("definition IS NOT NULL")


def scan_active_relations(events: DataFrame, layout: Layout | None = None) -> Scan:
    """Build a scan that annotates each message with the `relation` last defined for its `rel_id` in the same run.

    This is an as-of join, implemented as a forward fill so that frequently resent definitions add no cost.
    """
    return Scan(
        {"relation": previous_non_null(declared_relation())},
        within=["rel_id"],
        then_by=["msg_idx"],
        contributors=lambda: parse_relation_messages(events, layout),
    )


def get_row_messages(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the inserts, updates and deletes in all parseable live chunks, each with its `relation` if known."""
    chunks = filter_live_events(events).where(kind_is(CHUNK))
    annotated = build_run_timeline(events).annotate(
        split_messages(chunks, layout), scan_active_relations(events, layout)
    )
    return annotated.where("op IS NOT NULL")


@cache
def misfit(image: str) -> Column:
    """Check whether a tuple's cell count differs from its relation's column count; null if either is missing."""
    return array_size(f"{image}cells") != array_size("relation.names")


def add_typed_values(messages: DataFrame) -> DataFrame:
    """Add `values` and `old_values` (the cells as canonical JSON) and the message's `error`, if any.

    A cell that is invalid for its type becomes null. On a column count mismatch, the whole array is null.
    """
    return (
        messages.withColumns(
            {f"{image}values": _common_values(image) for image in (NEW, OLD)}
        )
        .withColumns({f"{image}values": _all_values(image) for image in (NEW, OLD)})
        .withColumn("error", _first_error())
    )


@cache
def _first_error() -> Column:
    def has_bad_cell(image: str) -> Column:
        # JSON text is never empty, so array_contains returns null exactly when the array has a null element.
        return expr(
            f"{image}values IS NOT NULL AND array_contains({image}values, '') IS NULL"
        )

    return (
        when(col("op").isNull(), col("parse_error"))
        .when(col("relation").isNull(), "unknown_relation")
        .when(misfit(OLD), "column_count")
        .when(has_bad_cell(OLD), "bad_cell")
        .when(misfit(NEW), "column_count")
        .when(has_bad_cell(NEW), "bad_cell")
    )


@cache
def _common_values(image: str) -> Column:
    defaults = {
        "relation.type_oids": array(),
        f"{image}kinds": lit(""),
        f"{image}cells": array(),
    }
    return common_cells_to_json(
        *(
            when(~misfit(image), col(name)).otherwise(empty)
            for name, empty in defaults.items()
        )
    )


@cache
def _all_values(image: str) -> Column:
    cells = col(f"{image}cells")
    values = col(f"{image}values")

    def apply_slow_path(value: Column, idx: Column) -> Column:
        number = number_to_json(
            col("relation.type_oids")[idx], cells[idx].cast("string")
        )
        return when(value == NEEDS_SLOW_PATH, number).otherwise(value)

    resolved = when(
        array_contains(values, NEEDS_SLOW_PATH), transform(values, apply_slow_path)
    ).otherwise(values)
    return when(~misfit(image), resolved)


@cache
def declared_relation() -> Column:
    """Flatten a Relation message's definition into arrays and precompute the metadata shared by its rows.

    `member_places` lists the indices of the columns in a row's JSON, sorted by name and keeping only the
    last of any duplicate names. `labels` holds each column's JSON key prefix (`"name":`).
    `frame_bytes` is the JSON size excluding values, and `name_bytes` is the size of the quoted schema and table names.
    """
    names = col("definition.columns.name")
    type_oids = col("definition.columns.type_oid")
    quoted_names = (
        quoted(col(f"definition.{name}")) for name in ("schema_name", "table_name")
    )

    def format_label(name: Column) -> Column:
        return concat(quoted(name), lit(":"))

    def find_indices(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return array_compact(
            transform(items, lambda item, idx: when(predicate(item), idx))
        )

    def find_last_index(name: Column) -> Column:
        return (array_size(names) - array_position(reverse(names), name)).cast("int")

    relation = struct(
        "seq",
        "msg_idx",
        "definition.schema_name",
        "definition.table_name",
        "definition.replica_identity",
        names.alias("names"),
        type_oids.alias("type_oids"),
        col("definition.columns.type_mod").alias("type_mods"),
        col("definition.columns.is_key").alias("key_flags"),
        transform(names, format_label).alias("labels"),
        transform(sort_array(array_distinct(names)), find_last_index).alias(
            "member_places"
        ),
        (
            octet_length(
                array_join(transform(array_distinct(names), format_label), ",")
            )
            + 2
        ).alias("frame_bytes"),
        octet_length(concat(*quoted_names)).alias("name_bytes"),
        array_max(find_indices(names, lambda name: name == KEY_COLUMN)).alias(
            "key_place"
        ),
    )
    return when(col("definition").isNotNull(), relation)
