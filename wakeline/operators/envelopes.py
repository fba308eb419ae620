"""Change envelopes: one typed, self-describing record per inserted, updated or deleted row."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    lit,
    map_from_entries,
    octet_length,
    struct,
    transform,
    when,
)

from wakeline.functions.cells import get_cell_kind
from wakeline.functions.framing import Layout
from wakeline.functions.json_text import key_value, quoted
from wakeline.functions.lsn import lsn_text
from wakeline.operators.events import (
    HANDLED_KINDS,
    kind_is,
    lsn_or_zero,
    scan_open_transactions,
    build_run_timeline,
)
from wakeline.operators.messages import (
    NEW,
    OLD,
    scan_active_relations,
    split_messages,
    add_typed_values,
)
from wakeline.plans.scratch import materialize, release

ROW_DIGEST = "if(row_key IS NULL, sha2(row_json, 256), '')"
"""A row hash used in place of the key when comparing envelopes of keyless rows."""

_decoded_capture_cache: dict[tuple[DataFrame, Layout | None], DataFrame] = {}


@contextmanager
def shared_decoding(events: DataFrame, layout: Layout | None = None) -> Iterator[None]:
    """Decode `events` once and reuse it for all reports called on the same DataFrame instance inside the block.

    Report results stay valid after the block exits, since each materializes the few columns it needs.
    """
    _decoded_capture_cache[events, layout] = materialize(
        decode_capture(events, layout=layout)
    )
    try:
        yield
    finally:
        release(_decoded_capture_cache.pop((events, layout)))


def decode_capture(
    events: DataFrame, *, layout: Layout | None = None, history: DataFrame | None = None
) -> DataFrame:
    """Decode a capture into one row per message, and one for each begin, commit, stop and empty chunk.

    Row messages get the envelope columns `lsn_hex`, `tx_xid`, `op`, `schema_name`, `table_name`,
    `rel_id`, `row_json` and `old_row_json`; their `row_key` and `old_key`; and the whole envelope as
    JSON in `payload`, with its size in `payload_bytes`. Unused columns are pruned and never computed.

    Chunks are split in their input partitions. A single shuffle by run slice then resolves both the open transaction
    and the table definitions. Runs are not yet truncated at stops and invalid chunks: a `Ledger` does that.

    `history` holds the decoded begins, commits and Relation messages that precede `events` and are still in effect.
    """
    if history is None and (events, layout) in _decoded_capture_cache:
        return _decoded_capture_cache[events, layout]
    handled_events = events.where(kind_is(*HANDLED_KINDS)).withColumns(
        {"lsn": lsn_or_zero(), "data_bytes": expr("bigint(coalesce(length(data), 0))")}
    )
    annotated = build_run_timeline(events).annotate(
        split_messages(handled_events, layout),
        scan_open_transactions(events),
        scan_active_relations(events, layout),
        history=history,
    )
    return (
        add_typed_values(annotated.selectExpr("*", "open.*"))
        .withColumns(_envelope_columns())
        .withColumns({"payload": envelope_json(), "row_digest": expr(ROW_DIGEST)})
        .withColumn("payload_bytes", _envelope_bytes())
    )


@cache
def envelope_json() -> Column:
    """Serialize an envelope as compact JSON, omitting `tx_xid` if unknown and `old_row` if absent."""
    quoted_names = quoted(col("schema_name")), quoted(col("table_name"))
    return when(
        col("row_json").isNotNull(),
        _envelope(*quoted_names, col("row_json"), col("old_row_json")),
    )


@cache
def _envelope_bytes() -> Column:
    """Compute the size of `envelope_json` from its parts, so that gating and counting can skip serialization."""
    empty = lit("")
    empty_envelope = _envelope(
        empty, empty, empty, when(col("old_values").isNotNull(), empty)
    )
    row_bytes = _row_bytes(NEW) + coalesce(_row_bytes(OLD), lit(0))
    return row_bytes + col("relation.name_bytes") + octet_length(empty_envelope)


def _envelope(schema: Column, table: Column, row: Column, old_row: Column) -> Column:
    fields = {
        "tx_xid": col("tx_xid").cast("string"),
        "op": concat(lit('"'), "op", lit('"')),
        "schema": schema,
        "table": table,
        "rel_id": col("rel_id").cast("string"),
        "row": row,
        "old_row": old_row,
    }
    serialized_fields = [
        concat(lit(f',"{name}":'), value) for name, value in fields.items()
    ]
    return concat_ws(
        "", lit('{"lsn_hex":"'), "lsn_hex", lit('"'), *serialized_fields, lit("}")
    )


@cache
def unchanged_columns() -> Column:
    """Return the names of the unchanged TOAST columns that the server did not resend, in column order."""
    names = F.filter(
        "relation.names", lambda name, idx: get_cell_kind(col("kinds"), idx) == "u"
    )
    return when(col("kinds").contains("u"), names).otherwise(array())


@cache
def row_members(image: str = NEW, kinds: str = "tbn") -> Column:
    """Return the `NEW` or `OLD` tuple as a map from column name to canonical JSON.

    Cells whose kind is not in `kinds` map to SQL NULL, which by default distinguishes unchanged cells from JSON nulls.
    """
    cell_kinds = col(f"{image}kinds")
    values = col(f"{image}values")

    def build_entry(idx: Column) -> Column:
        return struct(
            col("relation.names")[idx],
            when(get_cell_kind(cell_kinds, idx).isin(*kinds), values[idx]),
        )

    return when(
        values.isNotNull(),
        map_from_entries(transform("relation.member_places", build_entry)),
    )


@cache
def _envelope_columns() -> dict[str, Column]:
    return {
        "lsn_hex": lsn_text(col("lsn")),
        "schema_name": col("relation.schema_name"),
        "table_name": col("relation.table_name"),
        "row_json": _row_json(NEW),
        "old_row_json": _row_json(OLD),
        "row_key": key_value(get("values", col("relation.key_place"))),
        "old_key": key_value(get("old_values", col("relation.key_place"))),
    }


def _row_json(image: str) -> Column:
    values = col(f"{image}values")
    pairs = transform(
        "relation.member_places",
        lambda idx: concat(col("relation.labels")[idx], values[idx]),
    )
    return when(values.isNotNull(), concat(lit("{"), array_join(pairs, ","), lit("}")))


def _row_bytes(image: str) -> Column:
    """Compute a row's JSON size, serializing it only if a cell is omitted as invalid or for a duplicate name."""
    is_complete = col("error").isNull() & (
        array_size("relation.member_places") == array_size("relation.names")
    )
    computed_bytes = col("relation.frame_bytes") + octet_length(
        array_join(f"{image}values", "")
    )
    return (
        when(is_complete, computed_bytes)
        .otherwise(octet_length(_row_json(image)))
        .cast("long")
    )
