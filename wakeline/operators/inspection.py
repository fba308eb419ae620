"""Diagnostic views that expose each decoding stage of a capture as a separate DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    transform,
    when,
)

from wakeline.columns import LOCATION_COLUMNS, POSITION_COLUMNS, RUN_KEY, TABLE_KEY
from wakeline.functions.cells import get_cell_kind, needs_fallback
from wakeline.functions.framing import Layout
from wakeline.functions.lsn import lsn_text
from wakeline.operators.events import (
    CHUNK,
    kind_is,
    filter_live_events,
    lsn_or_zero,
    scan_open_transactions,
    build_run_timeline,
)
from wakeline.operators.ledger import IS_EVENT, Ledger
from wakeline.operators.messages import (
    NEW,
    OLD,
    misfit,
    get_row_messages,
    split_messages,
    add_typed_values,
)
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import broadcast_if_small
from wakeline.plans.timeline import add_running_aggregates, running_count


def annotate_chunks_with_transactions(events: DataFrame) -> DataFrame:
    """Return each live chunk with its formatted LSN and the transaction that was open when it arrived."""
    annotated = build_run_timeline(events).annotate(
        filter_live_events(events), scan_open_transactions(events)
    )
    return annotated.where(kind_is(CHUNK)).select(
        *RUN_KEY,
        "seq",
        "open.tx_xid",
        "open.begin_seq",
        lsn_text(lsn_or_zero()).alias("lsn_hex"),
    )


def list_messages(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """List the messages in all chunks, live or not, with tuples formatted like `t6869,n,u`."""
    messages = split_messages(events.where(kind_is(CHUNK)), layout).where(
        "msg_idx IS NOT NULL"
    )
    return messages.select(
        "source_id",
        *POSITION_COLUMNS,
        "change_idx",
        expr("if(definition IS NULL, op, 'relation') AS msg_type"),
        "rel_id",
        "old_kind",
        _format_tuple(NEW).alias("cells"),
        _format_tuple(OLD).alias("old_cells"),
        col("parse_error").alias("error"),
    )


def match_messages_to_relations(
    events: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return each row message with the table definition active at its position, and whether the two match."""
    status = (
        when(col("relation").isNull(), "unknown_relation")
        .when(misfit(NEW) | misfit(OLD), "column_count")
        .otherwise("ok")
    )
    return (
        get_row_messages(events, layout=layout)
        .withColumn("status", status)
        .selectExpr(
            *LOCATION_COLUMNS,
            "op",
            "rel_id",
            "relation.seq AS relation_seq",
            "relation.msg_idx AS relation_msg_idx",
            "relation.schema_name",
            "relation.table_name",
            "array_size(relation.names) AS column_count",
            "status",
        )
    )


def decode_text_cells(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """One row per text, null or unchanged cell, with its column and its value as canonical JSON."""
    status = expr(
        "CASE WHEN cell_kind = 'n' THEN 'null' WHEN cell_kind = 'u' THEN 'unchanged' "
        "WHEN value_json IS NULL THEN 'bad' ELSE 'ok' END"
    )
    return _explode_typed_cells(
        get_row_messages(events, layout=layout), "cell_kind != 'b'", status
    )


def decode_binary_cells(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return one row per binary cell, with its column and its value as canonical JSON or a base64 fallback."""
    status = (
        when(col("value_json").isNull(), "bad")
        .when(needs_fallback(col("type_oid"), col("cell")), "fallback")
        .otherwise("ok")
    )
    with_binary_cells = get_row_messages(events, layout=layout).where(
        "contains(kinds, 'b') OR contains(old_kinds, 'b')"
    )
    return _explode_typed_cells(with_binary_cells, "cell_kind = 'b'", status)


def find_bad_chunks(ledger: Ledger) -> DataFrame:
    """Return each undecodable live chunk with its error and the number of chunks before and after it in its run."""
    chunks = ledger.rows.where(
        f"kind = '{CHUNK}' AND live AND ({IS_EVENT} OR error IS NOT NULL)"
    )
    chunk_counts = aggregate(chunks.where(IS_EVENT), RUN_KEY, chunks="count(*)")
    numbered = add_running_aggregates(
        chunks.selectExpr(
            *LOCATION_COLUMNS, "lsn", "error", "seq = bad.seq AS ends_run"
        ).where("ends_run IS NOT NULL"),
        RUN_KEY,
        POSITION_COLUMNS,
        chunk_no=running_count(IS_EVENT),
    )
    error_rows = numbered.where("error IS NOT NULL")
    return (
        aggregate(
            error_rows,
            [*RUN_KEY, "seq", "lsn", "ends_run", "chunk_no"],
            error="min_by(error, msg_idx)",
        )
        .join(broadcast_if_small(chunk_counts), list(RUN_KEY))
        .withColumn("lsn_hex", lsn_text(col("lsn")))
        .selectExpr(
            *RUN_KEY,
            "seq",
            "lsn_hex",
            "error",
            "ends_run",
            "chunk_no - 1 AS chunks_before",
            "chunks - chunk_no AS chunks_after",
        )
    )


def profile_columns(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Profile cell kinds and sizes in inserts and updates, per column and type across all sources."""
    sizes = expr("transform(cells, cell -> coalesce(length(cell), 0)) AS sizes")
    ledger = Ledger.of(
        events,
        *TABLE_KEY,
        "relation.names",
        "relation.type_oids",
        "kinds",
        sizes,
        layout=layout,
    )
    cells = (
        ledger.envelopes.where("op != 'delete'")
        .selectExpr("*", "posexplode(names) AS (at, column_name)")
        .selectExpr(
            "*",
            "type_oids[at] AS type_oid",
            "substr(kinds, at + 1, 1) AS cell_kind",
            "sizes[at] AS size",
        )
    )
    return aggregate(
        cells,
        [*TABLE_KEY, "column_name", "type_oid"],
        cells="count(*)",
        null_cells="count_if(cell_kind = 'n')",
        unchanged_cells="count_if(cell_kind = 'u')",
        text_cells="count_if(cell_kind = 't')",
        binary_cells="count_if(cell_kind = 'b')",
        total_bytes="sum(size)",
        max_bytes="bigint(max(size))",
    )


def _format_tuple(image: str) -> Column:
    kinds = col(f"{image}kinds")
    cells = transform(
        f"{image}cells",
        lambda cell, idx: concat_ws("", get_cell_kind(kinds, idx), lower(F.hex(cell))),
    )
    return array_join(cells, ",")


def _explode_typed_cells(
    messages: DataFrame, cell_filter: str, status: Column
) -> DataFrame:
    message_key = ("source_id", *POSITION_COLUMNS)
    tuples = add_typed_values(messages).selectExpr(
        *message_key,
        "relation.names AS column_name",
        "relation.type_oids AS type_oid",
        "stack(2, 'row', kinds, cells, values, 'old_row', old_kinds, old_cells, old_values) "
        "AS (image, kinds, cell, value_json)",
    )
    explode_expr = "posexplode(arrays_zip(column_name, type_oid, cell, value_json)) AS (column_idx, item)"
    return (
        tuples.selectExpr(*message_key, "image", "kinds", explode_expr)
        .selectExpr(
            *message_key,
            "image",
            "column_idx",
            "item.*",
            "substr(kinds, column_idx + 1, 1) AS cell_kind",
        )
        .where(cell_filter)
        .withColumn("status", status)
        .selectExpr(
            *message_key,
            "image",
            "column_idx",
            "column_name",
            "type_oid",
            "status",
            "value_json",
        )
    )
