"""Select the envelopes of a capture, optionally filtered by operation or publication.

Filtered-out messages are never serialized. They are still validated, because any invalid chunk ends its run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, when

from wakeline.columns import LOCATION_COLUMNS, SOURCE_TABLE_KEY, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.table_names import EVENTS_TABLE, is_table
from wakeline.operators.envelopes import decode_capture, unchanged_columns
from wakeline.operators.ledger import Ledger
from wakeline.plans.scratch import broadcast_if_small


def get_change_envelopes(
    events: DataFrame, op: str | None = None, layout: Layout | None = None
) -> DataFrame:
    """Return the envelopes of a capture, optionally filtered to one `op`.

    In addition to the JSON fields, the result has `old_kind`, which indicates whether the old tuple is key-only
    (`K`) or the full row (`O`), and `unchanged_columns`, which distinguishes values not resent from true nulls.
    """
    op_filter = col("op").isNotNull() if op is None else col("op") == op
    header = ("change_idx", "lsn_hex", "tx_xid")
    json_columns = {
        name: when(op_filter, col(name)) for name in ("row_json", "old_row_json")
    }
    body = (*TABLE_KEY, "rel_id", *json_columns, "old_kind", "unchanged_columns")
    decoded = decode_capture(events, layout=layout).withColumns(
        {**json_columns, "unchanged_columns": array_join(unchanged_columns(), ",")}
    )
    return (
        Ledger(decoded, *header, *body)
        .envelopes.where(op_filter)
        .selectExpr(*LOCATION_COLUMNS, *header, "op", *body)
    )


def get_publication_envelopes(
    events: DataFrame, publications: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """The envelopes of the tables that each source's publication names; `public.events` if it names none."""
    published_tables = broadcast_if_small(
        publications.selectExpr(*SOURCE_TABLE_KEY, "true AS named").distinct()
    )
    configured_sources = broadcast_if_small(
        publications.selectExpr("source_id", "true AS configured").distinct()
    )
    decoded = (
        decode_capture(events, layout=layout)
        .join(published_tables, list(SOURCE_TABLE_KEY), "left")
        .join(configured_sources, "source_id", "left")
        .withColumn(
            "wanted",
            when(col("configured"), col("named")).otherwise(is_table(EVENTS_TABLE)),
        )
    )
    ledger = Ledger(decoded, *TABLE_KEY, expr("if(wanted, row_json, NULL) AS row_json"))
    return ledger.envelopes.where("row_json IS NOT NULL").select(
        *LOCATION_COLUMNS, *TABLE_KEY, "op", "row_json"
    )
