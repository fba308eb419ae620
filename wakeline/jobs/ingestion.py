"""Ingest raw broker messages and log lines into change tables, quarantining invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.columns import MESSAGE_KEY
from wakeline.operators.feed import (
    ENVELOPE,
    INVALID,
    NOTICE,
    ROW_JSON,
    TX_XID,
    classify_messages,
)
from wakeline.operators.logs import LINE_KEY, parse_logged_envelopes
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.sinks.tables import BY_TABLE, append_missing


def ingest_messages(messages: DataFrame, output: str) -> DataFrame:
    """Route broker messages to `output/changes`, `output/notices` and `output/quarantine`, and return them all."""
    classified = materialize(classify_messages(messages))
    envelopes = classified.where(f"message_type = '{ENVELOPE}'").drop(
        "envelope_bytes", "limit_bytes", "payload"
    )
    notices = classified.where(f"message_type = '{NOTICE}'").drop(
        "row_key", "row_json", "old_row_json", "payload"
    )
    invalid = classified.where(f"message_type = '{INVALID}'").select(*messages.columns)
    run_concurrently(
        messages.sparkSession,
        lambda: append_missing(envelopes, f"{output}/changes", MESSAGE_KEY, BY_TABLE),
        lambda: append_missing(notices, f"{output}/notices", MESSAGE_KEY),
        lambda: append_missing(invalid, f"{output}/quarantine", MESSAGE_KEY),
    )
    return classified


def ingest_logs(lines: DataFrame, output: str) -> DataFrame:
    """Route a log's envelope entries to `output/changes` and `output/quarantine`, and return them all."""
    entries = parse_logged_envelopes(lines, tx_xid=TX_XID, row_json=ROW_JSON)
    entries = materialize(
        entries.selectExpr(
            "* EXCEPT (line_text)", "if(valid, NULL, line_text) AS line_text"
        )
    )
    valid = entries.where("valid").drop("valid", "line_text")
    invalid = entries.where("NOT valid").select(*lines.columns)
    run_concurrently(
        lines.sparkSession,
        lambda: append_missing(valid, f"{output}/changes", LINE_KEY, BY_TABLE),
        lambda: append_missing(invalid, f"{output}/quarantine", LINE_KEY),
    )
    return entries
