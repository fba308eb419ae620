"""Recover oversized changes by delivering stalled backlogs and redriving dead letters."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    map_entries,
    octet_length,
    struct,
    transform,
)

from wakeline.columns import (
    ENVELOPE_KEY,
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    ROW_KEY,
    RUN_KEY,
)
from wakeline.functions.framing import Layout
from wakeline.operators.changes import CAPTURE_DEDUP_KEY, CHANGE_COLUMNS, effects
from wakeline.operators.envelopes import row_members
from wakeline.operators.gate import DEAD_LETTER, GATE_INPUTS, PUBLISHED, apply_size_gate
from wakeline.operators.ledger import FAILURES_SCHEMA, STALL_ERROR, Ledger
from wakeline.operators.messages import NEW
from wakeline.operators.settings import uniform_settings
from wakeline.plans.grouping import aggregate, first_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, materialize, releases_scratch
from wakeline.sinks.batches import BatchLog
from wakeline.sinks.tables import BY_SUBJECT, append_missing

logger = logging.getLogger(__name__)

_RUN_PROGRESS_SCHEMA = (
    "source_id STRING, run_id BIGINT, applied_lsn BIGINT, handled_seq BIGINT"
)


def deliver_backlog(decoded: DataFrame, limit_bytes: int, output: str) -> DataFrame:
    """Resume each run from its checkpoint in `output/passes`, stalling at the first envelope over `limit_bytes`.

    A stalled chunk is not recorded as handled, so a later pass with a higher limit resumes from it.
    Each stall is written to `output/pass_failures` with its size and limit. Returns the envelopes in
    `output/delivered`, each with its `delivered_pass`, and those still pending.
    """
    spark = decoded.sparkSession
    progress_log = BatchLog(spark, f"{output}/passes", _RUN_PROGRESS_SCHEMA)
    failure_log = BatchLog(spark, f"{output}/pass_failures", FAILURES_SCHEMA)
    pass_id = max(progress_log.batch_ids(), default=0) + 1

    checkpoints = broadcast_if_small(
        aggregate(progress_log.read(), RUN_KEY, resume_after="max(handled_seq)")
    )
    backlog = decoded.join(checkpoints, list(RUN_KEY), "left").where(
        "resume_after IS NULL OR seq > resume_after"
    )
    size_checked = apply_size_gate(backlog.withColumns(uniform_settings(limit_bytes)))
    ledger = Ledger(size_checked, "subject", "payload", "payload_bytes")
    envelopes = ledger.envelopes.selectExpr(
        *LOCATION_COLUMNS,
        "subject",
        "payload_bytes",
        f"if(outcome = '{PUBLISHED}', {pass_id}, NULL) AS delivered_pass",
        "outcome",
        "payload",
    )

    is_published = col("outcome") == PUBLISHED
    stored, *_ = run_concurrently(
        spark,
        lambda: append_missing(
            envelopes.where(is_published),
            f"{output}/delivered",
            ENVELOPE_KEY,
            BY_SUBJECT,
        ),
        lambda: failure_log.write(ledger.failures, pass_id),
        lambda: _log_stalls(ledger, limit_bytes),
    )
    progress_log.write(ledger.progress(*RUN_KEY), pass_id)
    return stored.unionByName(envelopes.where(~is_published)).drop("payload")


def materialize_backlog_input(decoded: DataFrame) -> DataFrame:
    """Materialize a decoded capture with only the columns that `deliver_backlog` reads, for reuse across passes."""
    return materialize(
        decoded.selectExpr(
            *LOCATION_COLUMNS, "kind", "lsn", "error", "payload", *GATE_INPUTS
        )
    )


@releases_scratch
def redrive_dead_letters(
    events: DataFrame, settings: DataFrame, output: str, layout: Layout | None = None
) -> DataFrame:
    """Append to `output/recovered` the full envelopes of changes that were only sent as dead-letter notices.

    `superseded` indicates that a later change modified the same row, so republishing would
    overwrite newer data. `largest_column` names the column that contributes most to the size.
    """
    columns_by_size = transform(
        map_entries(row_members(NEW, "tbnu")),
        lambda entry: struct(-octet_length(entry["value"]), entry["key"].alias("name")),
    )
    payload_columns = ("subject", "payload", "payload_bytes")
    largest_column = array_min(columns_by_size)["name"].alias("largest_column")
    ledger = Ledger.of_connectors(
        events,
        settings,
        *CHANGE_COLUMNS,
        *payload_columns,
        largest_column,
        layout=layout,
    )
    changes = first_per_group(
        ledger.envelopes.select(
            *LOCATION_COLUMNS, "lsn", "op", *CHANGE_COLUMNS, "outcome"
        ),
        CAPTURE_DEDUP_KEY,
        POSITION_COLUMNS,
        lost=f"any(outcome = '{DEAD_LETTER}') AND NOT any(outcome = '{PUBLISHED}')",
    )
    changes = materialize(changes)
    row_summary = aggregate(
        effects(changes),
        ROW_KEY,
        last_touch="max(struct(seq, msg_idx))",
        affected="any(lost)",
    )
    dead_letters = (
        LookupTable(row_summary.where("affected"))
        .join_to(
            changes.where("lost").withColumn("key", col("row_key")),
            ROW_KEY,
            "left",
            salt_by=POSITION_COLUMNS,
        )
        .selectExpr(
            *ENVELOPE_KEY,
            "coalesce(last_touch > struct(seq, msg_idx), false) AS superseded",
        )
    )
    recovered = ledger.envelopes.join(
        broadcast_if_small(dead_letters), list(ENVELOPE_KEY)
    ).selectExpr(
        *LOCATION_COLUMNS,
        "subject",
        "row_key",
        "payload",
        "payload_bytes",
        "largest_column",
        "superseded",
    )
    return append_missing(recovered, f"{output}/recovered", ENVELOPE_KEY, BY_SUBJECT)


def _log_stalls(ledger: Ledger, limit_bytes: int) -> None:
    stalls = ledger.failures.where(f"error = '{STALL_ERROR}'")
    run_count, max_payload_bytes = stalls.selectExpr(
        "count(*)", "max(payload_bytes)"
    ).first()
    if run_count:
        logger.error(
            "%d runs stalled on payloads of up to %d bytes; the limit is %d",
            run_count,
            max_payload_bytes,
            limit_bytes,
        )
