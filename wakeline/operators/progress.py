"""Track each connector's replication progress and the order of its outgoing messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.columns import ENVELOPE_KEY, POSITION_COLUMNS, RUN_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.lsn import lsn_text
from wakeline.operators.events import CHUNK, COMMIT, kind_is
from wakeline.operators.ledger import BAD_CHUNK, ADVANCES_PROGRESS, STALLED_RUN, Ledger
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import (
    Scan,
    Timeline,
    add_running_aggregates,
    previous_non_null,
    running_count,
    running_max,
)


def trace_applied_lsn(
    events: DataFrame, settings: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return the LSN a source can confirm after each commit and chunk. It never decreases, even during replays."""
    ledger = Ledger.of_fleet(events, settings, layout=layout)
    progress_events = ledger.events.where(kind_is(COMMIT, CHUNK)).select(
        *RUN_KEY, "seq", "kind", "lsn", "handled"
    )
    return add_running_aggregates(
        progress_events,
        ["source_id"],
        ["seq"],
        applied_lsn=running_max(expr("if(handled, lsn, NULL)")),
    )


def get_last_positions(
    events: DataFrame, settings: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return the latest handled commit and chunk for each run. These do not necessarily have the highest LSNs."""
    commit_seq, chunk_seq = (
        f"if(kind = '{kind}', seq, NULL)" for kind in (COMMIT, CHUNK)
    )
    latest = aggregate(
        Ledger.of_fleet(events, settings, layout=layout).rows.where(ADVANCES_PROGRESS),
        RUN_KEY,
        last_commit_seq=f"max({commit_seq})",
        last_commit_lsn=f"max_by(lsn, {commit_seq})",
        last_chunk_seq=f"max({chunk_seq})",
        last_chunk_lsn=f"max_by(lsn, {chunk_seq})",
    )
    return events.select(*RUN_KEY).distinct().join(latest, list(RUN_KEY), "left")


def compute_source_lag(
    events: DataFrame, settings: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Compute each source's replication lag in bytes: its highest observed LSN minus the LSN it can confirm."""
    head_lsns = aggregate(events, ["source_id"], head_lsn="max(coalesce(lsn, 0))")
    applied_lsns = Ledger.of_fleet(events, settings, layout=layout).progress(
        "source_id"
    )
    return head_lsns.join(applied_lsns, "source_id", "left").select(
        "source_id",
        "head_lsn",
        "applied_lsn",
        expr("head_lsn - applied_lsn AS lag_bytes"),
        lsn_text(col("head_lsn")).alias("head_lsn_hex"),
        lsn_text(col("applied_lsn")).alias("applied_lsn_hex"),
    )


def get_connector_status(
    settings: DataFrame, runs: DataFrame, counts: DataFrame
) -> DataFrame:
    """Build one status row per connector from the `ending` and `applied_lsn` of its `runs` and per-source `counts`.

    The status is `invalid` for invalid settings, `idle` if there are no events, or otherwise the status of
    the latest run: `stalled`, `bad_chunk`, `stopped` or `open`.
    """
    source_summary = aggregate(
        runs,
        ["source_id"],
        last_ending="max_by(coalesce(ending, 'open'), run_id)",
        failed_runs=f"count_if(ending IN ('{STALLED_RUN}', '{BAD_CHUNK}'))",
        applied_lsn="max(applied_lsn)",
    )
    count_columns = [*counts.drop("source_id").columns, "failed_runs"]
    return (
        settings.join(source_summary, "source_id", "left")
        .join(counts, "source_id", "left")
        .selectExpr(
            "source_id",
            "sink",
            "if(valid, coalesce(last_ending, 'idle'), 'invalid') AS status",
            *(f"coalesce({name}, 0) AS {name}" for name in count_columns),
            "applied_lsn",
        )
    )


def add_sequence_numbers(messages: DataFrame) -> DataFrame:
    """Number outgoing messages per source and per subject, so that a consumer of any subject can detect gaps."""
    message_keys = messages.select(*ENVELOPE_KEY, "subject")
    timeline = Timeline(message_keys, ["source_id"], POSITION_COLUMNS)
    numbered_by_source = materialize(
        timeline.annotate(message_keys, Scan({"source_no": running_count()}))
    )
    subject_aggregates = {
        "subject_no": running_count(),
        "previous_source_no": previous_non_null(col("source_no")),
    }
    sequence_numbers = timeline.annotate(
        numbered_by_source, Scan(subject_aggregates, within=["subject"])
    ).drop("subject")
    return messages.join(sequence_numbers, list(ENVELOPE_KEY)).selectExpr(
        *messages.columns, "source_no", *subject_aggregates
    )
