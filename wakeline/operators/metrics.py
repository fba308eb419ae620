"""Metrics on capture volume and size gate outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.columns import RUN_KEY, SOURCE_TABLE_KEY, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.operators.changes import CAPTURE_DEDUP_KEY, CHANGE_COLUMNS
from wakeline.operators.events import CHUNK, filter_live_events
from wakeline.operators.ledger import Ledger
from wakeline.plans.grouping import aggregate, count_distinct_in_blocks
from wakeline.plans.scratch import broadcast_if_small, materialize
from wakeline.plans.timeline import add_running_aggregates, previous_non_null

CANDIDATE_LIMITS = (1024, 2500, 4096, 16_384, 65_536, 786_432)

PERCENTILE_ACCURACY = 10_000
"""Accuracy for `percentile_approx`. The relative rank error is at most 1 / accuracy."""


def count_live_events(events: DataFrame) -> DataFrame:
    """Count live begin, commit, chunk and stop events per source."""
    return aggregate(
        filter_live_events(events), ["source_id", "kind"], events="count(*)"
    )


def summarize_changes(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Count envelopes and distinct changes, transactions and keys per table and operation across all sources.

    All counts are exact. Envelopes are deduplicated into changes and then rolled up by key, so each
    aggregation builds on the previous one. Transaction IDs are dense, so they are counted with bitmaps.
    """
    envelopes = Ledger.of(events, *CHANGE_COLUMNS, "tx_xid", layout=layout).envelopes
    group_keys = [*SOURCE_TABLE_KEY, "op"]
    changes = aggregate(envelopes, CAPTURE_DEDUP_KEY, copies="count(*)")
    key_counts = aggregate(
        changes, [*group_keys, "row_key"], copies="sum(copies)", changes="count(*)"
    )
    return aggregate(
        key_counts.unionByName(
            count_distinct_in_blocks(envelopes, group_keys, "tx_xid"),
            allowMissingColumns=True,
        ),
        [*TABLE_KEY, "op"],
        envelopes="sum(copies)",
        changes="sum(changes)",
        sources="count(DISTINCT source_id)",
        transactions="coalesce(sum(n_distinct), 0)",
        row_keys="count(row_key)",
    )


def count_deliveries(
    events: DataFrame, settings: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Count envelopes and bytes by source, original `subject`, operation and size gate outcome."""
    ledger = Ledger.of_connectors(
        events, settings, "subject", "payload_bytes", layout=layout
    )
    group_keys = ["source_id", "subject", "op", "outcome"]
    return aggregate(
        ledger.envelopes,
        group_keys,
        envelopes="count(*)",
        envelope_bytes="sum(payload_bytes)",
    )


def compute_size_distributions(
    events: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Compute per-source distributions of chunk size, envelopes per chunk and envelope size."""
    ledger = Ledger.of(events, "data_bytes", "payload_bytes", layout=layout)
    received = ledger.events.where(f"kind = '{CHUNK}' AND (sound OR seq = bad.seq)")
    decoded = aggregate(
        ledger.rows.where(f"kind = '{CHUNK}' AND sound"),
        ["source_id", "seq"],
        envelopes="count(op)",
    )
    metric_values = (
        received.selectExpr(
            "source_id", "'chunk_bytes' AS metric", "data_bytes AS value"
        )
        .union(decoded.selectExpr("source_id", "'envelopes_per_chunk'", "envelopes"))
        .union(
            ledger.envelopes.selectExpr(
                "source_id", "'envelope_bytes'", "payload_bytes"
            )
        )
    )
    summary = aggregate(
        metric_values,
        ["source_id", "metric"],
        value_count="count(*)",
        total="sum(value)",
        smallest="min(value)",
        largest="max(value)",
        marks=f"percentile_approx(value, array(0.5, 0.9, 0.99), {PERCENTILE_ACCURACY})",
    )
    return summary.selectExpr(
        "* EXCEPT (marks)", "marks[0] AS p50", "marks[1] AS p90", "marks[2] AS p99"
    )


def sweep_size_limits(
    events: DataFrame,
    limits: Sequence[int] = CANDIDATE_LIMITS,
    layout: Layout | None = None,
) -> DataFrame:
    """Count the envelopes that would be dead-lettered or blocked by a stall, per source and candidate limit."""
    envelopes = Ledger.of(events, "payload_bytes", layout=layout).envelopes
    sizes = envelopes.selectExpr(
        *RUN_KEY, "struct(seq, msg_idx) AS at", "payload_bytes"
    )
    first_oversized = ", ".join(
        f"min(at) FILTER (WHERE payload_bytes > {limit})" for limit in limits
    )
    stalls = aggregate(
        sizes.where(f"payload_bytes > {min(limits)}"),
        RUN_KEY,
        stalls=f"array({first_oversized})",
    )
    limit_literals = ", ".join(f"{limit}L" for limit in limits)
    sizes_by_limit = sizes.join(
        broadcast_if_small(stalls), list(RUN_KEY), "left"
    ).selectExpr(
        "*", f"posexplode(array({limit_literals})) AS (candidate, limit_bytes)"
    )
    return aggregate(
        sizes_by_limit,
        ["source_id", "limit_bytes"],
        envelopes="count(*)",
        oversized="count_if(payload_bytes > limit_bytes)",
        oversized_bytes="sum(if(payload_bytes > limit_bytes, payload_bytes, 0))",
        stalled_runs="count_if(at = stalls[candidate])",
        held_back="count_if(at >= stalls[candidate])",
    )


def compute_restart_costs(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Compute the source downtime before each run and the volume it replayed from earlier runs."""
    spans = aggregate(
        events,
        RUN_KEY,
        started_at="min_by(captured_at, seq)",
        ended_at="max_by(captured_at, seq)",
    )
    spans = materialize(spans)
    spans = add_running_aggregates(
        spans,
        ["source_id"],
        ["run_id"],
        offline_since=previous_non_null(spans["ended_at"]),
    )

    envelopes = Ledger.of(
        events, *CHANGE_COLUMNS, "payload_bytes", layout=layout
    ).envelopes
    sent_totals = aggregate(
        envelopes, RUN_KEY, envelopes="count(*)", bytes="sum(payload_bytes)"
    )
    copies_per_run = aggregate(
        envelopes,
        [*CAPTURE_DEDUP_KEY, "run_id"],
        copies="count(*)",
        bytes="sum(payload_bytes)",
    )
    first_seen = aggregate(
        copies_per_run.withColumnRenamed("run_id", "sent_in"),
        CAPTURE_DEDUP_KEY,
        run_id="min(sent_in)",
        copies="min_by(copies, sent_in)",
        bytes="min_by(bytes, sent_in)",
    )
    first_seen_totals = aggregate(
        first_seen, RUN_KEY, fresh="sum(copies)", fresh_bytes="sum(bytes)"
    )
    return (
        spans.join(sent_totals, list(RUN_KEY), "left")
        .join(first_seen_totals, list(RUN_KEY), "left")
        .fillna(0, ["envelopes", "bytes", "fresh", "fresh_bytes"])
        .selectExpr(
            *RUN_KEY,
            "started_at",
            "ended_at",
            "unix_micros(started_at) - unix_micros(offline_since) AS downtime_us",
            "envelopes",
            "envelopes - fresh AS replayed",
            "bytes - fresh_bytes AS replayed_bytes",
        )
    )
