"""Detect a stall near the start of a long run without decoding all the events after it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from wakeline.columns import RUN_KEY
from wakeline.operators.ledger import Ledger
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable

TRIAL_EVENTS_SETTING = "spark.wakeline.stallTrialEvents"
"""Config key for the minimum number of potentially prunable events that justifies a trial's extra Spark jobs."""
DEFAULT_TRIAL_EVENTS = 200_000

_HEADS_PER_RUN = 16


def prune_after_early_stalls(
    events: DataFrame,
    settings: DataFrame,
    decode_and_gate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop the stored `events` that are certain to be withheld. `decode_and_gate` must accept any subset of them.

    A chunk over its source's size limit suggests a stall, so a trial decodes and gates the run's prefix, to slightly
    past that chunk. If the prefix stalls, the run is truncated after the stalled chunk. All other runs are unchanged.
    """
    min_events = int(
        events.sparkSession.conf.get(TRIAL_EVENTS_SETTING, str(DEFAULT_TRIAL_EVENTS))
    )
    if events.count() < min_events:
        return events
    limits = settings.where("NOT dead_letter_oversized").select(
        "source_id", "limit_bytes"
    )
    run_stats = aggregate(
        events.join(limits, "source_id"),
        RUN_KEY,
        n_events="count(*)",
        hint="min(seq) FILTER (WHERE length(data) > limit_bytes)",
        margin=f"max(seq) div {_HEADS_PER_RUN} - min(seq) div {_HEADS_PER_RUN}",
        middle="min(seq) div 2 + max(seq) div 2",
    )
    candidate_runs = LookupTable(
        run_stats.where("hint < middle - margin").selectExpr(
            *RUN_KEY, "n_events", "hint + margin AS last_tried"
        )
    )
    if (candidate_runs.rows.selectExpr("sum(n_events)").first()[0] or 0) < min_events:
        return events

    trial_events = (
        candidate_runs.join_to(events, RUN_KEY, salt_by=["seq"])
        .where("seq <= last_tried")
        .select(*events.columns)
    )
    stalls = LookupTable(
        Ledger(decode_and_gate(trial_events))
        .ends.where("stall IS NOT NULL")
        .selectExpr(*RUN_KEY, "stall.seq AS last_needed")
    )
    with_cutoff = stalls.join_to(events, RUN_KEY, "left", salt_by=["seq"])
    return with_cutoff.where("last_needed IS NULL OR seq <= last_needed").select(
        *events.columns
    )
