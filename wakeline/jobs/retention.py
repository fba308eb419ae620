"""Retention for a stored capture, similar to how a replication slot releases WAL confirmed by its consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.columns import RUN_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.times import timestamp_literal
from wakeline.operators.envelopes import decode_capture
from wakeline.operators.events import STOPPED
from wakeline.operators.gate import apply_size_gate
from wakeline.operators.in_force import (
    IN_FORCE_COLUMNS,
    IN_FORCE_SCHEMA,
    in_force_after,
)
from wakeline.operators.ledger import BAD_CHUNK, STALLED_RUN, Ledger
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, scratch_scope
from wakeline.sinks.batches import StateTable
from wakeline.sinks.spool import Spool
from wakeline.sources.tables import WAL_EVENTS

_RUNS_SCHEMA = (
    "source_id STRING, run_id BIGINT, boundary_seq BIGINT, reason STRING, released_until BIGINT, "
    "released_events BIGINT, released_bytes BIGINT, stopped BOOLEAN, applied_lsn BIGINT"
)
_IS_RELEASED_SQL = "(boundary_seq IS NULL OR seq < boundary_seq)"


class RetainedCapture:
    """The retained events of a capture and the state needed to decode them, stored under `output`.

    Each release writes a new version of `events` and of the `in_force` state at their start, then writes
    `runs` to commit it. Only files containing released events are rewritten, and the superseded files are
    deleted if this application wrote them. The input capture is never modified.
    """

    def __init__(
        self, spark: SparkSession, output: str, layout: Layout | None = None
    ) -> None:
        self._spark, self._layout = spark, layout
        self._events = Spool(spark, f"{output}/events", WAL_EVENTS.schema)
        self._in_force = StateTable(spark, f"{output}/in_force", IN_FORCE_SCHEMA)

        self.runs = StateTable(spark, f"{output}/runs", _RUNS_SCHEMA)
        """Per-run retention boundary, release totals, `applied_lsn`, and whether a `stopped` event was released."""

    def release(self, events: DataFrame, settings: DataFrame, cutoff: datetime) -> None:
        """Ingest new `events` and release each run's events before its retention boundary.

        The boundary is the earliest of the run's stalled chunk under the resolved `settings`, its first bad chunk,
        and its first event captured at or after `cutoff`. Skips the write if there is nothing to ingest or release.
        """
        version = self.runs.next_batch_id()
        with scratch_scope(self._spark):
            retained = self.events()
            new_events = self._unknown(events, retained)
            pending = retained.union(new_events)
            gated = apply_size_gate(
                self._decoded(pending).join(
                    broadcast_if_small(settings), "source_id", "left"
                )
            )
            ledger = Ledger(gated, *IN_FORCE_COLUMNS)
            boundaries = broadcast_if_small(
                _compute_retention_boundaries(pending, ledger, cutoff)
            )
            released = pending.join(boundaries, list(RUN_KEY), "left").where(
                _IS_RELEASED_SQL
            )
            if version and released.isEmpty() and new_events.isEmpty():
                return

            released_live_rows = ledger.rows.join(
                boundaries, list(RUN_KEY), "left"
            ).where(f"live AND {_IS_RELEASED_SQL}")
            in_force = in_force_after(
                released_live_rows, self._in_force.latest(version), version
            )
            runs = broadcast_if_small(
                _update_run_summaries(
                    self.runs.latest(version), released, ledger, boundaries
                )
            )
            bounds = runs.selectExpr(*RUN_KEY, "boundary_seq AS keep_from")
            to_append = (
                new_events.join(boundaries, list(RUN_KEY))
                .where(f"NOT {_IS_RELEASED_SQL}")
                .select(*new_events.columns)
            )
            run_concurrently(
                self._spark,
                lambda: self._events.free(bounds, version, adding=to_append),
                lambda: self._in_force.write(in_force, version),
            )
            self.runs.write(runs, version)
        self._events.settle(version)

    def events(self, continued_by: DataFrame | None = None) -> DataFrame:
        """Return the retained events, plus any in `continued_by` that are not already released or retained."""
        retained = self._events.all_waiting(before=self.runs.next_batch_id())
        return (
            retained
            if continued_by is None
            else retained.union(self._unknown(continued_by, retained))
        )

    def ledger(
        self, *extra_columns: str | Column, continued_by: DataFrame | None = None
    ) -> Ledger:
        """Decode `events(continued_by)` into a ledger, with no size gate, as if nothing had been released."""
        return Ledger(self._decoded(self.events(continued_by)), *extra_columns)

    def report(self) -> DataFrame:
        """Summarize each run's boundary and reason, release totals, and retained event and envelope counts."""
        event_counts = aggregate(self.events(), RUN_KEY, kept_events="count(*)")
        envelope_counts = aggregate(
            self.ledger().envelopes, RUN_KEY, kept_envelopes="count(*)"
        )
        runs = self.runs.latest().select(
            *RUN_KEY, "boundary_seq", "reason", "released_events", "released_bytes"
        )
        totals = runs.join(event_counts, list(RUN_KEY), "left").join(
            envelope_counts, list(RUN_KEY), "left"
        )
        return totals.fillna(0, ["kept_events", "kept_envelopes"])

    def _unknown(self, events: DataFrame, retained: DataFrame) -> DataFrame:
        with_run_state = events.join(self.runs.lookup(), list(RUN_KEY), "left")
        unreleased = with_run_state.where(
            "released_until IS NULL OR seq > released_until"
        )
        return unreleased.join(retained, list(WAL_EVENTS.identity), "left_anti").select(
            *retained.columns
        )

    def _decoded(self, events: DataFrame) -> DataFrame:
        version = self.runs.next_batch_id()
        active_events = events.join(
            self.runs.lookup(version).where("stopped"), list(RUN_KEY), "left_anti"
        )
        return decode_capture(
            active_events, layout=self._layout, history=self._in_force.latest(version)
        )


def _compute_retention_boundaries(
    events: DataFrame, ledger: Ledger, cutoff: datetime
) -> DataFrame:
    recent = aggregate(
        events.where(col("captured_at") >= timestamp_literal(cutoff)),
        RUN_KEY,
        recent_seq="min(seq)",
    )
    candidates = aggregate(
        recent.unionByName(ledger.ends, allowMissingColumns=True),
        RUN_KEY,
        stall_seq="min(stall.seq)",
        bad_seq="min(bad.seq)",
        boundary_seq="min(least(stall.seq, bad.seq, recent_seq))",
    )
    reason = f"CASE boundary_seq WHEN stall_seq THEN '{STALLED_RUN}' WHEN bad_seq THEN '{BAD_CHUNK}' ELSE 'recent' END"
    return candidates.where("boundary_seq IS NOT NULL").selectExpr(
        *RUN_KEY, "boundary_seq", f"{reason} AS reason"
    )


def _update_run_summaries(
    previous: DataFrame, released: DataFrame, ledger: Ledger, boundaries: DataFrame
) -> DataFrame:
    release_stats = released.selectExpr(
        *RUN_KEY,
        "seq AS released_until",
        "1L AS released_events",
        "bigint(length(data)) AS released_bytes",
        f"kind = '{STOPPED}' AS stopped",
    )
    combined = previous.drop("boundary_seq", "reason")
    for updates in (release_stats, ledger.progress(*RUN_KEY), boundaries):
        combined = combined.unionByName(updates, allowMissingColumns=True)
    return aggregate(
        combined,
        RUN_KEY,
        **{
            name: f"max({name})"
            for name in ("boundary_seq", "reason", "released_until", "applied_lsn")
        },
        **{
            name: f"coalesce(sum({name}), 0)"
            for name in ("released_events", "released_bytes")
        },
        stopped="coalesce(any(stopped), false)",
    )
