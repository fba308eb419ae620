"""Track where each run of a decoded capture ends and which of its events were processed.

A run ends at the earliest of:

* A stop event. Events up to and including it are marked `live`.
* A bad chunk, which is discarded entirely. Live events before it are marked `sound`.
* A stalled envelope. Earlier envelopes in its chunk are still sent, but the chunk is not confirmed.
  Sound events before that chunk are marked `handled`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from wakeline.columns import LOCATION_COLUMNS, RUN_KEY
from wakeline.functions.framing import Layout
from wakeline.functions.lsn import lsn_text
from wakeline.operators.envelopes import decode_capture
from wakeline.operators.events import CHUNK, COMMIT, IS_LIVE, STOPPED
from wakeline.operators.gate import (
    DEAD_LETTER,
    PUBLISHED,
    STALLED,
    WITHHELD,
    apply_size_gate,
)
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import COMPRESSED_OPTIONS, broadcast_if_small, materialize

IS_SOUND = f"({IS_LIVE} AND (bad IS NULL OR seq < bad.seq))"
"""True for a live event before its run's first bad chunk. Requires a join to the run's `ends`."""

IS_EVENT = "(msg_idx IS NULL OR msg_idx <= 0)"
"""True for exactly one ledger row per event."""

IS_ENVELOPE = "(op IS NOT NULL AND sound)"
IS_SENT = f"outcome IN ('{PUBLISHED}', '{DEAD_LETTER}')"
ADVANCES_PROGRESS = f"(kind IN ('{COMMIT}', '{CHUNK}') AND handled)"
RUN_HAS_ENDED = "(stop_seq IS NOT NULL OR bad IS NOT NULL OR stall IS NOT NULL)"

STALLED_RUN = "stalled"
BAD_CHUNK = "bad_chunk"
RUN_END_REASON = (
    f"CASE WHEN stall IS NOT NULL THEN '{STALLED_RUN}' WHEN bad IS NOT NULL THEN '{BAD_CHUNK}' "
    f"WHEN stop_seq IS NOT NULL THEN '{STOPPED}' END"
)
"""The reason a run ended, derived from its `ends`; null if the run is still open."""

STALL_ERROR = "payload_too_large"
FAILURES_SCHEMA = (
    "source_id STRING, run_id BIGINT, seq BIGINT, lsn_hex STRING, error STRING, payload_bytes BIGINT, "
    "limit_bytes BIGINT"
)

MESSAGE_COLUMNS = ("destination", "body")
"""The extra columns a ledger must store to provide `messages`."""

_REQUIRED_COLUMNS = (
    *LOCATION_COLUMNS,
    "kind",
    "lsn",
    "op",
    "error",
    "verdict",
    "oversize",
)


class Ledger:
    """A decoded capture, materialized once for reuse across queries.

    `extra_columns` selects the decoded columns to store in addition to positions and outcomes. All other
    columns are pruned and never computed, so a size report, for example, stores no payloads.
    """

    def __init__(self, decoded: DataFrame, *extra_columns: str | Column) -> None:
        if "verdict" in decoded.columns:
            oversize = (
                f"if(verdict = '{STALLED}', struct(payload_bytes, limit_bytes), NULL)"
            )
        else:
            decoded = decoded.withColumn("verdict", lit(PUBLISHED))
            oversize = "CAST(NULL AS STRUCT<payload_bytes BIGINT, limit_bytes BIGINT>)"
        projected = decoded.withColumn("oversize", expr(oversize)).select(
            *_REQUIRED_COLUMNS, *extra_columns
        )
        materialized = materialize(projected, options=COMPRESSED_OPTIONS)

        run_ends = LookupTable(_find_run_ends(materialized))
        self.ends = broadcast(run_ends.rows) if run_ends.is_small else run_ends.rows
        """One row per ended run, with `stop_seq`, its first live `bad` chunk and its first sound `stall`."""

        self.rows = run_ends.join_to(
            materialized, RUN_KEY, "left", salt_by=["seq"]
        ).selectExpr(
            "*",
            f"{IS_LIVE} AS live",
            f"{IS_SOUND} AS sound",
            f"{IS_SOUND} AND (stall IS NULL OR seq < stall.seq) AS handled",
            f"if(seq > stall.seq OR seq = stall.seq AND msg_idx > stall.msg_idx, '{WITHHELD}', verdict) AS outcome",
        )
        """All messages and events, with `live`, `sound` and `handled` flags."""

    @classmethod
    def of(
        cls,
        events: DataFrame,
        *extra_columns: str | Column,
        layout: Layout | None = None,
    ) -> Ledger:
        """Decode a capture without applying the size gate."""
        return cls(decode_capture(events, layout=layout), *extra_columns)

    @classmethod
    def of_fleet(
        cls,
        events: DataFrame,
        settings: DataFrame,
        *extra_columns: str | Column,
        layout: Layout | None = None,
    ) -> Ledger:
        """Decode a capture and apply the size gate to sources that have a limit in the resolved `settings`."""
        decoded = decode_capture(events, layout=layout)
        return cls(
            apply_size_gate(
                decoded.join(broadcast_if_small(settings), "source_id", "left")
            ),
            *extra_columns,
        )

    @classmethod
    def of_connectors(
        cls,
        events: DataFrame,
        settings: DataFrame,
        *extra_columns: str | Column,
        layout: Layout | None = None,
    ) -> Ledger:
        """Decode only the sources present in the resolved `settings` and apply the size gate."""
        settings = broadcast_if_small(settings)
        decoded = decode_capture(
            events.join(settings, "source_id", "left_semi"), layout=layout
        )
        return cls(
            apply_size_gate(decoded.join(settings, "source_id", "left")), *extra_columns
        )

    @property
    def events(self) -> DataFrame:
        """One row per begin, commit, chunk and stop event, live or not."""
        return self.rows.where(IS_EVENT)

    @property
    def envelopes(self) -> DataFrame:
        """The row changes in `sound` chunks, each with its size gate `outcome`."""
        return self.rows.where(IS_ENVELOPE)

    @property
    def messages(self) -> DataFrame:
        """Outgoing broker messages (published envelopes and dead-letter notices), with `subject` and `payload`."""
        outgoing = self.envelopes.where(IS_SENT)
        return outgoing.withColumns(
            {"subject": col("destination"), "payload": col("body")}
        )

    @property
    def failures(self) -> DataFrame:
        """The stall or bad chunk that ended each failed run. Stalls include the payload size and limit."""
        return self.ends.where("stall IS NOT NULL OR bad IS NOT NULL").select(
            *RUN_KEY,
            expr("coalesce(stall.seq, bad.seq) AS seq"),
            lsn_text(coalesce("stall.lsn", "bad.lsn")).alias("lsn_hex"),
            expr(f"if(stall IS NULL, bad.error, '{STALL_ERROR}') AS error"),
            "stall.oversize.*",
        )

    @property
    def handled(self) -> DataFrame:
        """The chunk and commit rows whose `lsn` can be confirmed once `messages` are delivered."""
        return self.rows.where(ADVANCES_PROGRESS)

    def progress(self, *group_by: str) -> DataFrame:
        """Apply `compute_progress` to all handled rows."""
        return compute_progress(self.handled, *group_by)


def compute_progress(handled: DataFrame, *group_by: str) -> DataFrame:
    """Return the confirmable `applied_lsn` and the last `handled_seq` for each source or run in `handled`."""
    return handled.groupBy(*group_by).agg(
        expr("max(lsn) AS applied_lsn"), expr("max(seq) AS handled_seq")
    )


def _find_run_ends(rows: DataFrame) -> DataFrame:
    is_stop = f"kind = '{STOPPED}'"
    has_error = "error IS NOT NULL"
    is_stalled = f"verdict = '{STALLED}'"
    return (
        rows.where(f"{is_stop} OR {has_error} OR {is_stalled}")
        .groupBy(*RUN_KEY)
        .agg(
            expr(f"min(seq) FILTER (WHERE {is_stop}) AS stop_seq"),
            expr(
                f"min(struct(seq, msg_idx, lsn, error)) FILTER (WHERE {has_error}) AS bad"
            ),
            expr(
                f"min(struct(seq, msg_idx, lsn, oversize)) FILTER (WHERE {is_stalled}) AS stall"
            ),
        )
        .selectExpr(
            *RUN_KEY,
            "stop_seq",
            "if(bad.seq > stop_seq, NULL, bad) AS bad",
            "if(stall.seq >= least(stop_seq, bad.seq), NULL, stall) AS stall",
        )
    )
