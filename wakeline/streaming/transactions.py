"""Buffer changes until they commit so that consumers see each complete transaction exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.columns import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    POSITION_COLUMNS,
    RUN_KEY,
)
from wakeline.functions.framing import Layout
from wakeline.operators.events import BEGIN, COMMIT, kind_is
from wakeline.operators.ledger import RUN_HAS_ENDED, Ledger
from wakeline.operators.transactions import TRANSACTION_KEY, get_first_commits
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import broadcast_if_small, materialize
from wakeline.sinks.batches import BatchLog, DeduplicationStore
from wakeline.streaming.capture import CaptureStream


class TransactionStream(CaptureStream):
    """Appends a transaction's envelopes to `output/released` in the micro-batch that contains its commit.

    Envelopes of a transaction still open at the end of a batch are written to `output/held` once and read
    back once on commit, regardless of how many batches the transaction spans.
    """

    def __init__(
        self, spark: SparkSession, output: str, layout: Layout | None = None
    ) -> None:
        super().__init__(spark, output, layout=layout)
        released_schema = f"{LOCATION_SCHEMA}, payload STRING, commit_seq BIGINT, commit_lsn BIGINT, tx_size BIGINT"
        self.released = BatchLog(spark, f"{output}/released", released_schema)
        buffer_schema = (
            f"{LOCATION_SCHEMA}, begin_seq BIGINT, op STRING, payload STRING"
        )
        self._held = BatchLog(spark, f"{output}/held", buffer_schema)
        self._commits = DeduplicationStore(
            spark,
            f"{output}/commits",
            ["source_id", "commit_lsn"],
            position="commit_lsn",
        )

    def kept_columns(self) -> Sequence[str]:
        return ("begin_seq", "payload")

    def deliver(self, ledger: Ledger, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._release(ledger, batch_id),
            lambda: self._hold(ledger, batch_id),
        )

    def result(self) -> DataFrame:
        return self.released.read().drop("batch_id")

    def _release(self, ledger: Ledger, batch_id: int) -> None:
        valid_df = ledger.rows.where("sound").select(
            *LOCATION_COLUMNS, "kind", "lsn", "begin_seq", "op", "payload"
        )
        events_df = valid_df.unionByName(
            self._held_for(valid_df.where(kind_is(COMMIT)), batch_id),
            allowMissingColumns=True,
        )
        new_commits_df = self._commits.unseen(
            materialize(get_first_commits(events_df)), batch_id
        )
        commit_lookup = LookupTable(new_commits_df.drop("run_id"))
        envelopes_df = commit_lookup.join_to(
            events_df.where("op IS NOT NULL"), TRANSACTION_KEY, salt_by=POSITION_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self.released.write(envelopes_df, batch_id),
            lambda: self._commits.add(
                commit_lookup.rows.where("commit_lsn != 0"), batch_id
            ),
        )

    def _held_for(self, commits_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the envelopes buffered by earlier batches for the given commits."""
        begins_df = self.in_force.latest(batch_id).where(kind_is(BEGIN))
        open_tx_df = begins_df.selectExpr("source_id", "seq AS begin_seq", "arrived_in")
        committed_tx_df = broadcast_if_small(
            commits_df.select(*TRANSACTION_KEY).join(open_tx_df, list(TRANSACTION_KEY))
        )
        min_batch_id = committed_tx_df.selectExpr(
            f"coalesce(min(arrived_in), {batch_id})"
        ).first()[0]
        return self._held.read_batches(range(min_batch_id, batch_id)).join(
            committed_tx_df, list(TRANSACTION_KEY), "left_semi"
        )

    def _hold(self, ledger: Ledger, batch_id: int) -> None:
        boundaries_df = aggregate(
            ledger.rows.where(kind_is(BEGIN, COMMIT)), RUN_KEY, last_boundary="max(seq)"
        )
        pending_df = (
            ledger.envelopes.where(f"begin_seq IS NOT NULL AND NOT {RUN_HAS_ENDED}")
            .join(broadcast_if_small(boundaries_df), list(RUN_KEY), "left")
            .where("last_boundary IS NULL OR seq > last_boundary")
        )
        self._held.write(pending_df, batch_id)
