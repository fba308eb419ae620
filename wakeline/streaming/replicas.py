"""Tables maintained incrementally from the live feed.

Duplicates can arrive arbitrarily late, so these jobs track every change. That state is a stored table joined
with each batch, rather than operator state, so neither its size nor a hot key overloads an executor.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from wakeline.columns import ROW_KEY, ROW_SCHEMA, SOURCE_TABLE_KEY
from wakeline.functions.json_text import parse_decimal
from wakeline.functions.strict_json import KEY, STRING
from wakeline.functions.table_names import ACCOUNTS_TABLE, PAYMENTS_TABLE, is_table
from wakeline.operators.changes import DEDUP_KEY, IS_PUT, ROW_AFTER, effects
from wakeline.operators.feed import (
    ENVELOPE,
    INVALID,
    ROW_JSON,
    deduplicate_envelopes,
    get_keyed_changes,
    parse_payloads,
    filter_keyed_envelopes,
)
from wakeline.plans.grouping import aggregate, last_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.parallel import run_concurrently
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import Scan, Timeline, next_non_null
from wakeline.sinks.batches import BatchLog, DeduplicationStore, StateTable
from wakeline.sinks.buckets import BucketedTable, SecondaryIndex
from wakeline.sinks.effect_log import EffectLog
from wakeline.sources.tables import BROKER_MESSAGES
from wakeline.streaming.job import StreamJob


class ReplicaStream(StreamJob):
    """Maintains `output/replica` from messages that may arrive out of order.

    A change is ordered by the lowest `stream_seq` among its duplicates. If that duplicate arrives last, the change
    moves earlier and another may become the latest for its row, so the effects of all changes are also stored.
    A deleted row remains as a tombstone with a null `row_json`, so that an older change cannot restore it.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._effects = EffectLog(spark, f"{output}/effects", "row_json STRING")
        schema = f"{ROW_SCHEMA}, row_json STRING, lsn BIGINT, stream_seq BIGINT"
        self.replica = BucketedTable(
            spark, f"{output}/replica", schema, ROW_KEY, keep_history=False
        )
        self.quarantine = BatchLog(
            spark, f"{output}/quarantine", BROKER_MESSAGES.schema
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch, row_json=ROW_JSON)
        parsed = materialize(
            parsed.withColumn(
                "payload", expr(f"if(message_type = '{INVALID}', payload, NULL)")
            )
        )
        run_concurrently(
            self.spark,
            lambda: self._apply(parsed.where(f"message_type = '{ENVELOPE}'"), batch_id),
            lambda: self.quarantine.write(
                parsed.where(f"message_type = '{INVALID}'").distinct(), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return (
            self.replica.read()
            .where("row_json IS NOT NULL")
            .withColumnRenamed("key", "row_key")
        )

    def _apply(self, envelopes: DataFrame, batch_id: int) -> None:
        changes = deduplicate_envelopes(filter_keyed_envelopes(envelopes), "row_json")
        revision = self._effects.record(
            effects(changes).selectExpr(*DEDUP_KEY, "key", "stream_seq", ROW_AFTER),
            batch_id,
        )
        existing_rows = self.replica.read(before=batch_id, matching=revision.touched)
        candidates = (
            revision.effects.select(*existing_rows.columns)
            .unionByName(
                existing_rows.join(revision.reopened, list(ROW_KEY), "left_anti")
            )
            .unionByName(revision.reopened, allowMissingColumns=True)
        )
        self.replica.upsert(
            last_per_group(candidates, ROW_KEY, ["stream_seq"]), batch_id
        )


class OrderedFeedStream(StreamJob):
    """Base job for messages in `stream_seq` order per source, where deduplication can keep the first occurrence."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self._seen = DeduplicationStore(spark, f"{output}/seen", DEDUP_KEY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = self._seen.unseen(materialize(self.changes_in(batch)), batch_id)
        run_concurrently(
            self.spark,
            lambda: self.apply(effects(changes), batch_id),
            lambda: self._seen.add(changes, batch_id),
        )

    @abstractmethod
    def changes_in(self, messages: DataFrame) -> DataFrame:
        """Return the keyed changes of a batch, with the fields that `apply` needs."""

    @abstractmethod
    def apply(self, new_effects: DataFrame, batch_id: int) -> None:
        """Update the job's tables with effects that have not been processed before."""


class HistoryStream(OrderedFeedStream):
    """Maintains SCD Type 2 row history: open versions in `output/current` and earlier ones in `output/closed`.

    A version is closed when the next effect on its key arrives. It is then appended once and never reprocessed.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"{ROW_SCHEMA}, from_seq BIGINT, row_json STRING"
        self.current = BucketedTable(
            spark, f"{output}/current", schema, ROW_KEY, keep_history=False
        )
        self.closed = BatchLog(spark, f"{output}/closed", f"{schema}, to_seq BIGINT")

    def changes_in(self, messages: DataFrame) -> DataFrame:
        return get_keyed_changes(messages, row_json=ROW_JSON)

    def apply(self, new_effects: DataFrame, batch_id: int) -> None:
        new_versions = new_effects.selectExpr(
            *ROW_KEY, "stream_seq AS from_seq", ROW_AFTER
        )
        current = self.current.read(
            before=batch_id, matching=new_versions.select(*ROW_KEY)
        )
        next_seq_scan = Scan({"to_seq": next_non_null(col("from_seq"))})
        versions = materialize(
            Timeline(new_versions, ROW_KEY, ["from_seq"]).annotate(
                new_versions.unionByName(current), next_seq_scan
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.closed.write(
                versions.where("to_seq IS NOT NULL AND row_json IS NOT NULL"), batch_id
            ),
            lambda: self.current.upsert(
                versions.where("to_seq IS NULL"), batch_id, remove_if="row_json IS NULL"
            ),
        )

    def result(self) -> DataFrame:
        next_batch_id = min(
            self.closed.next_batch_id(), self.current.deltas.next_batch_id()
        )
        closed = self.closed.read(before=next_batch_id)
        current = self.current.read(before=next_batch_id)
        return closed.unionByName(current, allowMissingColumns=True).selectExpr(
            *SOURCE_TABLE_KEY,
            "key AS row_key",
            "from_seq",
            "to_seq",
            "to_seq IS NULL AS is_current",
            "row_json",
        )


class JoinedPaymentsStream(OrderedFeedStream):
    """Maintains `output/joined`, a left join of current payments to their current accounts.

    Each batch recomputes the join for changed payments and for all payments that reference a changed account.
    The latter are looked up through a secondary index on the account key.
    """

    _PAYMENT = ("source_id", "payment_id")
    _ACCOUNT = ("source_id", "account_id")
    _OF_PAYMENT = ("payment_seq", "payment_json", "account_id")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        account_schema = "account_id STRING, account_seq BIGINT, account_json STRING"
        joined_schema = f"source_id STRING, payment_id STRING, payment_seq BIGINT, payment_json STRING, {account_schema}"
        self._accounts = BucketedTable(
            spark,
            f"{output}/accounts",
            f"source_id STRING, {account_schema}",
            self._ACCOUNT,
            keep_history=False,
        )
        self.joined = BucketedTable(
            spark, f"{output}/joined", joined_schema, self._PAYMENT
        )
        self.by_account = SecondaryIndex(
            spark, self.joined, f"{output}/joined/by_account", self._ACCOUNT
        )

    def changes_in(self, messages: DataFrame) -> DataFrame:
        return get_keyed_changes(
            messages,
            PAYMENTS_TABLE,
            ACCOUNTS_TABLE,
            row_json=ROW_JSON,
            account_id=("row.account_id", KEY),
        )

    def apply(self, new_effects: DataFrame, batch_id: int) -> None:
        updates = new_effects.selectExpr(
            *ROW_KEY, "stream_seq", "account_id", ROW_AFTER
        )
        latest_updates = materialize(last_per_group(updates, ROW_KEY, ["stream_seq"]))
        accounts = latest_updates.where(is_table(ACCOUNTS_TABLE)).selectExpr(
            "source_id",
            "key AS account_id",
            "stream_seq AS account_seq",
            "row_json AS account_json",
        )
        payments = latest_updates.where(is_table(PAYMENTS_TABLE)).selectExpr(
            "source_id",
            "key AS payment_id",
            "stream_seq AS payment_seq",
            "row_json AS payment_json",
            "account_id",
        )
        affected_payments, _ = run_concurrently(
            self.spark,
            lambda: self._due(payments, accounts, batch_id),
            lambda: self._accounts.upsert(
                accounts, batch_id, remove_if="account_json IS NULL"
            ),
        )
        account_lookup = LookupTable(
            self._accounts.read(
                before=batch_id + 1, matching=affected_payments.select(*self._ACCOUNT)
            )
        )
        joined_payments = account_lookup.join_to(
            affected_payments, self._ACCOUNT, "left", salt_by=["payment_id"]
        )
        self.joined.upsert(joined_payments, batch_id, remove_if="payment_json IS NULL")

    def result(self) -> DataFrame:
        return self.joined.read()

    def _due(
        self, payments: DataFrame, accounts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the changed `payments` plus existing payments that reference any of the changed `accounts`."""
        existing_payments = self.by_account.rows_with(accounts, before=batch_id).select(
            *self._PAYMENT, *self._OF_PAYMENT
        )
        return materialize(
            last_per_group(
                payments.unionByName(existing_payments), self._PAYMENT, ["payment_seq"]
            )
        )


class PaymentTotalsStream(OrderedFeedStream):
    """Maintains `output/totals` by retracting each changed payment's old contribution and adding its new one."""

    _PAYMENT = ("source_id", "key")
    _GROUP = ("source_id", "currency", "status")

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        group_schema = "source_id STRING, currency STRING, status STRING"
        payment_schema = f"{group_schema}, key STRING, amount DECIMAL(28,2)"
        self._payments = BucketedTable(
            spark,
            f"{output}/payments",
            payment_schema,
            self._PAYMENT,
            keep_history=False,
        )
        self.totals = StateTable(
            spark,
            f"{output}/totals",
            f"{group_schema}, payments BIGINT, total_amount DECIMAL(28,2)",
        )

    def changes_in(self, messages: DataFrame) -> DataFrame:
        fields = {
            name: (f"row.{name}", STRING) for name in ("currency", "status", "amount")
        }
        return get_keyed_changes(messages, PAYMENTS_TABLE, **fields).withColumn(
            "amount", parse_decimal(col("amount"), 28, 2)
        )

    def apply(self, new_effects: DataFrame, batch_id: int) -> None:
        updates = new_effects.selectExpr(
            *self._GROUP, "key", "stream_seq", "effect", "coalesce(amount, 0) AS amount"
        )
        latest_updates = last_per_group(updates, self._PAYMENT, ["stream_seq"])
        existing_payments = self._payments.read(
            before=batch_id, matching=updates.select(*self._PAYMENT)
        )
        contributions = (
            latest_updates.where(IS_PUT)
            .selectExpr(*self._GROUP, "1L AS payments", "amount AS total_amount")
            .union(existing_payments.selectExpr(*self._GROUP, "-1L", "-amount"))
            .unionByName(self.totals.latest(batch_id))
        )
        totals = aggregate(
            contributions,
            self._GROUP,
            payments="sum(payments)",
            total_amount="CAST(sum(total_amount) AS DECIMAL(28,2))",
        )
        run_concurrently(
            self.spark,
            lambda: self.totals.write(totals.where("payments > 0"), batch_id),
            lambda: self._payments.upsert(
                latest_updates, batch_id, remove_if=f"NOT {IS_PUT}"
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.latest()
