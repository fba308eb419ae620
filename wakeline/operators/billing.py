"""Point-in-time queries over the replicated billing tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.columns import MESSAGE_KEY
from wakeline.functions.strict_json import KEY, STRING
from wakeline.functions.table_names import ACCOUNTS_TABLE, PAYMENTS_TABLE, is_table
from wakeline.operators.changes import IS_PUT, effects
from wakeline.operators.feed import get_feed_changes
from wakeline.operators.typed_tables import restore_table
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import add_running_aggregates, previous_non_null

_ACCOUNT = ["source_id", "account_id"]
_ACCOUNTS_SCHEMA = "name STRING, tier STRING, zone STRING, active BOOLEAN, balance DECIMAL(14,2), updated_at TIMESTAMP"


def get_accounts_as_of(messages: DataFrame, as_of: datetime) -> DataFrame:
    """Return the typed accounts table of every source, as consumers saw it at `as_of`."""
    return restore_table(
        messages, ACCOUNTS_TABLE, _ACCOUNTS_SCHEMA, as_of
    ).withColumnRenamed("row_key", "account_id")


def join_payments_to_accounts(messages: DataFrame) -> DataFrame:
    """Join each inserted payment to the state of its account as of that position in the feed.

    Payments and account versions are unioned into one timeline per account, so a payment matches
    at most one version, however often the account changes.
    """
    fields = {
        "account_id": ("row.account_id", KEY),
        "tier": ("row.tier", STRING),
        "balance": ("row.balance", STRING),
    }
    changes = materialize(
        get_feed_changes(messages, ACCOUNTS_TABLE, PAYMENTS_TABLE, **fields)
    )
    payments = changes.where(is_table(PAYMENTS_TABLE)).where("op = 'insert'")
    version_expr = f"struct(stream_seq, if({IS_PUT}, struct(tier, balance), NULL) AS row) AS version"
    versions = effects(changes.where(is_table(ACCOUNTS_TABLE))).selectExpr(
        *MESSAGE_KEY, "key AS account_id", version_expr
    )
    timeline = versions.unionByName(
        payments.select(*MESSAGE_KEY, "account_id", "row_key"), allowMissingColumns=True
    )
    return (
        add_running_aggregates(
            timeline,
            _ACCOUNT,
            ["stream_seq"],
            account=previous_non_null(col("version")),
        )
        .where("version IS NULL")
        .selectExpr(
            *MESSAGE_KEY,
            "row_key AS payment_id",
            "account_id",
            "CASE WHEN account IS NULL THEN 'unknown' WHEN account.row IS NULL THEN 'removed' ELSE 'found' END "
            "AS account_state",
            "account.stream_seq AS account_seq",
            "account.row.tier AS account_tier",
            "account.row.balance AS account_balance",
        )
    )
