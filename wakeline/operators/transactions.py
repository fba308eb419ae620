"""Reassemble transactions from the begin and commit events of a capture.

A transaction is keyed by its source and the `seq` of its begin event. The xid is not a reliable key:
xids wrap around, repeat in replays and are sometimes missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.columns import LOCATION_COLUMNS, POSITION_COLUMNS, RUN_KEY, TABLE_KEY
from wakeline.functions.framing import Layout
from wakeline.operators.events import BEGIN, COMMIT
from wakeline.operators.ledger import Ledger
from wakeline.plans.grouping import aggregate, first_per_group
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import add_running_aggregates, running_count

TRANSACTION_KEY = ("source_id", "begin_seq")


def summarize_transactions(
    events: DataFrame, layout: Layout | None = None
) -> DataFrame:
    """Return one row per valid begin event, with the transaction's status and change counts."""
    valid_rows = Ledger.of(
        events, "xid", "begin_seq", *TABLE_KEY, "payload_bytes", layout=layout
    ).rows.where("sound")
    begins = valid_rows.where(f"kind = '{BEGIN}'").selectExpr(
        *RUN_KEY, "seq AS begin_seq", "xid"
    )
    transaction_rows = valid_rows.where("begin_seq IS NOT NULL")
    contents = transaction_rows.select(
        *RUN_KEY, "begin_seq", "kind", "lsn", "op", *TABLE_KEY, "payload_bytes"
    )
    return aggregate(
        begins.unionByName(contents, allowMissingColumns=True),
        [*RUN_KEY, "begin_seq"],
        xid="max(xid)",
        status=f"CASE WHEN any(kind = '{COMMIT}') THEN 'committed' "
        f"WHEN any(kind = '{BEGIN}') THEN 'superseded' ELSE 'unfinished' END",
        commit_lsn=f"max(if(kind = '{COMMIT}', lsn, NULL))",
        inserts="count_if(op = 'insert')",
        updates="count_if(op = 'update')",
        deletes="count_if(op = 'delete')",
        table_count="count(DISTINCT if(op IS NULL, NULL, struct(schema_name, table_name)))",
        envelope_bytes="coalesce(sum(payload_bytes), 0)",
    )


def get_first_commits(ledger_rows: DataFrame) -> DataFrame:
    """Return the committed transactions in valid `ledger_rows`, with `commit_seq`, `commit_lsn` and `tx_size`.

    Transactions with the same source and commit LSN are replays, and only the first is kept. An
    LSN of 0 means unknown, so those transactions are never deduplicated.
    """
    transactions = aggregate(
        ledger_rows.where("begin_seq IS NOT NULL"),
        [*RUN_KEY, "begin_seq"],
        commit_seq=f"max(if(kind = '{COMMIT}', seq, NULL))",
        commit_lsn=f"max(if(kind = '{COMMIT}', lsn, NULL))",
        tx_size="count(op)",
    )
    committed = transactions.where("commit_seq IS NOT NULL")
    with_dedup_key = committed.selectExpr(
        "*", "if(commit_lsn = 0, begin_seq, NULL) AS alone"
    )
    return first_per_group(
        with_dedup_key, ["source_id", "commit_lsn", "alone"], ["commit_seq"]
    ).drop("alone")


def get_committed_changes(events: DataFrame, layout: Layout | None = None) -> DataFrame:
    """Return the envelopes of complete, committed transactions, excluding replays and numbered in commit order."""
    ledger = Ledger.of(events, "begin_seq", *TABLE_KEY, "row_json", layout=layout)
    commits = materialize(
        get_first_commits(ledger.rows.where("sound"))
        .where("tx_size > 0")
        .drop("run_id")
    )
    transactions = add_running_aggregates(
        commits, ["source_id"], ["commit_seq"], tx_no=running_count()
    )
    in_tx = ledger.envelopes.where("begin_seq IS NOT NULL").select(
        *LOCATION_COLUMNS, "begin_seq", "op", *TABLE_KEY, "row_json"
    )
    numbered = add_running_aggregates(
        in_tx, TRANSACTION_KEY, POSITION_COLUMNS, change_no=running_count()
    )
    changes = LookupTable(transactions).join_to(
        numbered, TRANSACTION_KEY, salt_by=POSITION_COLUMNS
    )
    return changes.selectExpr(
        *LOCATION_COLUMNS,
        "op",
        *TABLE_KEY,
        "row_json",
        "commit_lsn",
        "tx_no",
        "change_no",
        "tx_size",
    )
