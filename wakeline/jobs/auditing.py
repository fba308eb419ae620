"""Write the results of delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.operators.audits import audit_broker_deliveries
from wakeline.operators.event_table import EVENT_KEY
from wakeline.plans.grouping import aggregate
from wakeline.sinks.tables import replace_table


def write_audit_results(
    findings: DataFrame, pass_condition: str, output: str
) -> DataFrame:
    """Write `output/findings` and per-source `output/verdicts`. Returns the findings.

    A source is marked `passed` if all its findings satisfy the SQL predicate `pass_condition`.
    """
    stored = replace_table(findings, f"{output}/findings")
    verdicts = aggregate(
        stored,
        ["source_id"],
        checked="count(*)",
        failed=f"count_if(NOT ({pass_condition}))",
        passed=f"every({pass_condition})",
    )
    replace_table(verdicts, f"{output}/verdicts")
    return stored


def audit_broker(
    snapshot: DataFrame, messages: DataFrame, connectors: DataFrame, output: str
) -> DataFrame:
    """Reconcile the broker feed against a snapshot, and write undelivered rows to `output/redeliver`."""
    findings = write_audit_results(
        audit_broker_deliveries(snapshot, messages, connectors),
        "status != 'missing'",
        output,
    )
    replace_table(
        snapshot.join(findings.where("status = 'missing'"), EVENT_KEY, "left_semi"),
        f"{output}/redeliver",
    )
    return findings
