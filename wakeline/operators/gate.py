"""The size gate, which handles envelopes that exceed the broker's message size limit.

An envelope within the limit is published. An oversized one either stalls its run, so that nothing is
skipped, or is replaced by a small notice on the dead-letter subject, so that the run continues.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, to_json, when

from wakeline.functions.subjects import build_subject

PUBLISHED = "published"
DEAD_LETTER = "dead_letter"
STALLED = "stalled"
WITHHELD = "withheld"

NOTICE_ERROR = "OVERSIZED_PAYLOAD"

GATE_INPUTS = (
    "lsn_hex",
    "tx_xid",
    "op",
    "schema_name",
    "table_name",
    "rel_id",
    "payload_bytes",
)
"""The envelope columns that the size gate reads."""

_VERDICT = f"""
    CASE WHEN octet_length(notice) <= limit_bytes THEN '{DEAD_LETTER}'
         WHEN payload_bytes > limit_bytes THEN '{STALLED}'
         ELSE '{PUBLISHED}' END
"""


def apply_size_gate(envelopes: DataFrame) -> DataFrame:
    """Check each envelope independently against the size limit. Expects its source's settings as columns.

    Adds the envelope's `subject`, a `verdict`, and the `destination` and `body` of the outgoing message (the
    envelope or a notice). A notice that also exceeds the limit causes a stall. The `Ledger` handles the
    effect of a stall on the rest of its run.
    """
    return (
        envelopes.withColumn("subject", _envelope_subject())
        .withColumn(
            "notice",
            when(
                expr("payload_bytes > limit_bytes AND dead_letter_oversized"),
                _notice_json(),
            ),
        )
        .selectExpr(
            "*",
            f"{_VERDICT} AS verdict",
            "if(notice IS NULL, subject, dlq_subject) AS destination",
            "if(payload_bytes > limit_bytes, notice, payload) AS body",
        )
    )


@cache
def _envelope_subject() -> Column:
    return build_subject(col("prefix"), col("schema_name"), col("table_name"))


@cache
def _notice_json() -> Column:
    fields = {
        "bytes": col("payload_bytes"),
        "error": lit(NOTICE_ERROR),
        "lsn_hex": col("lsn_hex"),
        "max": col("limit_bytes"),
        "op": col("op"),
        "rel_id": col("rel_id"),
        "schema": col("schema_name"),
        "subject_skipped": col("subject"),
        "table": col("table_name"),
        "tx_xid": col("tx_xid"),
    }
    return to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
