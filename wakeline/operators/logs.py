"""Parse connector logs. Entries have the format `TIME LEVEL TARGET: EVENT FIELDS`; other lines are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wakeline.columns import TABLE_KEY
from wakeline.functions.strict_json import FieldSpec
from wakeline.functions.subjects import build_subject
from wakeline.operators.feed import ENVELOPE, parse_payloads
from wakeline.operators.settings import subject_prefix
from wakeline.plans.grouping import aggregate
from wakeline.plans.parallel import repartition_if_small
from wakeline.plans.scratch import broadcast_if_small, materialize
from wakeline.plans.timeline import add_running_aggregates, next_non_null, running_max

LINE_KEY = ("source_id", "line_seq")

ENVELOPE_EVENT = "cdc_envelope"
_PAYLOAD_FIELD = "json="

_ANSI_COLOUR_PATTERN = r"\x1b\[[0-9;]*m"
_ENTRY_HEADER_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z +\S+ \S+: \S+(?= |\z)"
)


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse well-formed log lines into `logged_at`, `event` and raw `fields`. Duplicate rows are preserved."""
    return (
        lines.selectExpr(
            "*", f"regexp_replace(line_text, r'{_ANSI_COLOUR_PATTERN}', '') AS plain"
        )
        .selectExpr(
            "*",
            f"explode(regexp_extract_all(plain, r'{_ENTRY_HEADER_PATTERN}', 0)) AS head",
        )
        .selectExpr(
            *lines.columns,
            "try_cast(substring_index(head, ' ', 1) AS TIMESTAMP_LTZ) AS logged_at",
            "substring_index(head, ' ', -1) AS event",
            "substr(plain, length(head) + 2) AS fields",
        )
        .where("logged_at IS NOT NULL")
    )


def parse_logged_envelopes(lines: DataFrame, **fields: FieldSpec) -> DataFrame:
    """Deduplicate and parse envelope log entries.

    `valid` indicates whether the payload is a complete envelope; if not, the parsed columns are null.
    """
    entries = parse_log_entries(
        repartition_if_small(lines, *LINE_KEY).distinct()
    ).where(f"event = '{ENVELOPE_EVENT}'")
    payload = f"if(startswith(fields, '{_PAYLOAD_FIELD}'), substr(fields, {len(_PAYLOAD_FIELD) + 1}), NULL)"
    parsed = parse_payloads(entries.withColumn("payload", expr(payload)), **fields)
    return parsed.selectExpr(
        *LINE_KEY,
        "line_text",
        "logged_at",
        f"message_type = '{ENVELOPE}' AS valid",
        *(
            f"if(valid, {name}, NULL) AS {name}"
            for name in ("lsn", "op", *TABLE_KEY, "row_key", *fields)
        ),
    )


def route_log_envelopes(lines: DataFrame, connectors: DataFrame) -> DataFrame:
    """Return each valid logged envelope with the broker subject it would have been published to."""
    envelopes = parse_logged_envelopes(lines).where("valid")
    subject = build_subject(
        subject_prefix(col("subject_prefix")), col("schema_name"), col("table_name")
    )
    prefixes = broadcast_if_small(connectors.select("source_id", "subject_prefix"))
    return envelopes.join(prefixes, "source_id", "left").select(
        *LINE_KEY, *TABLE_KEY, "op", subject.alias("subject")
    )


def compute_process_lifetimes(lines: DataFrame) -> DataFrame:
    """Sessionize logs into one row per `started` entry, with activity counts and the final process state.

    The `ending` column is `shutdown`, `fatal`, `died` or `running`.
    """
    reason = "if(event = 'fatal', nullif(regexp_extract(fields, '(?:^| )reason=([^ ]*)'), ''), NULL) AS reason"
    entries = materialize(
        parse_log_entries(lines)
        .selectExpr(*LINE_KEY, "logged_at", "event", reason)
        .distinct()
    )
    start_seq = expr("if(event = 'started', line_seq, NULL)")
    sessionized = add_running_aggregates(
        entries,
        ["source_id"],
        ["line_seq"],
        start_seq=running_max(start_seq),
        restart=next_non_null(start_seq),
    )
    sessions = aggregate(
        sessionized.where("start_seq IS NOT NULL"),
        ["source_id", "start_seq"],
        started_at="min_by(logged_at, line_seq)",
        last_at="max_by(logged_at, line_seq)",
        envelopes=f"count_if(event = '{ENVELOPE_EVENT}')",
        retries="count_if(event = 'publish_retry')",
        dead_letters="count_if(event = 'dead_letter')",
        farewell="max_by(struct(event, reason), line_seq) FILTER (WHERE event IN ('shutdown', 'fatal'))",
        restarted="any(restart IS NOT NULL)",
    )
    return sessions.selectExpr(
        "* EXCEPT (farewell, restarted)",
        "coalesce(farewell.event, if(restarted, 'died', 'running')) AS ending",
        "farewell.reason",
    )
