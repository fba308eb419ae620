"""Tests for the output of the broker feed consumer jobs, including idempotency on reruns."""

from pathlib import Path

import pytest

from tests.comparing import assert_same_rows, collect_rows, read_parquet_rows
from tests.frames import create_df, make_broker_message
from tests.model import feed
from tests.model.basics import Tables
from tests.wire import WEEK_START
from wakeline.jobs import auditing, ingestion
from wakeline.operators.feed import parse_payloads
from wakeline.operators.typed_tables import restore_table
from wakeline.queries.consuming import merge_into_snapshot
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CONNECTORS,
    LOG_LINES,
    SNAPSHOT_ROWS,
)


def test_routes_messages_to_changes_notices_and_quarantine(spark, output):
    valid = make_broker_message(1, 10, "insert", {"id": 1})
    # The notice and the truncated payload are synthetic.
    notice = valid | {
        "stream_seq": 2,
        "payload": valid["payload"].replace(
            '"row"', '"error": "OVERSIZED_PAYLOAD", "x"'
        ),
    }
    truncated = valid | {"stream_seq": 3, "payload": valid["payload"][:-1]}
    for _ in range(2):
        ingestion.ingest_messages(
            create_df(spark, BROKER_MESSAGES, [valid, valid, notice, truncated]), output
        )
    assert read_parquet_rows(
        f"{output}/changes", "table_folder", "stream_seq", "row_json"
    ) == [("accounts", 1, '{"id":1}')]
    assert read_parquet_rows(f"{output}/notices", "stream_seq") == [(2,)]
    assert read_parquet_rows(f"{output}/quarantine", "stream_seq", "payload") == [
        (3, truncated["payload"])
    ]


def test_payload_truncated_mid_character_is_marked_invalid_without_raising(spark):
    # Synthetic payload: the text {"a":" followed by the first byte of a two-byte character.
    truncated_df = spark.sql("SELECT string(X'7B2261223A22C3') AS payload")
    assert collect_rows(parse_payloads(truncated_df).select("message_type")) == [
        ("invalid",)
    ]


def test_malformed_log_lines_are_quarantined_unchanged(spark, output):
    # A synthetic log line, ingested both intact and truncated.
    line = (
        "2025-09-01T08:00:00.000000Z  INFO cdc: cdc_envelope json="
        + make_broker_message(1, 10, "insert", {"id": 1})["payload"]
    )
    lines = [
        {"source_id": "shop", "line_seq": seq, "line_text": text}
        for seq, text in enumerate([line, line[:-5]])
    ]
    ingestion.ingest_logs(create_df(spark, LOG_LINES, lines), output)
    assert read_parquet_rows(f"{output}/changes", "line_seq", "row_key") == [(0, "1")]
    assert read_parquet_rows(f"{output}/quarantine", "line_seq", "line_text") == [
        (1, line[:-5])
    ]


def test_audit_fails_source_and_lists_rows_to_redeliver(spark, output):
    snapshot = create_df(
        spark,
        SNAPSHOT_ROWS,
        [{"source_id": "shop", "id": key, "created_at": WEEK_START} for key in "ab"],
    )
    messages = create_df(
        spark,
        BROKER_MESSAGES,
        [make_broker_message(1, 10, "insert", {"id": "a"}, table="public.events")],
    )
    auditing.audit_broker(snapshot, messages, create_df(spark, CONNECTORS, []), output)
    assert read_parquet_rows(
        f"{output}/verdicts", "source_id", "checked", "failed", "passed"
    ) == [("shop", 2, 1, False)]
    assert read_parquet_rows(f"{output}/redeliver", "id") == [("b",)]


def test_restores_arbitrary_table_with_custom_schema(spark):
    rows = [
        {"id": 1, "op": "add", "tries": 2, "done": 0.5, "due": "2025-09-01"},
        {"id": 2, "tries": "2", "done": 1},
    ]
    messages = [
        make_broker_message(row["id"], row["id"], "insert", row, table="ops.jobs")
        for row in rows
    ]
    schema = "op STRING, tries BIGINT, done DOUBLE, due DATE"
    restored = restore_table(
        create_df(spark, BROKER_MESSAGES, messages), ("ops", "jobs"), schema
    )
    expected = [
        ("shop", "1", "add", 2, 0.5, WEEK_START.date(), 1),
        ("shop", "2", None, None, 1.0, None, 2),
    ]
    assert_same_rows(collect_rows(restored), expected)


def test_merge_into_snapshot_is_idempotent(spark, odd_dir, output):
    merge_into_snapshot(spark, odd_dir, output)
    assert_same_rows(
        collect_rows(merge_into_snapshot(spark, odd_dir, output)),
        feed.merge_into_snapshot(Tables(odd_dir)),
    )
