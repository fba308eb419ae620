"""Tests for the output that connector jobs write, including after reruns and failures."""

import json
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import wire
from tests.comparing import collect_rows, read_parquet_rows
from tests.frames import create_df, store
from wakeline.errors import SchemaMismatchError
from wakeline.jobs import landing, recovery
from wakeline.jobs.retention import RetainedCapture
from wakeline.operators import progress
from wakeline.operators.envelopes import decode_capture
from wakeline.operators.settings import resolve_settings
from wakeline.queries import delivery
from wakeline.sources.tables import CONNECTORS, WAL_EVENTS

RELATION_MESSAGE = wire.relation(
    9, "public.events", [("id", wire.INT8), ("pad", wire.TEXT)]
)


def row(key, pad=0):
    return wire.insert(9, [key, "x" * pad])


def make_run_with_oversized_row(source_id):
    return wire.run(
        RELATION_MESSAGE,
        row(1),
        row(2) + row(3, pad=12_000),
        row(4),
        wire.commit(1000),
        source_id=source_id,
    )


def make_settings(spark, **connectors):
    return resolve_settings(
        create_df(
            spark,
            CONNECTORS,
            [
                {"source_id": source_id, **config}
                for source_id, config in connectors.items()
            ],
        )
    )


def read_logged_keys(output, source_id):
    files = sorted(Path(output, "log", f"source_folder={source_id}").glob("*/part-*"))
    return [
        json.loads(line)["row"]["id"]
        for file in files
        for line in file.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    "query", ["run_connectors", "log_sink", "replicate_to_log", "replicate_to_broker"]
)
def test_log_preserves_earlier_captures_and_replay_is_idempotent(
    spark, tmp_path, output, query
):
    captures = [
        wire.run(RELATION_MESSAGE, row(1), row(2)),
        wire.run(RELATION_MESSAGE, row(3), run_id=2, first_seq=10),
    ]
    store(
        tmp_path,
        CONNECTORS,
        [{"source_id": "shop", "broker_url": "broker", "log_envelope": "1"}],
    )
    for capture in (*captures, captures[0] + captures[1]):
        store(tmp_path, WAL_EVENTS, capture)
        getattr(delivery, query)(spark, str(tmp_path), output)
    assert read_logged_keys(output, "shop") == [1, 2, 3]


def test_higher_size_limit_drains_backlog_from_stalled_chunk(spark, output, caplog):
    decoded = recovery.materialize_backlog_input(
        decode_capture(
            create_df(spark, WAL_EVENTS, make_run_with_oversized_row("shop"))
        )
    )
    recovery.deliver_backlog(decoded, 2500, output)
    assert read_parquet_rows(f"{output}/passes", "handled_seq", "applied_lsn") == [
        (2, 32)
    ]
    assert "the limit is 2500" in caplog.text

    recovery.deliver_backlog(decoded, 786_432, output)
    delivered = read_parquet_rows(
        f"{output}/delivered", "seq", "msg_idx", "delivered_pass", "payload"
    )
    assert [message[:3] for message in delivered] == [
        (2, 0, 1),
        (3, 0, 1),
        (3, 1, 2),
        (4, 0, 2),
    ]
    assert json.loads(delivered[2][3])["row"]["pad"] == "x" * 12_000


def test_capture_stays_decodable_after_release_and_counts_accumulate(spark, output):
    tuesday, wednesday = (wire.WEEK_START + timedelta(days=days) for days in (1, 2))
    recent_event = {"data": row(2), "captured_at": tuesday}
    shop_events = wire.run(
        RELATION_MESSAGE, wire.begin(7), row(1), recent_event, row(3)
    )
    stopped_events = wire.run(
        RELATION_MESSAGE, {"kind": "stopped"}, recent_event, source_id="stopped"
    )
    events = create_df(spark, WAL_EVENTS, shop_events[:4] + stopped_events)
    settings = make_settings(spark)
    retained = RetainedCapture(spark, output)
    for _ in range(2):
        retained.release(events, settings, tuesday)
    assert read_parquet_rows(f"{output}/events", "batch_id", "source_id", "seq") == [
        (0, "shop", 4),
        (0, "stopped", 3),
    ]
    assert collect_rows(
        retained.ledger("tx_xid").envelopes.select("source_id", "seq", "tx_xid")
    ) == [("shop", 4, 7)]

    retained.release(events, settings, wednesday)
    runs = retained.runs.latest().select(
        "source_id", "boundary_seq", "released_events", "applied_lsn"
    )
    assert sorted(collect_rows(runs)) == [
        ("shop", None, 4, 64),
        ("stopped", None, 3, 16),
    ]
    assert read_parquet_rows(f"{output}/events", "seq") == []
    resumed_ledger = retained.ledger(
        "tx_xid", continued_by=create_df(spark, WAL_EVENTS, shop_events)
    )
    assert collect_rows(resumed_ledger.envelopes.select("seq", "tx_xid")) == [(5, 7)]


def test_landing_is_idempotent_and_records_flag_reasons(spark, output):
    events = wire.run(
        wire.begin(2**32),
        wire.chunk(None, 5),
        wire.chunk(b"", 6),
        wire.commit(-1),
        {"kind": "Begin"},
    )
    landing.land_capture(create_df(spark, WAL_EVENTS, events[:2]), output)
    summary = landing.land_capture(create_df(spark, WAL_EVENTS, events), output)
    assert collect_rows(summary.select("events", "flagged")) == [(5, 4)]
    assert Path(
        output, "events", "source_folder=shop", "capture_date=2025-09-01"
    ).is_dir()
    reasons = read_parquet_rows(f"{output}/flagged", "seq", "reason")
    assert reasons == [
        (1, "bad_xid"),
        (2, "null_data"),
        (4, "bad_lsn"),
        (5, "unknown_kind"),
    ]


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, output):
    events = create_df(spark, WAL_EVENTS, wire.run(b""))
    events.selectExpr("* EXCEPT (xid, lsn)", "string(lsn) AS lsn").write.parquet(output)
    with pytest.raises(
        SchemaMismatchError,
        match="xid should be bigint but is missing; lsn should be bigint but is string",
    ):
        WAL_EVENTS.read_checked(spark, output)


def test_bad_chunks_are_quarantined_with_raw_bytes(spark, output):
    # The two corrupted chunks are synthetic test data.
    landing.quarantine_bad_chunks(
        create_df(
            spark, WAL_EVENTS, wire.run(RELATION_MESSAGE, row(1), b"T", row(2), b"?")
        ),
        output,
    )
    quarantined = read_parquet_rows(
        f"{output}/bad_chunks", "seq", "error", "ends_run", "data"
    )
    assert quarantined == [(3, "truncate", True, b"T"), (5, "malformed", False, b"?")]
    assert read_parquet_rows(f"{output}/sound_events", "seq", "data") == [
        (1, RELATION_MESSAGE),
        (2, row(1)),
    ]


def test_backfill_overwrites_only_its_date_partition(spark, output):
    monday = wire.WEEK_START
    tuesday = wire.WEEK_START + timedelta(days=1)
    events = create_df(
        spark,
        WAL_EVENTS,
        wire.run(
            RELATION_MESSAGE, row(1), {"data": row(2), "captured_at": tuesday}, row(3)
        ),
    )
    for day in (tuesday, monday, tuesday):
        landing.backfill_day(events, day.date(), output)
    envelopes = read_parquet_rows(f"{output}/envelopes", "seq", "capture_date")
    assert envelopes == [(2, "2025-09-01"), (3, "2025-09-02"), (4, "2025-09-01")]
