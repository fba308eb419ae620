"""Tests for streaming jobs: results between micro-batches, duplicates, out-of-order data and restarts."""

import json
import threading
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests import wire
from tests.comparing import (
    assert_same_rows,
    get_reference_query,
    collect_rows,
    read_parquet_rows,
)
from tests.frames import create_df, make_broker_message
from tests.model.basics import Tables
from tests.wire import UNCHANGED, WEEK_START
from wakeline.operators.settings import resolve_settings
from wakeline.sources.inbox import Inbox
from wakeline.sources.tables import (
    BROKER_MESSAGES,
    CLAIM_OBJECTS,
    CONNECTORS,
    SLOT_SAMPLES,
    WAL_EVENTS,
)
from wakeline.streaming.mirrors import MirrorStream
from wakeline.streaming.monitors import ClaimArrivalStream, SlotAlertStream
from wakeline.streaming.replay import replay
from wakeline.streaming.replicas import (
    HistoryStream,
    JoinedPaymentsStream,
    PaymentTotalsStream,
    ReplicaStream,
)
from wakeline.streaming.traffic import DedupeStream, RateStream
from wakeline.streaming.transactions import TransactionStream

RELATION_MESSAGE = wire.relation(9, "public.events", [("id", wire.INT8)])
ONE_HOUR_LATER = WEEK_START + timedelta(hours=1)


def broker(spark, **overrides):
    return resolve_settings(
        create_df(
            spark,
            CONNECTORS,
            [{"source_id": "shop", "broker_url": "broker", **overrides}],
        )
    )


def collect_job_result(job, *columns):
    return sorted(collect_rows(job.result().select(*columns)))


def test_transaction_is_emitted_atomically_on_commit(spark, output):
    events = wire.run(
        RELATION_MESSAGE,
        wire.begin(7),
        wire.insert(9, [1]),
        wire.insert(9, [2]),
        wire.commit(100),
    )
    job = TransactionStream(spark, output)
    results = []
    for batch_id, batch in enumerate([events[:3], events[3:4], events[4:]]):
        job.process(create_df(spark, WAL_EVENTS, batch), batch_id)
        results.append(collect_job_result(job, "seq", "commit_seq", "tx_size"))
    assert results == [[], [], [(3, 5, 2), (4, 5, 2)]]


def test_mirrors_handle_schema_evolution_and_renamed_or_recreated_tables(spark, output):
    key = ("id", wire.INT8)
    note = ("note", wire.TEXT)
    price = ("price", wire.NUMERIC, (8 << 16 | 2) + 4)
    first_batch = [
        wire.relation(
            1, "shop.items", [key, note, ("size", wire.INT4), ("old", wire.TEXT)]
        ),
        wire.insert(1, [1, "long", 5, "x"]) + wire.insert(1, [2, "other", 6, "y"]),
        wire.relation(2, "shop.draft", [key]) + wire.insert(2, [1]),
        wire.relation(3, "shop.days", [key]) + wire.insert(3, [1]),
    ]
    second_batch = [
        wire.relation(
            1,
            "shop.items",
            [key, note, ("size", wire.TEXT), price, ("Note", wire.BOOL)],
        ),
        wire.update(
            1, [3, UNCHANGED, "XL", "1.50", "t"], key=[1, None, None, None, None]
        ),
        wire.insert(1, [4, None, None, "NaN", None]),
        wire.relation(2, "shop.final", [key]) + wire.insert(2, [2]),
        wire.relation(4, "shop.days", [key, ("day", wire.DATE)])
        + wire.insert(4, [2, "2025-09-01"]),
    ]
    job = MirrorStream(spark, output)
    job.process(create_df(spark, WAL_EVENTS, wire.run(*first_batch)), 0)
    assert sorted(
        collect_rows(job.table("shop", "items").select("id", "size", "old"))
    ) == [(1, 5, "x"), (2, 6, "y")]

    job.process(create_df(spark, WAL_EVENTS, wire.run(*second_batch, first_seq=10)), 1)
    items = job.table("shop", "items")
    assert "old" not in items.columns
    assert sorted(
        collect_rows(
            items.select("id", "note_", "Note", "size", "price", "_unconverted")
        )
    ) == [
        (2, "other", None, "6", None, []),
        (3, "long", True, "XL", Decimal("1.50"), []),
        (4, None, None, None, None, [("price", '"NaN"')]),
    ]
    assert sorted(collect_rows(job.table("shop", "final").select("id"))) == [(1,), (2,)]
    assert collect_rows(job.table("shop", "days").select("id", "day")) == [
        (2, date(2025, 9, 1))
    ]
    with pytest.raises(KeyError):
        job.table("shop", "draft")


@pytest.mark.parametrize("is_cut", [False, True])
def test_mirrors_handle_composite_keys_duplicate_rows_and_metadata_only_renames(
    spark, output, is_cut
):
    key = ("id", wire.INT8)
    tenant = ("tenant", wire.INT8)
    word = ("word", wire.TEXT)
    draft_chunk = wire.relation(3, "shop.draft", [key]) + wire.insert(3, [1])
    first_batch = wire.run(
        wire.relation(1, "shop.orders", [tenant, key], keys=("tenant", "id")),
        wire.insert(1, [1, 7]) + wire.insert(1, [2, 7]) + wire.insert(1, [3, 7]),
        wire.relation(2, "shop.words", [word], keys=("word",), identity=b"f")
        + wire.delete(2, ["b"], b"O"),
        wire.insert(2, ["a"]) * 4 + wire.insert(2, ["b"]),
        draft_chunk,
    )
    second_batch = wire.run(
        wire.delete(1, [3, 7]),
        wire.delete(2, ["a"], b"O") + wire.update(2, ["b"], old=["a"]),
        wire.relation(3, "shop.final", [key]),
        first_seq=10,
    )
    # The next run replays the old table name and ends before reaching the rename.
    second_batch += wire.run(
        wire.chunk(draft_chunk, first_batch[-1]["lsn"]), run_id=2, first_seq=20
    )
    job = MirrorStream(spark, output)
    for batch_id, events in enumerate(
        [first_batch, second_batch] if is_cut else [first_batch + second_batch]
    ):
        job.process(create_df(spark, WAL_EVENTS, events), batch_id)
    assert collect_job_result(job, "table_name", "row_json") == [
        ("final", '{"id":1}'),
        ("orders", '{"id":7,"tenant":1}'),
        ("orders", '{"id":7,"tenant":2}'),
        *[("words", '{"word":"a"}')] * 2,
        *[("words", '{"word":"b"}')] * 2,
    ]


@pytest.mark.parametrize("is_cut", [False, True])
def test_mirrors_handle_replica_identity_changes(spark, output, is_cut):
    code = ("code", wire.TEXT)
    size = ("size", wire.INT8)
    sku = ("sku", wire.TEXT)
    shelf = ("shelf", wire.TEXT)

    def encode_inserts(rel_id, *rows):
        return b"".join(wire.insert(rel_id, row) for row in rows)

    first_batch = wire.run(
        wire.relation(1, "shop.to_full", [code, size], keys=("code",))
        + encode_inserts(1, ["a", 1], ["b", 1]),
        wire.relation(2, "shop.to_key", [code, size], identity=b"f")
        + encode_inserts(2, ["a", 1], ["b", 1]),
        wire.relation(3, "shop.narrowed", [code, size], identity=b"f")
        + encode_inserts(3, ["a", 1], ["a", 2], ["a", 3]),
        wire.relation(4, "shop.renamed", [code, size], keys=("code",))
        + encode_inserts(4, ["a", 1]),
        wire.relation(5, "shop.unnamed", [code], keys=("code",))
        + encode_inserts(5, ["a"], ["b"]),
    )
    second_batch = wire.run(
        wire.relation(1, "shop.to_full", [code, size], identity=b"f"),
        wire.update(1, ["a", 2], old=["a", 1]) + wire.delete(1, ["b", 1], b"O"),
        wire.relation(2, "shop.to_key", [code, size], keys=("code",))
        + wire.update(2, ["a", 2]),
        wire.relation(2, "shop.to_key", [code, size], keys=("size",))
        + wire.delete(2, [None, 1]),
        wire.relation(3, "shop.narrowed", [code], identity=b"f")
        + wire.delete(3, ["a"], b"O"),
        wire.relation(4, "shop.renamed", [sku, size], keys=("sku",))
        + wire.update(4, ["a", 2]),
        wire.relation(5, "shop.unnamed", [code, shelf], keys=("shelf",))
        + encode_inserts(5, ["c", "top"]),
        first_seq=10,
    )
    job = MirrorStream(spark, output)
    for batch_id, events in enumerate(
        [first_batch, second_batch] if is_cut else [first_batch + second_batch]
    ):
        job.process(create_df(spark, WAL_EVENTS, events), batch_id)
    assert collect_job_result(job, "table_name", "row_json") == [
        *[("narrowed", '{"code":"a"}')] * 2,
        ("renamed", '{"size":2,"sku":"a"}'),
        ("to_full", '{"code":"a","size":2}'),
        ("to_key", '{"code":"a","size":2}'),
        ("unnamed", '{"code":"a","shelf":null}'),
        ("unnamed", '{"code":"b","shelf":null}'),
        ("unnamed", '{"code":"c","shelf":"top"}'),
    ]


def test_change_is_reordered_when_its_earliest_duplicate_arrives_late(spark, output):
    early_batch = [
        make_broker_message(9, 10, "insert", {"id": 1}),
        make_broker_message(5, 50, "delete", {"id": 1}),
        make_broker_message(2, 20, "insert", {"id": 2}),
        make_broker_message(8, 30, "update", {"id": 3}, old_row={"id": 2}),
    ]
    late_batch = [
        make_broker_message(1, 10, "insert", {"id": 1}),
        make_broker_message(3, 30, "update", {"id": 3}),
        early_batch[0] | {"payload": None},
    ]
    job = ReplicaStream(spark, output)
    job.process(create_df(spark, BROKER_MESSAGES, early_batch), 0)
    assert collect_job_result(job, "row_key", "stream_seq") == [("1", 9), ("3", 8)]
    for _ in range(2):
        job.process(create_df(spark, BROKER_MESSAGES, late_batch), 1)
        assert collect_job_result(job, "row_key", "stream_seq") == [("2", 2), ("3", 3)]
    assert job.quarantine.read().count() == 1


@pytest.mark.parametrize("arrival", ["-stream_seq", "hash(stream_seq)"])
def test_replica_is_independent_of_arrival_order(spark, odd_dir, output, arrival):
    replica = replay(ReplicaStream(spark, output), BROKER_MESSAGES, odd_dir, arrival)
    assert_same_rows(
        collect_rows(replica),
        get_reference_query("stream_apply_changes")(Tables(odd_dir)),
    )


def test_later_duplicate_does_not_open_or_close_history_version(spark, output):
    job = HistoryStream(spark, output)
    second_batch = [
        make_broker_message(2, 20, "update", {"id": 1}),
        make_broker_message(3, 10, "insert", {"id": 1}),
    ]
    for batch_id, batch in [
        (0, [make_broker_message(1, 10, "insert", {"id": 1})]),
        (1, second_batch),
        (1, second_batch),
    ]:
        job.process(create_df(spark, BROKER_MESSAGES, batch), batch_id)
    assert collect_job_result(job, "from_seq", "to_seq", "is_current") == [
        (1, 2, False),
        (2, None, True),
    ]
    assert collect_rows(job.current.read().select("from_seq")) == [(2,)]
    assert read_parquet_rows(f"{output}/closed", "from_seq") == [(1,)]


def test_joined_payments_update_when_account_is_inserted_or_rekeyed(spark, output):
    batches = [
        make_broker_message(
            1, 10, "insert", {"id": 1, "account_id": "7"}, table="billing.payments"
        ),
        make_broker_message(2, 20, "insert", {"id": 7}),
        make_broker_message(3, 30, "update", {"id": 8}, old_row={"id": 7}),
    ]
    job = JoinedPaymentsStream(spark, output)
    results = []
    for batch_id in (0, 1, 1, 2):
        job.process(create_df(spark, BROKER_MESSAGES, [batches[batch_id]]), batch_id)
        results += collect_job_result(job, "account_id", "account_seq")
    assert results == [("7", None), ("7", 2), ("7", 2), ("7", None)]


def test_totals_retract_previous_values_exactly_once(spark, output):
    def make_payment(seq, op, key, status):
        return make_broker_message(
            seq,
            seq,
            op,
            {"id": key, "amount": "2.505", "status": status},
            table="billing.payments",
        )

    job = PaymentTotalsStream(spark, output)
    second_batch = [
        make_payment(2, "update", 1, "paid"),
        make_payment(3, "delete", 99, "paid"),
    ]
    for batch_id, batch in [
        (0, [make_payment(1, "insert", 1, "open")]),
        (1, second_batch),
        (1, second_batch),
    ]:
        job.process(create_df(spark, BROKER_MESSAGES, batch), batch_id)
    assert collect_job_result(job, "status", "payments", "total_amount") == [
        ("paid", 1, Decimal("2.51"))
    ]


def test_deduplication_state_survives_restart_and_expires_past_watermark(spark, output):
    inbox = Inbox(spark, BROKER_MESSAGES, output)
    batches = [
        [make_broker_message(1, 10, "insert", {"id": 1})],
        [
            make_broker_message(2, 10, "insert", {"id": 1}, hours=48),
            make_broker_message(3, 30, "insert", {"id": 2}, hours=100),
        ],
        [make_broker_message(4, 10, "insert", {"id": 1}, hours=52)],
    ]
    for batch in batches:
        job = DedupeStream(spark, output)
        job.drain(inbox.land(create_df(spark, BROKER_MESSAGES, batch)))
    assert collect_job_result(job, "stream_seq") == [(1,), (3,), (4,)]


def test_row_exactly_at_lateness_threshold_is_counted(spark, output):
    job = RateStream(spark, output, slide="1 hour")
    inbox = Inbox(spark, BROKER_MESSAGES, output)
    first_message = make_broker_message(1, 10, "insert", {"id": 1})
    for batch in (
        [first_message, make_broker_message(2, 20, "insert", {"id": 2}, hours=48)],
        [first_message, make_broker_message(3, 30, "delete", {"id": 1})],
    ):
        job.drain(inbox.land(create_df(spark, BROKER_MESSAGES, batch)))
    assert collect_job_result(job, "window_start", "inserts", "deletes")[0] == (
        WEEK_START,
        1,
        1,
    )


def test_claim_status_updates_when_object_arrives_and_old_state_is_evicted(
    spark, output
):
    def make_event(seq, uri, hours):
        return make_broker_message(
            seq,
            seq,
            "insert",
            {"id": seq, "claim_uri": uri},
            table="public.events",
            hours=hours,
        )

    def make_claim_object(uri, hours):
        return {"uri": uri, "stored_at": WEEK_START + timedelta(hours=hours)}

    job = ClaimArrivalStream(spark, output)
    results = []
    batches = [
        ([make_event(1, "a", 0)], []),
        (
            [make_event(2, "b", 100)],
            [make_claim_object("a", 1), make_claim_object("b", 76)],
        ),
    ]
    for batch_id, (events, objects) in enumerate(batches):
        job.process(
            job.combine(
                create_df(spark, BROKER_MESSAGES, events),
                create_df(spark, CLAIM_OBJECTS, objects),
            ),
            batch_id,
        )
        results.append(collect_job_result(job, "claim_uri", "status"))
    assert results == [[("a", "absent")], [("a", "late"), ("b", "ready")]]
    assert set(collect_rows(job.waiting.latest().select("claim_uri"))) == {("b",)}


def test_alert_fires_immediately_and_does_not_flap(spark, output):
    def make_sample(minute, lag):
        lsns = {"current_lsn": f"0/{lag:X}", "confirmed_flush_lsn": "0/0"}
        return {
            "source_id": "shop",
            "sampled_at": WEEK_START + timedelta(minutes=minute),
            **lsns,
        }

    samples = [
        make_sample(minute, lag)
        for minute, lag in enumerate([100, 101, 50, 200, 10, 100])
    ]
    results = []
    for batch_id, batch in enumerate([samples[:3], samples[2:]]):
        job = SlotAlertStream(spark, output, alert_above=100, clear_at=10)
        job.process(create_df(spark, SLOT_SAMPLES, batch), batch_id)
        results.append(
            collect_job_result(job, "cleared_at", "samples", "peak_lag_bytes")
        )
    assert results == [[(None, 2, 101)], [(samples[4]["sampled_at"], 3, 200)]]


def test_mirrors_do_not_store_table_definition_per_change(spark, output):
    class SpyMirrorStream(MirrorStream):
        def deliver(self, ledger, batch_id):
            assert not {"columns", "keying"} & set(ledger.rows.columns)
            super().deliver(ledger, batch_id)

    events = wire.run(RELATION_MESSAGE, wire.insert(9, [1]), wire.insert(9, [2]))
    inbox = Inbox(spark, WAL_EVENTS, output)
    job = SpyMirrorStream(spark, output)
    for batch in (events[:1], events[1:]):
        job.drain(inbox.land(create_df(spark, WAL_EVENTS, batch)))
    assert collect_job_result(job, "column_types", "row_json") == [
        ("id bigint", '{"id":1}'),
        ("id bigint", '{"id":2}'),
    ]


def test_deduplication_limits_arrow_batch_size_and_preserves_session_config(
    spark, output
):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    batch_limits = []

    class SpyDedupeStream(DedupeStream):
        def process(self, batch, batch_id):
            batch_limits.append(batch.sparkSession.conf.get(config_key, None))
            super().process(batch, batch_id)

    rows = [
        make_broker_message(seq, 5, "insert", row)
        for seq, row in enumerate([{"id": 1, "n": 2}, {"n": 2}] * 2)
    ]
    job = SpyDedupeStream(session, output)
    job.drain(
        Inbox(session, BROKER_MESSAGES, output).land(
            create_df(session, BROKER_MESSAGES, rows)
        )
    )
    assert (set(batch_limits), session.conf.get(config_key, None)) == (
        {"2097152"},
        None,
    )
    assert collect_job_result(job, "row_identity") == [("1",), ('{"n":2}',)]
