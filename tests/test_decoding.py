"""Tests for WAL chunk decoding against hand-written expected results. The corrupted chunks are synthetic."""

import json
import random

import pytest

from tests import odd_fleet, wire
from tests.comparing import assert_same_rows, get_reference_query, collect_rows
from tests.frames import create_df, store
from tests.model.basics import Tables, group_by
from tests.wire import UNCHANGED, Binary
from wakeline.cli import QUERIES
from wakeline.operators.ledger import Ledger
from wakeline.sources.tables import CONNECTORS, WAL_EVENTS

COLUMNS = [("kind", wire.TEXT)]
RELATION_MESSAGE = wire.relation(9, "public.events", COLUMNS)
INSERT_MESSAGE = wire.insert(9, ["x"])
EXPECTED_ROWS = [{"kind": "x"}]

# The exact bytes a server sends to define table shop.items (key column id int4) and insert id 7.
SERVER_BYTES = bytes.fromhex(
    "52 00004e21 73686f7000 6974656d7300 64 0001 01 696400 00000017 ffffffff"
) + bytes.fromhex("49 00004e21 4e 0001 74 00000001 37")


def make_single_cell_chunks(oid, cell):
    return [wire.relation(1, "lab.cells", [("v", oid)]) + wire.insert(1, [cell])]


# Each case is (events in the run, expected rows, expected error that ends the run).
CASES = {
    "server bytes": ([SERVER_BYTES], [{"id": 7}], None),
    "counted names": (
        [wire.relation(9, "public.events", COLUMNS, counted=True), INSERT_MESSAGE],
        EXPECTED_ROWS,
        None,
    ),
    "leading xids": (
        [
            wire.relation(9, "public.events", COLUMNS, xid=99),
            wire.insert(9, ["x"], xid=99),
        ],
        EXPECTED_ROWS,
        None,
    ),
    "legacy insert": (
        [RELATION_MESSAGE, wire.legacy_insert(9, ["x"])],
        EXPECTED_ROWS,
        None,
    ),
    "origin and type are skipped": (
        [
            wire.origin()
            + wire.type_message(True, 5)
            + RELATION_MESSAGE
            + INSERT_MESSAGE
        ],
        EXPECTED_ROWS,
        None,
    ),
    "empty chunks": (
        [RELATION_MESSAGE, b"", wire.chunk(None, 1), INSERT_MESSAGE],
        EXPECTED_ROWS,
        None,
    ),
    "no columns": ([wire.relation(1, "s.t", []) + wire.insert(1, [])], [{}], None),
    "newer definition wins": (
        [wire.relation(9, "public.events", []), RELATION_MESSAGE, INSERT_MESSAGE],
        EXPECTED_ROWS,
        None,
    ),
    "last of a repeated name wins": (
        [wire.relation(9, "a.b", COLUMNS * 2), wire.insert(9, ["w", "x"])],
        EXPECTED_ROWS,
        None,
    ),
    "nothing after a stop": (
        [RELATION_MESSAGE, INSERT_MESSAGE, {"kind": "stopped"}, INSERT_MESSAGE, b"T"],
        EXPECTED_ROWS,
        None,
    ),
    "unchanged cell": (
        make_single_cell_chunks(wire.TEXT, UNCHANGED),
        [{"v": None}],
        None,
    ),
    "text bool": (make_single_cell_chunks(wire.BOOL, "t"), [{"v": True}], None),
    "smallint has no range": (
        make_single_cell_chunks(wire.INT2, "70000"),
        [{"v": 70_000}],
        None,
    ),
    "decimals stay text": (
        make_single_cell_chunks(wire.NUMERIC, "12.50"),
        [{"v": "12.50"}],
        None,
    ),
    "infinity is null": (
        make_single_cell_chunks(wire.FLOAT8, "-Infinity"),
        [{"v": None}],
        None,
    ),
    "binary int4": (
        make_single_cell_chunks(wire.INT4, Binary(b"\xff\xff\xff\xfe")),
        [{"v": -2}],
        None,
    ),
    "binary int8": (
        make_single_cell_chunks(wire.INT8, Binary(b"\x80" + bytes(7))),
        [{"v": -(2**63)}],
        None,
    ),
    "binary jsonb": (
        make_single_cell_chunks(wire.JSONB, Binary(b"\1{}")),
        [{"v": {}}],
        None,
    ),
    "binary fallback": (
        make_single_cell_chunks(wire.INT2, Binary(b"\0\1")),
        [{"v": {"data": "AAE=", "encoding": "base64", "type_oid": 21}}],
        None,
    ),
    "spelt-out bool": (make_single_cell_chunks(wire.BOOL, "true"), [], "bad_cell"),
    "not UTF-8": (make_single_cell_chunks(wire.TEXT, b"\xff"), [], "bad_cell"),
    "empty jsonb": (make_single_cell_chunks(wire.JSONB, Binary(b"")), [], "bad_cell"),
    "definition comes too late": (
        [INSERT_MESSAGE + RELATION_MESSAGE],
        [],
        "unknown_relation",
    ),
    "too many cells": (
        [RELATION_MESSAGE, INSERT_MESSAGE, wire.insert(9, ["x", "y"]), INSERT_MESSAGE],
        EXPECTED_ROWS,
        "column_count",
    ),
    "truncate voids its whole chunk": (
        [RELATION_MESSAGE, INSERT_MESSAGE, INSERT_MESSAGE + b"T", INSERT_MESSAGE],
        EXPECTED_ROWS,
        "truncate",
    ),
    "cut short": ([RELATION_MESSAGE, INSERT_MESSAGE[:-1]], [], "malformed"),
    "odd name under a guessed layout": (
        [wire.relation(9, "public.order-items", COLUMNS)],
        [],
        "malformed",
    ),
}


@pytest.fixture(scope="module")
def decoded_cases(spark):
    events = [
        row
        for name, (case_events, _, _) in CASES.items()
        for row in wire.run(*case_events, source_id=name)
    ]
    ledger = Ledger.of(create_df(spark, WAL_EVENTS, events), "row_json")
    rows = group_by(
        collect_rows(ledger.envelopes.select("source_id", "row_json")),
        lambda row: row[0],
    )
    return rows, dict(collect_rows(ledger.failures.select("source_id", "error")))


@pytest.mark.parametrize("name", CASES)
def test_decoding_yields_expected_rows_and_error(decoded_cases, name):
    rows, errors = decoded_cases
    assert ([json.loads(text) for _, text in rows[name]], errors.get(name)) == CASES[
        name
    ][1:]


def test_envelope_payloads_match_byte_for_byte(spark):
    events = wire.run(
        RELATION_MESSAGE,
        wire.begin(42),
        wire.chunk(INSERT_MESSAGE, 2**32 + 10),
        wire.chunk(wire.delete(9, ["gone"]), 11),
        wire.commit(12),
        wire.chunk(wire.update(9, ["after"], old=["before"]), None),
    )
    ledger = Ledger.of(create_df(spark, WAL_EVENTS, events), "payload")
    table_fields = '"schema":"public","table":"events","rel_id":9'
    assert [
        payload
        for _, payload in sorted(
            collect_rows(ledger.envelopes.select("seq", "payload"))
        )
    ] == [
        '{"lsn_hex":"1/A","tx_xid":42,"op":"insert",'
        + table_fields
        + ',"row":{"kind":"x"}}',
        '{"lsn_hex":"0/B","tx_xid":42,"op":"delete",'
        + table_fields
        + ',"row":{"kind":"gone"}}',
        '{"lsn_hex":"0/0","op":"update",'
        + table_fields
        + ',"row":{"kind":"after"},"old_row":{"kind":"before"}}',
    ]


def mutate_bytes(rng, raw, alphabet):
    offset = rng.randrange(len(raw) + 1)
    return (
        raw[:offset]
        + bytes(rng.choices(alphabet, k=rng.randrange(2)))
        + raw[offset + rng.randrange(2) :]
    )


@pytest.fixture(scope="module")
def mutated_dir(spark, tmp_path_factory):
    """Write thousands of synthetic chunks and cells, each fuzzed by inserting, deleting or replacing up to one byte."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("mutated")
    events = [
        event
        for lsn in range(1200)
        for event in odd_fleet.generate_transaction(rng, lsn, {}, counted=lsn % 2)
    ]
    chunks = [
        mutate_bytes(rng, event["data"], b"\0\1\xffKONRYTtbnu")
        for event in events
        if event.get("data")
    ]
    cells = [
        (oid, cell.encode())
        for oid, valid_cells in odd_fleet.VALID_CELLS.items()
        for cell in valid_cells
        if type(cell) is str
    ]
    for oid, cell in cells * 100:
        chunks += make_single_cell_chunks(
            oid, mutate_bytes(rng, cell, b' \n+-.,"\\dx]\xc3')
        )
    store(folder, WAL_EVENTS, wire.run(*chunks))
    store(folder, CONNECTORS, [])
    return str(folder)


@pytest.mark.parametrize(
    "name", ["decode_changes", "relation_versions", "reject_bad_chunks"]
)
def test_query_matches_reference_model_on_mutated_chunks(spark, mutated_dir, name):
    assert_same_rows(
        collect_rows(QUERIES[name](spark, mutated_dir)),
        get_reference_query(name)(Tables(mutated_dir)),
    )
