"""Generate a small fleet of connectors covering most edge cases and failure modes.

All data is synthetic, including the deliberately corrupted chunks, payloads and log lines.
A small key space and frequent key changes, replays and schema changes make rare interactions common.
"""

import json
import random
from datetime import timedelta

from tests import wire
from tests.frames import store
from tests.wire import UNCHANGED, WEEK_START, Binary
from wakeline.sources import tables

CAPTURE_SOURCES = [
    "stalls",
    "dead_letters",
    "tiny_limit",
    "dry_run",
    "no_connector",
    "illegal",
    "o/dd süd=1",
    "quiet",
]
FEED_SOURCES = ["feed_a", "feed_b", "Feed_A "]
LOG_SOURCES = ["log_a", "log_b", "feed_a"]

CONNECTORS = [
    {
        "source_id": "stalls",
        "broker_url": "",
        "max_payload_bytes": "+0016000",
        "oversized_policy": "deadletter",
    },
    {
        "source_id": "dead_letters",
        "broker_url": "broker",
        "subject_prefix": "a.b..",
        "max_payload_bytes": "900",
        "oversized_policy": " Dead-Letter\n",
        "log_envelope": "1",
        "max_attempts": " +90 ",
        "retry_initial_ms": "0",
        "retry_max_ms": "70",
    },
    {
        "source_id": "tiny_limit",
        "broker_url": "broker",
        "max_payload_bytes": "170",
        "oversized_policy": "dead_letter",
    },
    {"source_id": "dry_run", "max_payload_bytes": "10", "slot_created_at": WEEK_START},
    {
        "source_id": "illegal",
        "broker_url": "broker",
        "slot_name": "slot\n",
        "max_payload_bytes": str(2**64 - 1),
    },
    {
        "source_id": "o/dd süd=1",
        "broker_url": "broker",
        "subject_prefix": "süd/📦",
        "dlq_subject": "",
        "max_payload_bytes": str(2**64),
        "oversized_policy": "DEAD_LETTER",
        "max_attempts": "many",
        "retry_initial_ms": "9000",
    },
    {"source_id": "idle", "publication_name": "pub_1", "max_payload_bytes": " 4096"},
    {"source_id": "unnamed", "publication_name": ""},
    {
        "source_id": "feed_a",
        "broker_url": "broker",
        "snapshot_lsn": 2**32 + 900,
        "slot_created_at": WEEK_START,
    },
    {"source_id": "feed_b", "snapshot_lsn": 2**32 + 100, "wal_keep_bytes": 2**31},
    {
        "source_id": "log_a",
        "subject_prefix": ".",
        "wal_keep_bytes": 2**30,
        "slot_created_at": WEEK_START,
    },
]

TEXTS = [
    "plain",
    "",
    " padded ",
    'quote " and \\',
    "a\n\t\x07\x1f\\u001F",
    "größe 📦 \u2028\x7f",
    "null",
    "[1]",
    "}",
]
JSON_DOCUMENTS = [
    '{"b": 1, "a": {"z": null, "y": [1.50, -0.25, 123456789012345678901234567890]}, "b": 2}',
    '{"\\uffff": 1, "📦": 2, "\\u00e9": "\\ud83d\\udce6\\/"}',
    ' "text" ',
    "null",
    "[]",
    "7",
]
VALID_CELLS = {
    wire.BOOL: ["t", "f", Binary(b"\2"), Binary(b"\0"), Binary(b"")],
    wire.INT2: ["70000", "+007", "-0", Binary(b"\0\1")],
    wire.INT4: [
        "-9223372036854775808",
        Binary(b"\xff\xff\xff\xfe"),
        Binary(b"\x7f\0\0\0"),
        Binary(b"\1"),
    ],
    wire.FLOAT8: [
        "3",
        "0.25",
        ".5",
        "-1.e2",
        "1234.5678901234567",
        "-Infinity",
        "nAn",
        "1e999",
        "-0",
    ],
    wire.UUID: ["not checked", Binary(bytes(range(240, 256))), Binary(b"short")],
    wire.JSONB: [*JSON_DOCUMENTS, Binary(b'\7{"k": [true]}')],
    wire.JSON: [*JSON_DOCUMENTS, Binary(b"{}")],
    wire.TEXT: [*TEXTS, Binary(bytes(range(100)))],
}
INVALID_CELLS = {
    wire.BOOL: ["true", ""],
    wire.INT4: ["3.0", " 1", "1\n", "9223372036854775808", "٣", "+"],
    wire.FLOAT4: ["1d", "0x1p3", "1e", ".", "1_0"],
    wire.JSONB: [
        "{} x",
        "",
        "NaN",
        "01",
        '"\\ud800"',
        "1e999",
        "[1,]",
        "\ufeff1",
        Binary(b""),
        Binary(b"\1"),
    ],
    wire.TEXT: [b"\xff", b"\xed\xa0\x80", b"\xc0\x80"],
}
SERVER_TIMESTAMPS = [
    "2025-09-01 13:30:00.25+05:30",
    "2025-09-01 00:00:00+00",
    "2025-08-31 23:59:59.999999-07",
    "2025-02-30 00:00:00+00",
    "2025-09-01T00:00:00Z",
    "2025-09-01 00:00:00",
    "infinity",
]
IDS = ["e1", "e2", "e3", "E1", "e1 ", "é", "e\u0301", "", 'q"', "4", "5"]
SUBJECT_FILTERS = [
    None,
    ">",
    "*",
    "",
    "cdc.>",
    "cdc.*",
    "*.*.*",
    "cdc.>.events",
    "cdc.bill*.>",
    "CDC.>",
    "cdc.dlq.>",
    "*..*",
]
CLAIM_METAS = [
    {"bytes": 10},
    {"bytes": "10"},
    {"checksum": "a"},
    {"bytes": 2**70},
    {"bytes": 10.0},
    [],
    None,
]
URIS = [f"blob://objects/{number}" for number in range(40)]


def write_input_tables(folder, seed=1):
    """Write all input tables to `folder`."""
    rng = random.Random(seed)
    rows_by_table = {
        tables.WAL_EVENTS: [
            event
            for source in CAPTURE_SOURCES
            for event in generate_wal_events(rng, source)
        ],
        tables.CONNECTORS: CONNECTORS,
        tables.BROKER_MESSAGES: add_duplicates(
            rng,
            [
                row
                for source in FEED_SOURCES
                for row in generate_broker_messages(rng, source)
            ],
        ),
        tables.LOG_LINES: add_duplicates(
            rng,
            [row for source in LOG_SOURCES for row in generate_log_lines(rng, source)],
        ),
        tables.SNAPSHOT_ROWS: [
            random_snapshot_row(rng, source, key)
            for source in [*CAPTURE_SOURCES, *FEED_SOURCES, *LOG_SOURCES[:2]]
            for key in [*IDS[1:], "x"]
        ],
        tables.CLAIM_OBJECTS: add_duplicates(
            rng, [random_claim_object(rng) for _ in range(150)]
        ),
        tables.SLOT_SAMPLES: add_duplicates(
            rng,
            [
                row
                for source in [*LOG_SOURCES, "feed_b"]
                for row in generate_slot_samples(rng, source)
            ],
        ),
        tables.PUBLICATION_TABLES: [
            {"source_id": source, "schema_name": schema, "table_name": table}
            for source in CAPTURE_SOURCES[:4]
            for schema, table in [
                ("docs", "notes"),
                ("docs", "notes"),
                ("Public", "events"),
                ("lab", "all_types "),
            ]
        ],
        tables.SUBSCRIPTIONS: [
            {
                "consumer_id": consumer_id,
                "source_id": FEED_SOURCES[consumer_id % 2],
                "filter_subject": pattern,
            }
            for consumer_id, pattern in enumerate(SUBJECT_FILTERS)
        ],
    }
    for table, rows in rows_by_table.items():
        store(folder, table, rng.sample(rows, len(rows)))


def add_duplicates(rng, rows):
    return rows + rng.sample(rows, len(rows) // 10)


def random_timestamp(rng, week_fraction):
    """Return a timestamp about `week_fraction` into the week, in 30-minute steps so ties and exact boundaries occur."""
    return WEEK_START + timedelta(
        minutes=30 * (int(week_fraction * 336) + rng.randint(-3, 3))
    )


def random_table_schemas(rng):
    notes_columns = [("id", wire.INT8), ("body", wire.TEXT), ("Meta", wire.JSONB)]
    return {
        2**32 - 5: ("public.events", [("id", wire.TEXT), ("kind", wire.TEXT)]),
        20: rng.choice(
            [("docs.notes", notes_columns)] * 4
            + [
                ("docs.notes", [*notes_columns, ("extra", wire.BOOL, 7)]),
                ("docs.notes", [("body", wire.INT2), *notes_columns[::-1]]),
                ("docs.notes", [notes_columns[0], ("body", wire.JSON)]),
                ("docs.renamed", notes_columns),
            ]
        ),
        0: (".keyless", [("level", wire.BOOL)]),
        21: ("lab.all_types", [(f"c{oid}", oid) for oid in VALID_CELLS]),
        22: ("lab.no_columns", []),
    }


def random_row_message(rng, rel_id, columns, xid):
    def random_values(unchanged_probability=0.0):
        def random_value(column, oid):
            if column == "id":
                return rng.choice(
                    IDS if oid == wire.TEXT else [1, 1, 2, 3, 2**62, None]
                )
            if oid == wire.TEXT and rng.random() < 0.12:
                return "ü" * rng.choice([500, 500, 1500, 2500, 9000])
            return (
                UNCHANGED
                if rng.random() < unchanged_probability
                else rng.choice([*VALID_CELLS[oid], None])
            )

        return [random_value(column, oid) for column, oid, *_ in columns]

    return rng.choice(
        [
            wire.insert(rel_id, random_values(0.1), xid),
            wire.legacy_insert(rel_id, random_values()),
            wire.update(rel_id, random_values(0.6), xid=xid),
            wire.update(rel_id, random_values(0.8), key=random_values(), xid=xid),
            wire.update(rel_id, random_values(0.8), key=random_values(), xid=xid),
            wire.update(rel_id, random_values(0.5), old=random_values(0.3), xid=xid),
            wire.delete(rel_id, random_values(), rng.choice([b"K", b"O"]), xid),
        ]
    )


def generate_malformed_chunks():
    relation_message = wire.relation(30, "lab.strict", [("v", wire.BOOL)])
    valid_insert = wire.insert(30, ["t"])
    yield from (
        wire.relation(30, "lab.strict", [("v", oid)]) + wire.insert(30, [cell])
        for oid, cells in INVALID_CELLS.items()
        for cell in cells
    )
    yield from (
        relation_message + valid_insert + b"T",
        valid_insert[:-1],
        b"Z",
        wire.insert(99, []) + b"T",
        wire.insert(99, []) + valid_insert,
    )
    yield from (
        relation_message + wire.update(30, ["t", "t"], old=["maybe"]),
        relation_message + wire.update(30, ["maybe"], key=[]),
    )
    yield from (
        wire.relation(31, "lab.with-dash", []),
        valid_insert[:6] + b"\xff\xff",
        valid_insert[:8] + b"x",
        wire.origin()[:-1],
    )


def generate_transaction(rng, lsn, known_relations, counted):
    xid, events = rng.choice([None, None, 77]), [
        wire.begin(rng.choice([None, 2**32 - 1, lsn % 7, lsn, lsn, 2**32]))
    ]
    for offset in range(rng.choice([0, 1, 2, 3, 9])):
        data = rng.choice([b"", b"", wire.origin(counted), wire.type_message(True, 9)])
        for rel_id in rng.choices(
            [2**32 - 5, 20, 0, 21, 22], [4, 9, 1, 2, 1], k=rng.choice([1, 1, 3])
        ):
            if rel_id not in known_relations or rng.random() < 0.15:
                known_relations[rel_id] = random_table_schemas(rng)[rel_id]
                identity = rng.choice([b"d"] * 5 + [b"\xfe"])
                data += wire.relation(
                    rel_id,
                    *known_relations[rel_id],
                    identity=identity,
                    counted=counted,
                    xid=xid,
                )
            data += random_row_message(rng, rel_id, known_relations[rel_id][1], xid)
        events.append(wire.chunk(data, rng.choice([lsn + offset] * 8 + [lsn, None])))
    noise_events = [
        wire.chunk(None, 0),
        wire.chunk(b"", -1),
        {"kind": "keepalive", "lsn": lsn * 2},
        {"kind": "Stopped"},
    ]
    events += [
        rng.choice(noise_events),
        wire.commit(rng.choice([lsn + 10] * 8 + [0, None])),
    ]
    return [event for event in events if "data" in event or rng.random() > 0.08]


def generate_wal_events(rng, source):
    if source == "quiet":
        return wire.run({"kind": "keepalive", "lsn": None}, source_id=source)
    rows, replayed_events, lsn, malformed_chunks = (
        [],
        [],
        2**32 - 200,
        list(generate_malformed_chunks()),
    )
    for run_id in (3, 9, 4):
        known_relations = {}
        events = list(replayed_events)
        for _ in range(14 if source == "dry_run" else 6):
            lsn += 20
            events += generate_transaction(
                rng, lsn, known_relations, counted=run_id == 9
            )
        replayed_events = events[: rng.randrange(len(events))]
        if source in ("illegal", "o/dd süd=1") and run_id == 9:
            events.append(
                wire.relation(40, "docs.huge", [("v", wire.TEXT)])
                + wire.insert(40, ["x" * 786_432])
            )
        terminal_events = rng.choice(
            [
                [],
                [{"kind": "stopped"}],
                rng.sample(malformed_chunks, 2),
                [{"kind": "stopped"}, *malformed_chunks[:1]] * 2,
            ]
        )
        events += (
            malformed_chunks if (source, run_id) == ("dry_run", 4) else terminal_events
        )
        events += generate_transaction(rng, lsn + 20, known_relations, counted=False)[
            :-1
        ]
        rows += wire.run(
            *events, source_id=source, run_id=run_id, first_seq=len(rows) * 2**40 - 50
        )
    return [
        row | {"captured_at": random_timestamp(rng, i / len(rows))}
        for i, row in enumerate(rows)
    ]


def random_envelope(rng, lsn):
    def random_row():
        values_by_column = {
            "events": {
                "id": [*IDS, 4, None],
                "correlation_id": ["flow-1", "flow-1", "flow-10", "", 7, None],
                "kind": ["made", "sent", "sent", 'a "b"', None],
                "claim_uri": [*URIS, None, 3],
                "claim_meta": CLAIM_METAS,
                "created_at": [*SERVER_TIMESTAMPS, None, 5],
            },
            "accounts": {
                "id": [1, 1, 2, 3, "3", 2**63 + 1, *range(10, 20), 1.0, True],
                "name": [*TEXTS, 1],
                "tier": ["gold", "free", None],
                "active": [True, False, "t", 1],
                "balance": [
                    "1.005",
                    "-1.005",
                    "999999999999.995",
                    "NaN",
                    ".5",
                    " 1",
                    2.5,
                    "0." + "3" * 50,
                ],
                "updated_at": SERVER_TIMESTAMPS,
            },
            "payments": {
                "id": [*range(12), None],
                "account_id": [1, "1", 2, 3, 99, None, 1.0],
                "amount": ["10.125", "-3", "Infinity", 5, None],
                "currency": ["EUR", "eur", None, 1],
                "status": ["open", "paid"],
            },
            "pick list.📦": {"id": [1, None, None], "level": [0.0, 0.25]},
        }[table]
        return {
            name: rng.choice(values)
            for name, values in values_by_column.items()
            if rng.random() < 0.95
        }

    schema, table = rng.choice(
        [("public", "events"), ("billing", "accounts")] * 3
        + [("billing", "payments")] * 2
        + [("süd", "pick list.📦")]
    )
    header = {
        "lsn_hex": f"1/{lsn:X}",
        "tx_xid": rng.choice([lsn // 16] * 8 + [None, "7"]),
        "schema": schema,
    }
    body = {
        "op": rng.choice(["insert", "insert", "update", "update", "update", "delete"]),
        "table": table,
        "rel_id": 1,
    }
    return (
        header
        | body
        | {
            "row": random_row(),
            "old_row": rng.choice([random_row(), random_row(), None, []]),
        }
    )


def payload(rng, envelope):
    """Return a random JSON serialization of `envelope`, an oversized-payload notice or a corrupt payload."""
    text = json.dumps(
        dict(rng.sample(list(envelope.items()), len(envelope))),
        ensure_ascii=rng.random() < 0.5,
    )
    sizes = {"bytes": rng.choice([900, "9"]), "max": rng.choice([50, 999, None])}
    notice = {"row": 1, "error": "OVERSIZED_PAYLOAD", **sizes}
    invalid_field = rng.choice(
        [
            {"lsn_hex": "80000000/0"},
            {"op": "INSERT"},
            {"rel_id": "1"},
            {"rel_id": 1.0},
            {"row": None},
        ]
    )
    edge_cases = [
        text.replace('"1/', '"00000001/0').replace('"events"', '"\\u0065vents"'),
        ' {"op": "overridden", ' + text[1:] + "\n",
        json.dumps(envelope | notice),
        json.dumps(envelope | invalid_field),
        rng.choice(
            [None, "", "[]", "ping", text[:-1], text + "}", text.replace("1,", "NaN,")]
        ),
    ]
    return text if rng.random() < 0.7 else rng.choice(edge_cases)


def generate_broker_messages(rng, source):
    count = 420 if source == "feed_a" else 90
    envelopes = []
    for i in range(count):
        new_envelope = random_envelope(rng, 8 * i + rng.choice([40, 40, 40, 0]))
        is_replay = envelopes and rng.random() < 0.25
        envelopes.append(
            rng.choice(envelopes[-4:])
            | rng.choice([{}, {"old_row": new_envelope["row"]}])
            if is_replay
            else new_envelope
        )
        yield {
            "source_id": source,
            "stream_seq": i * i - 20,
            "subject": rng.choice(
                [
                    "cdc.public.events",
                    "cdc.billing.accounts",
                    "cdc.dlq",
                    "cdc.>.events",
                    "a..b",
                    "",
                ]
            ),
            "payload": payload(rng, envelopes[-1]),
            "published_at": random_timestamp(rng, 0.2 + i / count / 2),
        }


def generate_log_lines(rng, source):
    for i in range(150):
        event = rng.choice(
            [f"cdc_envelope json={payload(rng, random_envelope(rng, i))}"] * 12
            + [
                "started slot=s",
                "started",
                "shutdown",
                "publish_retry attempt=1",
                "dead_letter",
                "cdc_envelope",
            ]
            + [
                "fatal reason=decode x=1",
                "fatal no_reason=1",
                "fatal",
                "progress note=cdc_envelope json={}",
            ]
            + [" started"]
        )
        line = f"{random_timestamp(rng, i / 150):%Y-%m-%dT%H:%M:%S.%f}Z  INFO cdc::main: {event}"
        ansi_line = "\x1b[2m" + line.replace(" INFO", "\x1b[1;32m INFO\x1b[m")
        malformed_lines = [
            None,
            "",
            "Caused by:",
            line[: rng.randrange(len(line))],
            line.replace("-09-", "-13-"),
            " " + line,
        ]
        text = rng.choice([line, ansi_line] if rng.random() < 0.85 else malformed_lines)
        yield {"source_id": source, "line_seq": 3 * i, "line_text": text}


def random_snapshot_row(rng, source, key):
    return {
        "source_id": source,
        "id": key,
        "correlation_id": rng.choice(["flow-1", "flow-10", ""]),
        "kind": "sent",
        "claim_uri": rng.choice(URIS[:4]),
        "claim_meta": rng.choice(
            ['{"bytes": 10}', "[]", "", "null", JSON_DOCUMENTS[0]]
        ),
        "created_at": WEEK_START + timedelta(hours=rng.choice([-1, 0, 0, 8])),
    }


def random_claim_object(rng):
    return {
        "uri": rng.choice([*URIS[1:], "blob://objects/stray", "blob://Objects/1"]),
        "size_bytes": rng.choice([10, 10, 11]),
        "checksum": rng.choice(["a", "A", None]),
        "stored_at": random_timestamp(
            rng, rng.choice([0.2, 0.3, 0.4, 0.5, 0.6] * 4 + [1])
        ),
    }


def generate_slot_samples(rng, source):
    def format_lsn(lsn):
        return f"{lsn >> 32:x}/{lsn & 0xFFFFFFFF:X}"

    current_lsn = 2**62 if source == "log_a" else 2**34
    for i in range(120):
        current_lsn += rng.randrange(5000)
        lag = rng.choice([0, 2**28, 2**28 + 1, 2**29, 2**30, 2**30 + 1, 2**31 + 1])
        yield {
            "source_id": source,
            "sampled_at": WEEK_START + timedelta(minutes=47 * i),
            "active": rng.choice([True, False, False, False, None]),
            "current_lsn": rng.choice(
                [format_lsn(current_lsn)] * 12 + ["1/", "FFFFFFFF/0"]
            ),
            "restart_lsn": rng.choice(
                [format_lsn(current_lsn - lag)] * 12 + [None, "?"]
            ),
            "confirmed_flush_lsn": rng.choice(
                [format_lsn(current_lsn - lag)] * 12 + [None]
            ),
        }
