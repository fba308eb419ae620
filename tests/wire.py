"""Test helpers for building `pgoutput` messages and replication events."""

import struct
from datetime import UTC, datetime

BOOL = 16
INT8 = 20
INT2 = 21
INT4 = 23
TEXT = 25
JSON = 114
FLOAT4 = 700
FLOAT8 = 701
DATE = 1082
TIMESTAMPTZ = 1184
NUMERIC = 1700
UUID = 2950
JSONB = 3802

UNCHANGED = object()
WEEK_START = datetime(2025, 9, 1, tzinfo=UTC)


class Binary(bytes):
    """A column value to encode in binary format. Plain bytes and other values use text format."""


def name(text, counted=False):
    encoded = text.encode()
    return struct.pack(">i", len(encoded)) + encoded if counted else encoded + b"\0"


def cells(values):
    def encode_cell(value):
        if value is None or value is UNCHANGED:
            return b"n" if value is None else b"u"
        encoded = value if isinstance(value, bytes) else str(value).encode()
        return (
            (b"b" if isinstance(value, Binary) else b"t")
            + struct.pack(">i", len(encoded))
            + encoded
        )

    return struct.pack(">h", len(values)) + b"".join(map(encode_cell, values))


def head(tag, oid, xid):
    return (
        tag + (b"" if xid is None else struct.pack(">I", xid)) + struct.pack(">I", oid)
    )


def relation(
    rel_id, table, columns, *, keys=("id",), identity=b"d", counted=False, xid=None
):
    """Encode a Relation message. `table` is `schema.table`; each column is (name, type OID[, type modifier])."""
    schema_name, table_name = table.split(".")
    message = (
        head(b"R", rel_id, xid) + name(schema_name, counted) + name(table_name, counted)
    )
    message += identity + struct.pack(">h", len(columns))
    for column, oid, *modifier in columns:
        message += (
            bytes([column in keys])
            + name(column, counted)
            + struct.pack(">Ii", oid, *(modifier or [-1]))
        )
    return message


def insert(rel_id, values, xid=None):
    return head(b"I", rel_id, xid) + b"N" + cells(values)


def legacy_insert(rel_id, values):
    return head(b"I\0", rel_id, None) + cells(values)


def update(rel_id, values, *, key=None, old=None, xid=None):
    old_tuple = (
        b"K" + cells(key)
        if key is not None
        else b"O" + cells(old) if old is not None else b""
    )
    return head(b"U", rel_id, xid) + old_tuple + b"N" + cells(values)


def delete(rel_id, values, marker=b"K", xid=None):
    return head(b"D", rel_id, xid) + marker + cells(values)


def type_message(counted=False, xid=None):
    return head(b"Y", 70_000, xid) + name("billing", counted) + name("tier", counted)


def origin(counted=False):
    return b"O" + struct.pack(">Q", 5) + name("upstream", counted)


def begin(xid):
    return {"kind": "begin", "xid": xid, "lsn": None}


def commit(lsn):
    return {"kind": "commit", "lsn": lsn}


def chunk(data, lsn):
    return {"data": data, "lsn": lsn}


def run(*events, source_id="shop", run_id=1, first_seq=1):
    """Build the capture table rows for one run. Raw bytes become a chunk whose LSN increases with its `seq`."""
    defaults = {
        "source_id": source_id,
        "run_id": run_id,
        "kind": "xlog_data",
        "captured_at": WEEK_START,
    }
    return [
        {
            **defaults,
            "seq": seq,
            "lsn": 16 * seq,
            **(event if isinstance(event, dict) else {"data": event}),
        }
        for seq, event in enumerate(events, first_seq)
    ]
