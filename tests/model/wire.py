"""Reference decoders for pgoutput chunks and tuple cells."""

import base64
import math
import re
import uuid

from tests.model.basics import Record, parse_strict_json


class MalformedChunkError(Exception):
    pass


class ByteReader:
    def __init__(self, data):
        self.rest = data

    def take(self, count):
        if not 0 <= count <= len(self.rest):
            raise MalformedChunkError("malformed")
        raw, self.rest = self.rest[:count], self.rest[count:]
        return raw

    def number(self, width, signed=True):
        return int.from_bytes(self.take(width), signed=signed)

    def letter(self, allowed_tags):
        tag = self.take(1).decode("latin-1")
        if tag not in allowed_tags:
            raise MalformedChunkError("malformed")
        return tag

    def times(self):
        count = self.number(2)
        if count < 0:
            raise MalformedChunkError("malformed")
        return range(count)

    def name(self, counted):
        raw = self.take(self.number(4)) if counted else self.take(self.rest.find(0))
        self.take(0 if counted else 1)
        try:
            return raw.decode()
        except UnicodeDecodeError as error:
            raise MalformedChunkError("malformed") from error

    def cells(self):
        return [
            (
                kind := self.letter("nutb"),
                self.take(self.number(4)) if kind in "tb" else b"",
            )
            for _ in self.times()
        ]


def attempts(body, parse, formats):
    for has_xid, counted in formats:
        reader = ByteReader(body)
        try:
            reader.take(4 if has_xid else 0)
            yield parse(reader, counted), reader.rest
        except MalformedChunkError:
            pass


def read_relation(reader, counted):
    rel_id = reader.number(4, False)
    table = (reader.name(counted), reader.name(counted))
    identity = reader.number(1)
    columns = [
        Record(
            flags=reader.number(1),
            name=reader.name(counted),
            oid=reader.number(4, False),
            mod=reader.number(4),
        )
        for _ in reader.times()
    ]
    has_valid_names = re.fullmatch(r"(?a)\w*", table[0]) and all(
        re.fullmatch(r"(?a)\w{1,120}", name)
        for name in [table[1], *(column.name for column in columns)]
    )
    if (
        not has_valid_names
        or len(columns) > 1024
        or any(column.oid == 0 for column in columns)
    ):
        raise MalformedChunkError("malformed")
    return Record(
        op=None, rel_id=rel_id, table=table, identity=identity, columns=columns
    )


def read_change(tag, body):
    byte_at_4, byte_at_8 = (
        body[offset : offset + 1].decode("latin-1") or "?" for offset in (4, 8)
    )
    reader = ByteReader(body)
    old_cells = None
    marker = "N"
    markers = {"I": "N", "U": "KON", "D": "KO"}[tag]
    if tag == "I" and "N" not in (byte_at_4, byte_at_8):
        reader.take(1)
        rel_id = reader.number(4, False)
    else:
        has_xid = (
            byte_at_8 == "N"
            if tag == "I"
            else byte_at_8 in markers and byte_at_4 not in markers
        )
        reader.take(4 if has_xid else 0)
        rel_id = reader.number(4, False)
        marker = reader.letter(markers)
    if tag == "U" and marker != "N":
        old_cells = reader.cells()
        reader.letter("N")
    op = {"I": "insert", "U": "update", "D": "delete"}[tag]
    old_kind = None if marker == "N" else marker
    change = Record(
        op=op,
        rel_id=rel_id,
        old_kind=old_kind,
        cells=reader.cells(),
        old_cells=old_cells,
    )
    return change, reader.rest


def parse_chunk(data):
    messages = []
    while data:
        tag, body = chr(data[0]), data[1:]
        if tag in "IUD":
            candidates = [read_change(tag, body)]
        elif tag == "R":
            candidates = list(
                attempts(body, read_relation, [(0, 1), (0, 0), (1, 1), (1, 0)])
            )
            candidates.sort(
                key=lambda item: -(item[0].rel_id > 0) - max(len(item[0].columns), 1)
            )
        elif tag == "Y":
            formats = [(1, 1), (1, 0), (0, 1), (0, 0)]
            candidates = list(
                attempts(
                    body,
                    lambda r, counted: (r.take(4), r.name(counted), r.name(counted)),
                    formats,
                )
            )
        elif tag == "O":
            candidates = list(
                attempts(
                    body,
                    lambda r, counted: (r.take(8), r.name(counted)),
                    [(0, 1), (0, 0)],
                )
            )
        else:
            raise MalformedChunkError("truncate" if tag == "T" else "malformed")
        if not candidates:
            raise MalformedChunkError("malformed")
        message, data = candidates[0]
        if tag in "RIUD":
            message.msg_idx = len(messages)
            message.change_idx = (
                sum(previous.op is not None for previous in messages)
                if message.op
                else None
            )
            messages.append(message)
    return messages


def decode_cell(oid, kind, raw):
    """Return a cell's decoded value and status. Raise `ValueError` if the cell is invalid."""
    if kind in "nu":
        return None, "null" if kind == "n" else "unchanged"
    if kind == "t":
        return decode_text_cell(oid, raw.decode()), "ok"
    if oid == 3802:
        return parse_strict_json(raw[1:].decode()), "ok"
    if (oid, len(raw)) == (16, 1):
        return raw != b"\0", "ok"
    if (oid, len(raw)) in ((23, 4), (20, 8)):
        return int.from_bytes(raw, signed=True), "ok"
    if (oid, len(raw)) == (2950, 16):
        return str(uuid.UUID(bytes=raw)), "ok"
    return {
        "data": base64.b64encode(raw).decode(),
        "encoding": "base64",
        "type_oid": oid,
    }, "fallback"


def decode_text_cell(oid, text):
    if oid == 16:
        return bool(["f", "t"].index(text))
    if oid in (20, 21, 23):
        if not re.fullmatch("[+-]?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            raise ValueError(text)
        return int(text)
    if oid in (700, 701):
        if not re.fullmatch("[-+.0-9A-Za-z]+", text):
            raise ValueError(text)
        return float(text) if math.isfinite(float(text)) else None
    return parse_strict_json(text) if oid in (114, 3802) else text
