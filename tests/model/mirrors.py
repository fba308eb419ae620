"""Reference implementation of the typed mirror tables."""

import hashlib
import json
import math
import struct
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

from tests.model.basics import Matcher, canonical, deduplicate_envelopes, format_key
from tests.model.capture import get_cell_kinds, get_envelopes, runs_of
from tests.model.wire import decode_cell

# Mirror column types by PostgreSQL type OID. String and decimal types are resolved separately.
MIRROR_TYPES_BY_OID = {
    16: "boolean",
    20: "bigint",
    21: "bigint",
    23: "bigint",
    114: "json",
    700: "double",
    701: "double",
    1082: "date",
    1114: "timestamp_ntz",
    1184: "timestamp_ltz",
    3802: "json",
}
POSTGRES_EPOCH = datetime(2000, 1, 1)


def resolve_common_type(columns):
    decimal_specs = [
        divmod(column.mod - 4, 65536)
        for column in columns
        if column.oid == 1700 and column.mod > 0
    ]
    if len(decimal_specs) == len(columns):
        max_scale = max(scale for _, scale in decimal_specs)
        return f"decimal({max(precision - scale for precision, scale in decimal_specs) + max_scale},{max_scale})"
    types = {MIRROR_TYPES_BY_OID.get(column.oid, "string") for column in columns}
    return types.pop() if len(types) == 1 else "string"


def decode_binary_fallback(oid, raw):
    """Decode a binary cell that envelopes carry as base64. Return `...` if the type or value is unsupported."""
    int_value = int.from_bytes(raw, signed=True)
    match oid, len(raw):
        case 21, 2:
            return int_value
        case (700, 4) | (701, 8):
            value = float(str(np.frombuffer(raw, f">f{len(raw)}")[0]))
            return value if math.isfinite(value) else None
        case 1082, 4:
            return str((POSTGRES_EPOCH + timedelta(days=int_value)).date())
        case 1114 | 1184, 8 if abs(int_value) < 2**57:
            return str(POSTGRES_EPOCH + timedelta(microseconds=int_value)) + "+00" * (
                oid == 1184
            )
        case 1700, _ if raw[4] < 0x80:
            _, weight, sign, scale, *digits = struct.unpack(f">{len(raw) // 2}h", raw)
            value = sum(
                digit * Decimal(10_000) ** (weight - index)
                for index, digit in enumerate(digits)
            )
            return f"{-value if sign else value:.{scale}f}"
        case 17, _:
            return "\\x" + raw.hex()
    return raw.decode() if oid in (25, 1042, 1043) or oid >= 16384 else ...


def members(change, cells):
    """Decode a tuple's cells into JSON strings keyed by column name."""
    json_values = {}
    for column, (kind, raw) in zip(change.relation.columns, cells or []):
        value, status = decode_cell(column.oid, kind, raw)
        fallback = (
            decode_binary_fallback(column.oid, raw) if status == "fallback" else ...
        )
        is_raw_json = (status, column.oid) == ("fallback", 114)
        json_values[column.name] = (
            raw.decode()
            if is_raw_json
            else canonical(value if fallback is ... else fallback)
        )
    return json_values


def get_replica_identity(relation):
    is_full = relation.identity == ord("f")
    return is_full, [
        column.name for column in relation.columns if column.flags & 1 or is_full
    ]


def get_id_key(relation, row):
    is_full, key_columns = get_replica_identity(relation)
    return (
        format_key(json.loads(row.get("id", "null")))
        if is_full or set(key_columns) <= {"id"}
        else None
    )


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def identity(change, row):
    key, (_, key_columns) = get_id_key(change.relation, row), get_replica_identity(
        change.relation
    )
    return (
        digest(",".join(row.get(name, "null") for name in key_columns))
        if key is None and key_columns
        else key
    )


def rekey_rows(rows, old_relation, change):
    """Return the stored rows, oldest first, rekeyed by the replica identity in effect as of `change`."""
    (was_full, old_names), (is_full, names) = get_replica_identity(
        old_relation
    ), get_replica_identity(change.relation)
    current_columns = [column.name for column in change.relation.columns]
    name_pairs = (
        zip(names, old_names)
        if (was_full, len(old_names)) == (is_full, len(names))
        else ()
    )
    renames = {name: old for name, old in name_pairs if old not in current_columns}
    rekeyed = {}
    for raw, projected in (
        entry for duplicates in rows.values() for entry in duplicates
    ):
        row = {
            name: text
            for name in current_columns
            if (text := raw.get(name, raw.get(renames.get(name)))) is not None
        }
        has_id = get_id_key(change.relation, row) is not None
        has_key = has_id or (
            names
            and (is_full or all(row.get(name, "null") != "null" for name in names))
        )
        row_json = (
            "{"
            + ",".join(
                f"{canonical(name)}:{text}" for name, text in sorted(row.items())
            )
            + "}"
        )
        key = identity(change, row) if has_key else "?" + digest(row_json)
        duplicates = rekeyed.pop(key, [])
        rekeyed[key] = [
            *(duplicates if not has_id and (is_full or not has_key) else []),
            (row, projected),
        ]
    return rekeyed


def apply(rows, c):
    """Apply change `c` to `rows` in place.

    Each key maps to a list of duplicate rows. Each entry is a pair: the row as it was upserted, and the same row
    without any columns dropped since.
    """
    new = members(c, c.cells)
    old = members(c, c.old_cells)
    unchanged = [
        name for name, kind in get_cell_kinds(c, c.cells).items() if kind == "u"
    ]
    key = identity(c, new | {name: old.get(name, "null") for name in unchanged})
    key = f"{c.seq}/{c.msg_idx}" if key is None else key
    old_key = identity(c, old) if old else None
    matched_rows = rows.get(key if old_key is None else old_key)
    before, _ = matched_rows.pop() if matched_rows and c.op != "insert" else ({}, {})
    if c.op != "delete":
        kinds = get_cell_kinds(c, c.old_cells if c.old_kind == "O" else None)
        filled = {
            name: (
                old[name] if kinds.get(name) in ("t", "b") else before.get(name, "null")
            )
            for name in unchanged
        }
        after = new | (filled if c.op == "update" else {})
        duplicates = rows.pop(key, [])
        rows[key] = [
            *(duplicates if c.relation.identity == ord("f") and c.key is None else []),
            (after, dict(after)),
        ]


def resolve_active_relations(tables):
    """Yield each source's changes and Relation messages in order with their relation definitions, skipping replays."""
    changes = {c.at for c in deduplicate_envelopes(get_envelopes(tables))}
    seen_schemas = set()
    high_watermarks = {}
    for (source_id, _), events in runs_of(tables).items():
        high_watermark = high_watermarks.get(source_id, -math.inf)
        max_lsn = -math.inf
        for event in (
            event
            for event in events
            if event.sound and event.kind in ("commit", "xlog_data")
        ):
            max_lsn = max(max_lsn, event.position)
            envelopes = {e.msg_idx: e for e in event.envelopes}
            for m in event.messages:
                if m.op and envelopes[m.msg_idx].at in changes:
                    yield source_id, m.relation, envelopes[m.msg_idx]
                elif not m.op:
                    schema = (
                        source_id,
                        m.rel_id,
                        m.table,
                        *((c.name, resolve_common_type([c])) for c in m.columns),
                    )
                    if max_lsn > high_watermark or schema not in seen_schemas:
                        seen_schemas.add(schema)
                        yield source_id, m, None
        high_watermarks[source_id] = max(high_watermark, max_lsn)


def cast_value(value, kind):
    """Cast a JSON value to the Python equivalent of a mirror type, or return `None` if the cast fails."""
    converters = {
        "boolean": {True: True, False: False}.__getitem__,
        "bigint": int,
        "double": float,
        "date": date.fromisoformat,
        "timestamp_ntz": datetime.fromisoformat,
        "timestamp_ltz": datetime.fromisoformat,
    }
    try:
        converted = converters.get(kind, Decimal)(value)
    except (TypeError, ValueError, KeyError):
        return None
    return (
        None
        if isinstance(converted, Decimal) and not converted.is_finite()
        else converted
    )


def matches_typed_row(row, layout):
    def matches_value(actual, expected_json, kind):
        value = json.loads(expected_json)
        if kind not in ("string", "json"):
            return cast_value(actual, kind) == cast_value(value, kind)
        return actual == (
            value
            if value is None or (kind == "string" and isinstance(value, str))
            else expected_json
        )

    def matches_row(actual_json):
        actual = json.loads(actual_json, parse_float=Decimal)
        return list(actual) == list(layout) and all(
            matches_value(actual[n], row.get(n, "null"), layout[n]) for n in layout
        )

    return Matcher(f"the typed form of {row}", matches_row)


def stream_typed_mirrors(tables):
    rows = defaultdict(dict)
    latest_relations = {}
    key_relations = {}
    for source_id, relation, change in resolve_active_relations(tables):
        table_rows, column_names = rows[source_id, relation.rel_id], {
            column.name for column in relation.columns
        }
        for _, row in (
            entry for duplicates in table_rows.values() for entry in duplicates
        ):
            for dropped_column in row.keys() - column_names:
                del row[dropped_column]
        if change:
            old_relation = key_relations.get((source_id, relation.rel_id), relation)
            if get_replica_identity(old_relation) != get_replica_identity(relation):
                table_rows = rows[source_id, relation.rel_id] = rekey_rows(
                    table_rows, old_relation, change
                )
            key_relations[source_id, relation.rel_id] = relation
            apply(table_rows, change)
        latest_relations.pop((source_id, relation.rel_id), None)
        latest_relations[source_id, relation.rel_id] = relation
    active_relations = {
        (source_id, relation.table): relation
        for (source_id, _), relation in latest_relations.items()
    }

    columns = defaultdict(lambda: defaultdict(list))
    for relation in active_relations.values():
        for column in relation.columns:
            columns[relation.table][column.name].append(column)
    for (source_id, table), relation in active_relations.items():
        schema = {
            name: resolve_common_type(columns[table][name])
            for name in sorted(columns[table])
        }
        ddl = ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
        for key, duplicates in rows[source_id, relation.rel_id].items():
            for ordinal, (_, row) in enumerate(duplicates, 1):
                yield *table, source_id, (
                    key if ordinal == 1 else f"{key}#{ordinal}"
                ), ddl, matches_typed_row(row, schema)
