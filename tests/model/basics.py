"""Input table loading and scalar helpers for the reference model."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq

MIDWEEK_CUTOFF = datetime(2025, 9, 4, 12, tzinfo=UTC)
EVENTS_TABLE = ("public", "events")


class Record(SimpleNamespace):
    """A row with attribute access, compared and hashed by identity."""

    __eq__ = object.__eq__
    __hash__ = object.__hash__


class Tables:
    """Lazily load a folder's Parquet tables as lists of records, dropping exact duplicate rows."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        setattr(
            self,
            name,
            [
                Record(**row)
                for row in {tuple(row.values()): row for row in rows}.values()
            ],
        )
        return getattr(self, name)

    def setting(self, source_id, name):
        return next(
            (
                getattr(row, name)
                for row in self.connectors
                if row.source_id == source_id
            ),
            None,
        )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def largest(values):
    return max((value for value in values if value is not None), default=None)


def min_or_none(values):
    return min((value for value in values if value is not None), default=None)


def canonical(value):
    return json.dumps(value, sort_keys=True, ensure_ascii=False, separators=(",", ":"))


def canonical_or_none(value):
    return None if value is None else canonical(value)


def size(text):
    return len(text.encode())


def parse_strict_json(text):
    def parse_finite_float(literal):
        if not math.isfinite(float(literal)):
            raise ValueError(literal)
        return float(literal)

    value = json.loads(
        text, parse_constant=parse_finite_float, parse_float=parse_finite_float
    )
    canonical(value).encode()
    return value


def format_lsn(lsn):
    return None if lsn is None else f"{lsn % 2**64 >> 32:X}/{lsn % 2**32:X}"


def lsn_number(text):
    match = isinstance(text, str) and re.fullmatch(
        r"([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})", text
    )
    lsn = int(match[1], 16) * 2**32 + int(match[2], 16) if match else 2**63
    return lsn if lsn < 2**63 else None


def string(value):
    return value if isinstance(value, str) else None


def format_key(value):
    return str(value) if type(value) in (str, int) else None


def server_time(value):
    if not (
        string(value)
        and re.fullmatch(
            r"(?a)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?[+-]\d\d(:\d\d)?", value
        )
    ):
        return None
    try:
        return datetime.fromisoformat(value).astimezone(UTC)
    except ValueError:
        return None


def parse_money(value, precision):
    if not (string(value) and re.fullmatch(r"(?a)[+-]?(\d+\.?\d*|\.\d+)", value)):
        return None
    amount = Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=200))
    return amount if abs(amount) < 10 ** (precision - 2) else None


def micros_between(start, end):
    return (end - start) // datetime.resolution


def add_keys(envelope):
    envelope.key = format_key(envelope.row.get("id"))
    envelope.old_key = format_key((envelope.old_row or {}).get("id"))
    keys = {envelope.key, envelope.old_key}
    envelope.is_move = envelope.op == "update" and None not in keys and len(keys) == 2
    envelope.key_before = envelope.old_key if envelope.is_move else envelope.key
    row_identity = (
        ("row", canonical(envelope.row)) if envelope.key is None else envelope.key
    )
    envelope.copy = (
        envelope.source_id,
        envelope.table,
        envelope.lsn,
        envelope.op,
        row_identity,
        envelope.change_idx,
    )
    return envelope


def deduplicate_envelopes(envelopes):
    return [
        duplicates[0]
        for duplicates in group_by(envelopes, lambda envelope: envelope.copy).values()
    ]


def effects(changes):
    """Yield (row key, effect type, change) for each row that a change affects."""
    for change in changes:
        if change.is_move:
            yield (change.source_id, *change.table, change.old_key), "moved", change
        if change.key is not None:
            yield (change.source_id, *change.table, change.key), (
                "deleted" if change.op == "delete" else "put"
            ), change


def group_effects_by_row(changes):
    return {
        row_key: [effect[1:] for effect in row_effects]
        for row_key, row_effects in group_by(
            effects(changes), lambda effect: effect[0]
        ).items()
    }


def get_expected_rows(tables, source_ids):
    slot_created_at = {
        source_id: tables.setting(source_id, "slot_created_at")
        for source_id in source_ids
    }
    source_rows = (row for row in tables.snapshot_rows if row.source_id in source_ids)
    return [
        row
        for row in source_rows
        if slot_created_at[row.source_id] is None
        or row.created_at >= slot_created_at[row.source_id]
    ]


class Matcher:
    """A placeholder in an expected row that matches any value satisfying a predicate."""

    def __init__(self, description, predicate):
        self.description = description
        self.test = predicate

    def __repr__(self):
        return f"<{self.description}>"


def approx(expected, rel_tol=1e-9, abs_tol=1e-9):
    if expected is None:
        return Matcher("null", lambda value: value is None)
    tolerance = max(abs_tol, rel_tol * abs(expected))
    return Matcher(
        f"about {expected}",
        lambda value: value is not None and abs(value - expected) <= tolerance,
    )


def approx_percentile(values, quantile):
    def matches_quantile(value):
        n_below = sum(other < value for other in values)
        n_at_or_below = sum(other <= value for other in values)
        return (
            value in values
            and n_below / len(values) <= quantile + 0.002
            and n_at_or_below / len(values) >= quantile - 0.002
        )

    return Matcher(f"percentile {quantile}", matches_quantile)
