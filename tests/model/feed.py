"""Reference implementations of the queries over the broker change feed."""

import re
import statistics
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from functools import cache
from itertools import pairwise

from tests.model.basics import (
    EVENTS_TABLE,
    MIDWEEK_CUTOFF,
    Matcher,
    canonical,
    canonical_or_none,
    effects,
    group_effects_by_row,
    get_expected_rows,
    deduplicate_envelopes,
    group_by,
    format_key,
    largest,
    lsn_number,
    micros_between,
    parse_money,
    approx,
    approx_percentile,
    server_time,
    size,
    min_or_none,
    parse_strict_json,
    string,
    add_keys,
)

ACCOUNTS = ("billing", "accounts")
PAYMENTS = ("billing", "payments")
EVENT_COLUMNS = {
    "correlation_id": string,
    "kind": string,
    "claim_uri": string,
    "claim_meta": canonical,
    "created_at": server_time,
}
HOUR = timedelta(hours=1)


def parse_payload(record, payload):
    """Set the payload's `type` and any parsed fields on `record`, and return it."""

    def get_int64(name):
        return (
            body[name]
            if type(body.get(name)) is int and -(2**63) <= body[name] < 2**63
            else None
        )

    record.type = "invalid"
    try:
        body = parse_strict_json(payload or "")
    except ValueError:
        return record
    if not isinstance(body, dict):
        return record
    record.lsn, record.op, record.rel_id = (
        lsn_number(body.get("lsn_hex")),
        body.get("op"),
        get_int64("rel_id"),
    )
    record.table, record.xid = (
        string(body.get("schema")),
        string(body.get("table")),
    ), get_int64("tx_xid")
    if None in (record.lsn, record.rel_id, *record.table) or record.op not in (
        "insert",
        "update",
        "delete",
    ):
        return record
    if isinstance(body.get("row"), dict):
        record.type, record.row, record.change_idx = "envelope", body["row"], None
        record.old_row = (
            body["old_row"] if isinstance(body.get("old_row"), dict) else None
        )
        return add_keys(record)
    if body.get("error") == "OVERSIZED_PAYLOAD":
        record.type, record.bytes, record.max = (
            "notice",
            get_int64("bytes"),
            get_int64("max"),
        )
    return record


@cache
def messages_of(tables):
    for message in tables.broker_messages:
        message.at = message.source_id, message.stream_seq
    return sorted(
        (parse_payload(m, m.payload) for m in tables.broker_messages),
        key=lambda message: message.at,
    )


def get_envelopes(tables, table=None):
    return [
        m
        for m in messages_of(tables)
        if m.type == "envelope" and table in (None, m.table)
    ]


def get_changes(tables, table=None):
    return deduplicate_envelopes(get_envelopes(tables, table))


def inserts(envelopes):
    return [e for e in envelopes if e.op == "insert"]


def parse_broker_messages(tables):
    for m in messages_of(tables):
        header = (
            [None] * 6
            if m.type == "invalid"
            else (m.lsn, m.xid, m.op, *m.table, m.rel_id)
        )
        row_fields = (
            (m.key, canonical(m.row), canonical_or_none(m.old_row))
            if m.type == "envelope"
            else [None] * 3
        )
        yield *m.at, m.type, *header, *row_fields


def dedupe_replays(tables):
    for e, *duplicates in group_by(get_envelopes(tables), lambda e: e.copy).values():
        yield *e.at, e.published_at, *e.table, e.lsn, e.op, e.key, canonical(
            e.row
        ), 1 + len(duplicates)


def stream_dedupe_replays(tables):
    """Deduplicate envelopes, assuming every duplicate arrives within the watermark delay of the first delivery."""
    for copies in group_by(get_envelopes(tables), lambda e: e.copy).values():
        e, seqs, payloads = (
            copies[0],
            {c.stream_seq for c in copies},
            {c.payload for c in copies},
        )
        matchers = Matcher("a copy's stream_seq", seqs.__contains__), Matcher(
            "a copy's payload", payloads.__contains__
        )
        yield e.source_id, *e.table, e.lsn, e.op, (
            canonical(e.row) if e.key is None else e.key
        ), *matchers


def apply_event_changes(rows, changes):
    for (source, _, _, key), effect, change in effects(changes):
        row = rows.pop((source, key), {})
        if effect == "put":
            updates = {
                name: value
                for name, value in change.row.items()
                if name in EVENT_COLUMNS and value is not None
            }
            typed_updates = {
                name: EVENT_COLUMNS[name](value) for name, value in updates.items()
            }
            seqs = dict.fromkeys(
                [*(f"{name}_seq" for name in updates), "stream_seq"], change.stream_seq
            )
            rows[source, key] = row | typed_updates | seqs
    return rows


def apply_changes(tables):
    rows = apply_event_changes({}, get_changes(tables, EVENTS_TABLE))
    return [
        (*key, *map(row.get, EVENT_COLUMNS), row["stream_seq"])
        for key, row in rows.items()
    ]


def get_exports(tables):
    """Return the snapshot LSN of each broker source that has one, and the snapshot rows of those sources."""
    sources = {m.source_id for m in tables.broker_messages}
    lsns = {
        source: lsn
        for source in sources
        if (lsn := tables.setting(source, "snapshot_lsn")) is not None
    }
    rows = {}
    for row in tables.snapshot_rows:
        if row.source_id in lsns:
            try:
                meta = canonical(parse_strict_json(row.claim_meta))
            except ValueError:
                meta = None
            rows[row.source_id, row.id] = vars(row) | {"claim_meta": meta}
    return lsns, rows


def merge_into_snapshot(tables, columns=tuple(EVENT_COLUMNS)):
    lsns, snapshot = get_exports(tables)
    changes = [
        c
        for c in get_changes(tables, EVENTS_TABLE)
        if c.source_id in lsns and c.lsn > lsns[c.source_id]
    ]
    for key, row in apply_event_changes(dict(snapshot), changes).items():
        origin = (
            "snapshot"
            if "stream_seq" not in row
            else "updated" if key in snapshot else "inserted"
        )
        yield *key, *map(row.get, columns), origin


def merge_late_changes(tables):
    for source_id, key, *seqs, origin in merge_into_snapshot(
        tables, [f"{name}_seq" for name in EVENT_COLUMNS]
    ):
        yield source_id, key, origin, *seqs


def reconcile_snapshot(tables):
    lsns, snapshot = get_exports(tables)
    changes = [
        c
        for c in get_changes(tables, EVENTS_TABLE)
        if c.source_id in lsns and c.lsn <= lsns[c.source_id]
    ]
    replica = apply_event_changes({}, changes)
    for row in get_expected_rows(tables, lsns):
        if (row.source_id, row.id) not in replica:
            yield row.source_id, row.id, "missing", None
    for key, row in replica.items():
        if key not in snapshot:
            yield *key, "extra", None
        elif mismatched := [
            c
            for c in EVENT_COLUMNS
            if c in row and (row[c] is None or row[c] != snapshot[key][c])
        ]:
            yield *key, "differs", ",".join(mismatched)


def incremental_merge(tables):
    for table, items in group_by(
        effects(get_changes(tables)), lambda item: item[0][:3]
    ).items():
        before = {}
        for day in sorted({change.published_at.date() for _, _, change in items}):
            latest = {
                key: (effect, change)
                for key, effect, change in items
                if change.published_at.date() <= day
            }
            after = {
                key: change
                for key, (effect, change) in latest.items()
                if effect == "put"
            }
            updated = sum(
                before[key] is not after[key] for key in before.keys() & after.keys()
            )
            yield *table, day, len(after.keys() - before.keys()), updated, len(
                before.keys() - after.keys()
            ), len(after)
            before = after


def compact_change_log(tables):
    for key, (*superseded, (effect, c)) in group_effects_by_row(
        get_changes(tables)
    ).items():
        yield *key, c.stream_seq, c.lsn, effect != "put", (
            canonical(c.row) if effect == "put" else None
        ), len(superseded)


def get_latest_upserts(changes):
    return {
        key: history[-1][1]
        for key, history in group_effects_by_row(changes).items()
        if history[-1][0] == "put"
    }


def stream_apply_changes(tables):
    return [
        (*key, canonical(c.row), c.lsn, c.stream_seq)
        for key, c in get_latest_upserts(get_changes(tables)).items()
    ]


def row_history(tables):
    for key, history in group_effects_by_row(get_changes(tables)).items():
        upserts = [
            (c, *successor)
            for (effect, c), successor in pairwise([*history, (None, None)])
            if effect == "put"
        ]
        for version, (c, end_effect, end) in enumerate(upserts, 1):
            validity = (
                c.stream_seq,
                end and end.stream_seq,
                c.published_at,
                end and end.published_at,
            )
            yield *key, version, canonical(c.row), *validity, (
                "replaced" if end_effect == "put" else end_effect
            )


def stream_row_history(tables):
    return [
        (*row[:4], row[6], row[7], row[7] is None, row[5])
        for row in row_history(tables)
    ]


def table_as_of(tables):
    for c in get_latest_upserts(
        [c for c in get_changes(tables, ACCOUNTS) if c.published_at <= MIDWEEK_CUTOFF]
    ).values():
        text_values = (string(c.row.get(name)) for name in ("name", "tier", "zone"))
        active = c.row.get("active")
        typed_values = parse_money(c.row.get("balance"), 14), server_time(
            c.row.get("updated_at")
        )
        yield c.source_id, c.key, *text_values, (
            active if isinstance(active, bool) else None
        ), *typed_values, c.stream_seq


def temporal_join_payments(tables):
    accounts = {}
    for c in get_changes(tables):
        if c.table == ACCOUNTS:
            state = (
                "found",
                c.stream_seq,
                string(c.row.get("tier")),
                string(c.row.get("balance")),
            )
            for row_key, effect, _ in effects([c]):
                accounts[c.source_id, row_key[3]] = (
                    state if effect == "put" else ("removed", c.stream_seq, None, None)
                )
        elif (c.table, c.op) == (PAYMENTS, "insert"):
            account_id = format_key(c.row.get("account_id"))
            yield *c.at, c.key, account_id, *accounts.get(
                (c.source_id, account_id), ("unknown", None, None, None)
            )


def stream_payment_totals(tables):
    current = get_latest_upserts(get_changes(tables, PAYMENTS)).values()
    groups = group_by(
        current,
        lambda c: (
            c.source_id,
            string(c.row.get("currency")),
            string(c.row.get("status")),
        ),
    )
    for key, payments in groups.items():
        yield *key, len(payments), sum(
            parse_money(c.row.get("amount"), 28) or Decimal(0) for c in payments
        )


def stream_joined_payments(tables):
    accounts = {
        (c.source_id, c.key): c
        for c in get_latest_upserts(get_changes(tables, ACCOUNTS)).values()
    }
    for c in get_latest_upserts(get_changes(tables, PAYMENTS)).values():
        account_id = format_key(c.row.get("account_id"))
        account = accounts.get((c.source_id, account_id))
        account_fields = (
            (account.stream_seq, canonical(account.row)) if account else (None, None)
        )
        yield c.source_id, c.key, c.stream_seq, canonical(
            c.row
        ), account_id, *account_fields


def subject_fanout(tables):
    by_source = group_by(messages_of(tables), lambda m: m.source_id)
    for subscription in tables.subscriptions:
        tokens = (
            [">"]
            if subscription.filter_subject is None
            else subscription.filter_subject.split(".")
        )
        parts = ["[^.]*" if token == "*" else re.escape(token) for token in tokens]
        pattern = re.compile(
            r"\.".join([*parts[:-1], ".*"] if tokens[-1] == ">" else parts), re.DOTALL
        )
        for seq, m in enumerate(
            (
                m
                for m in by_source[subscription.source_id]
                if pattern.fullmatch(m.subject)
            ),
            1,
        ):
            yield subscription.consumer_id, *m.at, m.subject, seq


def correlation_traces(tables):
    events = inserts(get_changes(tables, EVENTS_TABLE))
    valid_events = [
        c
        for c in events
        if None not in (string(c.row.get("correlation_id")), string(c.row.get("kind")))
    ]
    for key, trace in group_by(
        valid_events, lambda c: (c.source_id, c.row["correlation_id"])
    ).items():
        kinds, timestamps = [c.row["kind"] for c in trace], [
            server_time(c.row.get("created_at")) for c in trace
        ]
        start = min_or_none(timestamps)
        end = largest(timestamps)
        transitions = sum(a != b for a, b in pairwise(kinds))
        span = start, end, start and micros_between(start, end)
        yield *key, len(trace), len(set(kinds)), kinds[0], kinds[-1], transitions, *span


def delivery_audit(tables):
    deliveries = group_by(
        inserts(get_envelopes(tables, EVENTS_TABLE)), lambda e: (e.source_id, e.key)
    )
    for row in get_expected_rows(tables, {m.source_id for m in tables.broker_messages}):
        seqs = [e.stream_seq for e in deliveries[row.source_id, row.id]]
        yield row.source_id, row.id, len(seqs), ["missing", "once", "repeated"][
            min(len(seqs), 2)
        ], min_or_none(seqs)


def dead_letter_audit(tables):
    def get_change_key(m):
        return m.source_id, *m.table, m.lsn, m.op

    envelopes = group_by(get_envelopes(tables), get_change_key)
    for key, notices in group_by(
        (m for m in messages_of(tables) if m.type == "notice"), get_change_key
    ).items():
        limit, first = min_or_none(notice.max for notice in notices), notices[0]
        recovery_seq = min_or_none(
            e.stream_seq
            for e in envelopes[key]
            if limit is not None and size(e.payload) > limit
        )
        sizes = largest(notice.bytes for notice in notices), limit
        yield *key, len(
            notices
        ), first.stream_seq, first.published_at, *sizes, recovery_seq, recovery_seq is None


def change_sequence_audit(tables):
    for key, history in group_effects_by_row(get_changes(tables)).items():
        for (previous_effect, previous), (_, c) in pairwise(history):
            value_pairs = [
                (value, previous.row.get(name))
                for name, value in (c.old_row or {}).items()
            ]
            has_mismatch = any(
                a is not None and b is not None and canonical(a) != canonical(b)
                for a, b in value_pairs
            )
            findings = {
                "insert_of_present": c.op == "insert" and previous_effect == "put",
                "change_of_absent": c.op != "insert" and previous_effect != "put",
                "lsn_went_back": c.lsn < previous.lsn,
                "old_row_mismatch": c.op == "update"
                and previous_effect == "put"
                and has_mismatch,
            }
            if key[3] == c.key_before:
                yield from (
                    (*c.at, f, *c.table, c.op, key[3], previous.stream_seq)
                    for f in findings
                    if findings[f]
                )


def resolve_claims(tables):
    ranked = sorted(
        tables.claim_objects,
        key=lambda o: (o.stored_at, o.size_bytes, o.checksum is not None, o.checksum),
    )
    latest_by_uri = {obj.uri: obj for obj in ranked}
    for c in inserts(get_changes(tables, EVENTS_TABLE)):
        uri = string(c.row.get("claim_uri"))
        meta = c.row.get("claim_meta")
        meta, obj = meta if isinstance(meta, dict) else {}, latest_by_uri.get(uri)
        if obj is None:
            yield *c.at, c.key, uri, None, None, "missing"
            continue
        checks = {}
        if type(meta.get("bytes")) is int:
            checks["size_mismatch"] = meta["bytes"] != obj.size_bytes
        if None not in (string(meta.get("checksum")), obj.checksum):
            checks["checksum_mismatch"] = meta["checksum"] != obj.checksum
        status = next(
            (name for name, failed in checks.items() if failed),
            "ok" if checks else "unverified",
        )
        yield *c.at, c.key, uri, obj.size_bytes, obj.stored_at, status


def orphan_claim_objects(tables):
    refs = [(row.claim_uri, (row.source_id, row.id)) for row in tables.snapshot_rows]
    is_deleted = {}
    for (source, _, _, key), effect, change in effects(
        get_changes(tables, EVENTS_TABLE)
    ):
        is_deleted[source, key] = effect != "put"
        if effect == "put":
            refs.append((string(change.row.get("claim_uri")), (source, key)))
    refs_by_uri = group_by(refs, lambda ref: ref[0])
    max_stored_at = largest(o.stored_at for o in tables.claim_objects)
    for uri, versions in group_by(tables.claim_objects, lambda obj: obj.uri).items():
        last_stored_at = max(v.stored_at for v in versions)
        total_bytes = sum(v.size_bytes for v in versions)
        if last_stored_at <= max_stored_at - 24 * HOUR and all(
            is_deleted.get(event) for _, event in refs_by_uri[uri]
        ):
            yield uri, "released" if refs_by_uri[uri] else "never_referenced", len(
                versions
            ), total_bytes, last_stored_at


def stream_claim_arrivals(tables):
    objects = group_by(tables.claim_objects, lambda obj: obj.uri)
    for e in inserts(get_envelopes(tables, EVENTS_TABLE)):
        uri = string(e.row.get("claim_uri"))
        arrival = min_or_none(
            o.stored_at
            for o in objects[uri]
            if -24 * HOUR <= o.stored_at - e.published_at <= HOUR
        )
        yield *e.at, uri, arrival, (
            "absent"
            if arrival is None
            else "ready" if arrival <= e.published_at else "late"
        )


def stream_change_rates(tables):
    windowed = []
    for m in messages_of(tables):
        latest_start = m.published_at.replace(
            minute=m.published_at.minute // 15 * 15, second=0, microsecond=0
        )
        windowed += [
            ((m.source_id, m.subject, latest_start - offset * HOUR / 4), m)
            for offset in range(4)
        ]
    for window, items in group_by(windowed, lambda item: item[0]).items():
        op_counts = Counter(m.op for _, m in items if m.type == "envelope")
        total_bytes = sum(size(m.payload or "") for _, m in items)
        yield *window, len(items), op_counts["insert"], op_counts["update"], op_counts[
            "delete"
        ], total_bytes


def publish_latency_quantiles(tables):
    timestamped_events = [
        c
        for c in inserts(get_changes(tables, EVENTS_TABLE))
        if server_time(c.row.get("created_at"))
    ]
    for key, daily_events in group_by(
        timestamped_events, lambda c: (c.source_id, c.published_at.date())
    ).items():
        latencies = [
            micros_between(server_time(c.row["created_at"]), c.published_at)
            for c in daily_events
        ]
        percentiles = (
            approx_percentile(latencies, quantile) for quantile in (0.5, 0.95, 0.99)
        )
        yield *key, len(latencies), sum(
            latency > 60_000_000 for latency in latencies
        ), max(latencies), *percentiles


def get_keyed_envelopes(tables):
    return [e for e in get_envelopes(tables) if e.key is not None]


def distinct_keys_changed(tables):
    for table, envelopes in group_by(
        get_keyed_envelopes(tables), lambda e: e.table
    ).items():
        cumulative_keys = set()
        for day, group in sorted(
            group_by(envelopes, lambda e: e.published_at.date()).items()
        ):
            daily_keys = {(e.source_id, e.key) for e in group}
            cumulative_keys |= daily_keys
            yield *table, day, len(group), approx(len(daily_keys), 0.05, 3), approx(
                len(cumulative_keys), 0.05, 3
            )


def hot_keys(tables):
    for source, envelopes in group_by(
        get_keyed_envelopes(tables), lambda e: e.source_id
    ).items():
        for key, count in Counter((*e.table, e.key) for e in envelopes).items():
            if count * 100 >= len(envelopes):
                yield source, *key, count, len(envelopes)


def key_lineage(tables):
    chains = {}
    for c in get_changes(tables):
        if c.is_move:
            origin_key, origin_seq, hops = chains.pop(
                (c.source_id, c.table, c.old_key), (c.old_key, c.stream_seq, 0)
            )
            chains[c.source_id, c.table, c.key] = origin_key, origin_seq, hops + 1
            yield *c.at, *c.table, c.old_key, c.key, origin_key, origin_seq, hops + 1
        elif c.op != "update":
            chains.pop((c.source_id, c.table, c.key), None)


def independent_transaction_groups(tables):
    changes = [c for c in get_changes(tables) if c.xid is not None]
    transactions = group_by(changes, lambda c: (c.source_id, c.xid))
    effects_by_row = group_effects_by_row(changes)
    visited = set()
    for root in transactions:
        component = [] if root in visited else [root]
        visited.add(root)
        for tx_key in component:
            for row_key, _, _ in effects(transactions[tx_key]):
                neighbors = {
                    (c.source_id, c.xid) for _, c in effects_by_row.pop(row_key, [])
                } - visited
                visited |= neighbors
                component += neighbors
        for tx_key in component:
            tx_changes = transactions[tx_key]
            yield *tx_key, tx_changes[0].stream_seq, len(tx_changes), transactions[
                root
            ][0].stream_seq, len(component)


def change_rate_anomalies(tables):
    def get_publish_hour(message):
        return message.published_at.replace(minute=0, second=0, microsecond=0)

    last_hour = largest(map(get_publish_hour, tables.broker_messages))
    for source, messages in group_by(
        tables.broker_messages, lambda m: m.source_id
    ).items():
        counts = Counter(map(get_publish_hour, messages))
        hours = [
            min(counts) + offset * HOUR
            for offset in range((last_hour - min(counts)) // HOUR + 1)
        ]
        baseline = statistics.median(counts[hour] for hour in hours)
        scaled_mad = max(
            1,
            1.4826 * statistics.median(abs(counts[hour] - baseline) for hour in hours),
        )
        for hour in hours:
            z_score = (counts[hour] - baseline) / scaled_mad
            is_low_volume = z_score < -3.5 or (counts[hour] == 0 and baseline >= 5)
            status = (
                "flood" if z_score > 3.5 else "silence" if is_low_volume else "normal"
            )
            yield source, hour, counts[hour], baseline, approx(scaled_mad), approx(
                z_score
            ), status
