"""Reference implementations of the queries over raw captured WAL events."""

import math
import re
from collections import Counter
from datetime import timedelta
from functools import cache
from itertools import pairwise, takewhile

from tests.model.basics import (
    EVENTS_TABLE,
    MIDWEEK_CUTOFF,
    Matcher,
    Record,
    canonical,
    canonical_or_none,
    effects,
    group_effects_by_row,
    get_expected_rows,
    deduplicate_envelopes,
    group_by,
    largest,
    format_lsn,
    micros_between,
    approx_percentile,
    size,
    min_or_none,
    add_keys,
)
from tests.model.wire import MalformedChunkError, decode_cell, parse_chunk

HANDLED_EVENT_KINDS = ("begin", "commit", "xlog_data", "stopped")
SENT_OUTCOMES = ("published", "dead_letter")


@cache
def runs_of(tables):
    """Group events by run, decode them and annotate each with the connector state at that point."""
    ordered = sorted(tables.wal_events, key=lambda event: (event.source_id, event.seq))
    runs = group_by(ordered, lambda event: (event.source_id, event.run_id))
    for events in runs.values():
        is_live, is_valid, begin, relations = True, True, None, {}
        for event in events:
            event.at, event.position = (
                event.source_id,
                event.run_id,
                event.seq,
            ), event.lsn or 0
            event.live, event.begin, event.is_chunk = (
                is_live,
                begin,
                is_live and event.kind == "xlog_data",
            )
            decode(event, relations)
            is_valid = event.sound = is_valid and is_live and event.error is None
            event.envelopes = [
                envelope(event, message)
                for message in event.messages
                if message.op and is_valid
            ]
            begin = {"begin": event, "commit": None}.get(event.kind, begin)
            is_live = is_live and event.kind != "stopped"
    return runs


def decode(event, relations):
    event.messages, event.parse_error = [], None
    try:
        if event.kind == "xlog_data":
            event.messages = parse_chunk(event.data or b"")
    except MalformedChunkError as error:
        event.parse_error = str(error)
    event.error = event.parse_error
    for message in event.messages:
        message.seq = event.seq
        if message.op is None:
            relations[message.rel_id] = message
            continue
        message.relation = relations.get(message.rel_id)
        try:
            message.old_row, message.row = (
                decode_row(message.relation, t)
                for t in (message.old_cells, message.cells)
            )
        except MalformedChunkError as error:
            event.error = event.error or str(error)


def decode_row(relation, cells):
    if relation is None:
        raise MalformedChunkError("unknown_relation")
    if cells is None:
        return None
    if len(cells) != len(relation.columns):
        raise MalformedChunkError("column_count")
    try:
        return {
            column.name: decode_cell(column.oid, *cell)[0]
            for column, cell in zip(relation.columns, cells)
        }
    except ValueError as error:
        raise MalformedChunkError("bad_cell") from error


def envelope(event, message):
    e = Record(
        **vars(message),
        event=event,
        source_id=event.source_id,
        run_id=event.run_id,
        lsn=event.position,
    )
    e.at, e.table, e.xid = (
        (*event.at, e.msg_idx),
        e.relation.table,
        event.begin and event.begin.xid,
    )
    header = {
        "lsn_hex": format_lsn(e.lsn),
        "tx_xid": e.xid,
        "op": e.op,
        "schema": e.table[0],
        "table": e.table[1],
    }
    e.header = header | {"rel_id": e.rel_id}
    fields = e.header | {"row": e.row, "old_row": e.old_row}
    e.payload = (
        "{"
        + ",".join(
            f'"{name}":{canonical(v)}' for name, v in fields.items() if v is not None
        )
        + "}"
    )
    e.size = size(e.payload)
    return add_keys(e)


@cache
def events_of(tables):
    return sorted(
        (e for events in runs_of(tables).values() for e in events),
        key=lambda e: (e.source_id, e.seq),
    )


def get_envelopes(tables):
    return [e for event in events_of(tables) for e in event.envelopes]


def build_subject(prefix, table):
    return ".".join(
        [
            prefix,
            *(
                "".join(c if c.isascii() and c.isalnum() else "_" for c in name)
                for name in table
            ),
        ]
    )


@cache
def settings_of(tables, source_id):
    def get_str(name, default):
        value = tables.setting(source_id, name)
        return default if value is None else value

    def parse_uint64(raw, default):
        return (
            int(raw)
            if re.fullmatch(r"\+?[0-9]+", raw) and int(raw) < 2**64
            else default
        )

    prefix = get_str("subject_prefix", "cdc").rstrip(".")
    is_broker = get_str("broker_url", None) is not None
    initial_backoff_ms = max(
        1, parse_uint64(get_str("retry_initial_ms", "").strip(), 100)
    )
    return Record(
        is_broker=is_broker,
        valid=all(
            re.fullmatch(r"(?a)\w+", get_str(name, "unset"))
            for name in ("slot_name", "publication_name")
        ),
        writes_log=not is_broker or get_str("log_envelope", "") == "1",
        prefix=prefix,
        dlq=get_str("dlq_subject", prefix + ".dlq"),
        limit=(
            parse_uint64(get_str("max_payload_bytes", ""), 786432)
            if is_broker
            else 2**64
        ),
        dead_letters=get_str("oversized_policy", "").strip().lower()
        in ("dead_letter", "dead-letter"),
        attempts=max(1, parse_uint64(get_str("max_attempts", "").strip(), 8)),
        initial=initial_backoff_ms,
        cap=max(
            initial_backoff_ms, parse_uint64(get_str("retry_max_ms", "").strip(), 5000)
        ),
    )


def apply_size_limit(envelopes, settings):
    """Yield the delivery outcome of each envelope in a run under the payload size limit."""
    stalled = False
    for e in envelopes:
        subject = build_subject(settings.prefix, e.table)
        error_info = {
            "error": "OVERSIZED_PAYLOAD",
            "bytes": e.size,
            "max": settings.limit,
            "subject_skipped": subject,
        }
        if stalled:
            delivery = "withheld", None, None
        elif e.size <= settings.limit:
            delivery = "published", subject, e.payload
        elif (
            settings.dead_letters
            and size(dlq_payload := canonical(e.header | error_info)) <= settings.limit
        ):
            delivery = "dead_letter", settings.dlq, dlq_payload
        else:
            delivery, stalled = ("stalled", None, None), True
        yield Record(
            e=e,
            at=e.at,
            own_subject=subject,
            outcome=delivery[0],
            subject=delivery[1],
            payload=delivery[2],
        )


@cache
def gated_runs(tables, limit=None, dead_letters=False):
    """Return every run with its delivery outcomes, using per-source settings or a global size limit if given."""
    results = []
    for (source_id, run_id), events in runs_of(tables).items():
        overrides = Record(
            prefix="cdc",
            dlq="cdc.dlq",
            limit=limit,
            dead_letters=dead_letters,
            is_broker=True,
        )
        settings = overrides if limit else settings_of(tables, source_id)
        deliveries = list(
            apply_size_limit([e for event in events for e in event.envelopes], settings)
        )
        stall_event = next(
            (d.e.event for d in deliveries if d.outcome == "stalled"), None
        )
        bad_chunk = next(
            (event for event in events if event.live and event.error), None
        )
        handled = [
            event
            for event in events
            if event.sound and (stall_event is None or event.seq < stall_event.seq)
        ]
        run = Record(
            source_id=source_id,
            run_id=run_id,
            events=events,
            settings=settings,
            fates=deliveries,
        )
        run.stall, run.bad, run.handled = stall_event, bad_chunk, handled
        results.append(run)
    return results


def get_broker_outcomes(tables, *overrides):
    deliveries = (
        d
        for run in gated_runs(tables, *overrides)
        if run.settings.is_broker
        for d in run.fates
    )
    return sorted(deliveries, key=lambda d: (d.at[0], *d.at[2:]))


def sent(tables):
    return [d for d in get_broker_outcomes(tables) if d.outcome in SENT_OUTCOMES]


def get_applied_lsn(runs):
    return largest(
        e.position
        for run in runs
        for e in run.handled
        if e.kind in ("commit", "xlog_data")
    )


def group_runs_by_source(tables):
    return group_by(gated_runs(tables), lambda run: run.source_id)


def run_connectors(tables):
    runs_by_source = group_runs_by_source(tables)
    for connector in tables.connectors:
        settings = settings_of(tables, connector.source_id)
        runs = runs_by_source[connector.source_id] if settings.valid else []
        status = "idle" if settings.valid else "invalid"
        if runs:
            last_run = max(runs, key=lambda run: run.run_id)
            stopped = any(event.kind == "stopped" for event in last_run.events)
            status = (
                "stalled"
                if last_run.stall
                else "bad_chunk" if last_run.bad else "stopped" if stopped else "open"
            )
        outcomes = Counter(d.outcome for run in runs for d in run.fates)
        counts = (
            outcomes["published"],
            outcomes["dead_letter"],
            sum(bool(run.stall or run.bad) for run in runs),
        )
        yield connector.source_id, (
            "broker" if settings.is_broker else "log"
        ), status, *counts, get_applied_lsn(runs)


def stream_run_connectors(tables):
    for source_id, sink, status, delivered, dead_letters, *rest in run_connectors(
        tables
    ):
        published = delivered * (sink == "broker")
        logged = delivered * settings_of(tables, source_id).writes_log
        yield source_id, sink, status, published, dead_letters, logged, *rest


def replicate_to_broker(tables):
    return [(*d.at, d.outcome, d.subject, d.payload) for d in sent(tables)]


def stream_replicate_to_broker(tables):
    return replicate_to_broker(tables)


def subject_sink(tables):
    for subject, messages in group_by(sent(tables), lambda d: d.subject).items():
        source_count = len({d.at[0] for d in messages})
        dlq_count = sum(d.outcome == "dead_letter" for d in messages)
        yield subject, source_count, len(messages), dlq_count, sum(
            size(d.payload) for d in messages
        )


def log_sink(tables):
    deliveries = [
        d for run in gated_runs(tables) if run.settings.writes_log for d in run.fates
    ]
    return [(d.at[0], d.payload) for d in deliveries if d.outcome == "published"]


def replicate_to_log(tables):
    return [(*e.at, e.payload) for e in get_envelopes(tables)]


def stream_replicate_to_log(tables):
    logs = group_by(get_envelopes(tables), lambda e: e.source_id).values()
    return [
        (*e.at, line_no, e.payload) for log in logs for line_no, e in enumerate(log, 1)
    ]


def envelope_json(tables):
    return [(*e.at, e.payload, e.size) for e in get_envelopes(tables)]


def label_positions(tables):
    return [
        (*e.at, e.lsn, format_lsn(e.lsn), *e.table, e.op, e.key)
        for e in get_envelopes(tables)
    ]


def stream_envelopes(tables):
    for e in get_envelopes(tables):
        yield *e.at, format_lsn(e.lsn), e.xid, e.op, *e.table, canonical(
            e.row
        ), canonical_or_none(e.old_row)


def get_midweek_cutoff_seqs(tables, kind=None):
    """Return each source's first event `seq` at or after the midweek cutoff, optionally filtered by `kind`."""
    recent = [
        e
        for e in events_of(tables)
        if kind in (None, e.kind) and e.captured_at >= MIDWEEK_CUTOFF
    ]
    return {
        source: events[0].seq
        for source, events in group_by(recent, lambda event: event.source_id).items()
    }


def resume_publishing(tables):
    cutoff_seqs = get_midweek_cutoff_seqs(tables, "xlog_data")
    for d in sent(tables):
        rejected = "broker-1" in tables.setting(d.at[0], "broker_url") and d.at[
            2
        ] >= cutoff_seqs.get(d.at[0], math.inf)
        yield *d.at, d.subject, d.payload, 2 if rejected else 1


def stream_slot_feedback(tables):
    cutoff_seqs = get_midweek_cutoff_seqs(tables, "xlog_data")
    messages = group_by(sent(tables), lambda d: d.at[0])
    for source_id, runs in group_runs_by_source(tables).items():
        url, seqs = tables.setting(source_id, "broker_url"), [
            d.at[2] for d in messages[source_id]
        ]
        handled = [
            e for run in runs for e in run.handled if e.kind in ("commit", "xlog_data")
        ]
        for start_no in (1, 2) if url is not None else ():
            outage_start_seq = (
                cutoff_seqs.get(source_id, math.inf)
                if start_no == 1 and "broker-1" in url
                else math.inf
            )
            pending = [seq for seq in seqs if seq >= outage_start_seq]
            confirmed_lsn = largest(
                e.position for e in handled if e.seq < min(pending, default=math.inf)
            )
            yield source_id, start_no, len(seqs) - len(pending), len(
                pending
            ), min_or_none(pending), confirmed_lsn


def compact_subject_store(tables):
    """Expect one dedicated file per subject, since the test inputs are far below the target file size."""
    file_by_subject, subject_by_file = {}, {}

    def build_file_matcher(subject):
        def is_one_to_one(f):
            return (
                file_by_subject.setdefault(subject, f) == f
                and subject_by_file.setdefault(f, subject) == subject
            )

        return Matcher(f"the file of {subject}", is_one_to_one)

    return [
        (*d.at, d.subject, d.payload, build_file_matcher(d.subject))
        for d in sent(tables)
    ]


def free_delivered_log(tables):
    for stage, limit in enumerate((2500, 4096, 786432), 1):
        for run in gated_runs(tables, limit):
            failed_event = run.stall or run.bad
            backlog = [
                event
                for event in run.events
                if failed_event and event.live and event.seq >= failed_event.seq
            ]
            error = (
                (failed_event.seq, "stalled" if run.stall else "bad_chunk")
                if failed_event
                else (None, None)
            )
            stored = sum(d.outcome == "published" for d in run.fates)
            yield run.source_id, run.run_id, stage, len(backlog), sum(
                len(e.data or b"") for e in backlog
            ), *error, stored


def stream_publish(tables):
    publish_counts = Counter()
    for d in sent(tables):
        is_ack_lost = (d.at[2] + d.at[3]) % 97 == 0 and settings_of(
            tables, d.at[0]
        ).attempts > 1
        for acknowledged in [False] * is_ack_lost + [True]:
            publish_counts[d.at[0], d.subject] += 1
            yield *d.at, d.subject, d.payload, acknowledged, publish_counts[
                d.at[0], d.subject
            ]


def drain_stalled_stream(tables):
    cutoff_seqs = get_midweek_cutoff_seqs(tables)
    for low, high in zip(
        get_broker_outcomes(tables, 2500), get_broker_outcomes(tables, 786432)
    ):
        pre_cutoff_stage = "first_start" if low.outcome == "published" else "drain"
        stored_by = (
            pre_cutoff_stage
            if high.at[2] < cutoff_seqs.get(high.at[0], math.inf)
            else "second_start"
        )
        if high.outcome == "published":
            yield *high.at, high.subject, high.payload, stored_by


def release_confirmed_capture(tables):
    cutoff = MIDWEEK_CUTOFF + timedelta(hours=12)
    for run in gated_runs(tables):
        released = list(
            takewhile(
                lambda e: e not in (run.stall, run.bad) and e.captured_at < cutoff,
                run.events,
            )
        )
        retained = run.events[len(released) :]
        boundary = None, None
        if retained:
            boundary = retained[0].seq, {
                run.stall: "stalled",
                run.bad: "bad_chunk",
            }.get(retained[0], "recent")
        reclaimed = len(released), sum(len(event.data or b"") for event in released)
        yield run.source_id, run.run_id, *boundary, *reclaimed, len(retained), sum(
            len(e.envelopes) for e in retained
        )


def stream_resume(tables):
    cutoff_seqs = get_midweek_cutoff_seqs(tables, "xlog_data")
    return [
        (*d.at, d.subject, d.payload, d.at[2] > cutoff_seqs.get(d.at[0], d.at[2]))
        for d in sent(tables)
    ]


def stall_then_drain(tables):
    for low, high in zip(
        get_broker_outcomes(tables, 2500), get_broker_outcomes(tables, 786432)
    ):
        delivery_stage = (
            1
            if low.outcome == "published"
            else 2 if high.outcome == "published" else None
        )
        yield *high.at, high.own_subject, high.e.size, delivery_stage, high.outcome


def publish_acked(tables):
    for d in sent(tables):
        settings = settings_of(tables, d.at[0])
        retries = (d.at[2] + d.at[3]) % 97
        retries = retries if retries < settings.attempts else 0
        total_backoff_ms = sum(
            min(settings.initial * 2**retry, settings.cap) for retry in range(retries)
        )
        yield *d.at, d.subject, size(d.payload), retries + 1, total_backoff_ms


def resume_after_broker_outage(tables):
    return [(*d.at, d.subject, d.payload, 1) for d in sent(tables)]


def wal_scan(tables):
    def is_invalid(e):
        if e.kind == "begin":
            return e.xid is None or not 0 <= e.xid < 2**32
        if e.kind in ("commit", "xlog_data"):
            return (
                e.lsn is None or e.lsn < 0 or (e.kind == "xlog_data" and e.data is None)
            )
        return e.kind not in ("keepalive", "message", "stopped")

    for key, rows in group_by(
        tables.wal_events, lambda e: (e.source_id, e.captured_at.date())
    ).items():
        num_bytes = sum(len(e.data or b"") for e in rows if e.kind == "xlog_data")
        seqs = [e.seq for e in rows]
        yield *key, len(rows), len({e.run_id for e in rows}), num_bytes, min(seqs), max(
            seqs
        ), sum(map(is_invalid, rows))


def event_filter(tables):
    live_events = [
        event
        for event in events_of(tables)
        if event.live and event.kind in HANDLED_EVENT_KINDS
    ]
    return [
        (*e.at, e.kind, e.xid, e.lsn, None if e.data is None else len(e.data))
        for e in live_events
    ]


def event_counts(tables):
    return [
        (*key, count)
        for key, count in Counter(
            (row[0], row[3]) for row in event_filter(tables)
        ).items()
    ]


def stamp_transactions(tables):
    chunks = [event for event in events_of(tables) if event.is_chunk]
    return [
        (
            *c.at,
            c.begin and c.begin.xid,
            c.begin and c.begin.seq,
            format_lsn(c.position),
        )
        for c in chunks
    ]


def decode_changes(tables):
    def format_cells(cells):
        return (
            None if cells is None else ",".join(kind + raw.hex() for kind, raw in cells)
        )

    for event in events_of(tables):
        if event.parse_error:
            yield event.source_id, event.seq, -1, None, None, None, None, None, None, event.parse_error
        for m in event.messages:
            tuples = (
                (m.old_kind, format_cells(m.cells), format_cells(m.old_cells))
                if m.op
                else (None, None, None)
            )
            yield event.source_id, event.seq, m.msg_idx, m.change_idx, m.op or "relation", m.rel_id, *tuples, None


def get_live_messages(tables):
    return [
        (event, message)
        for event in events_of(tables)
        if event.live
        for message in event.messages
    ]


def relation_versions(tables):
    definitions = [
        (event, message)
        for event, message in get_live_messages(tables)
        if message.op is None
    ]
    for versions in group_by(
        definitions, lambda pair: (*pair[0].at[:2], pair[1].rel_id)
    ).values():
        for (event, r), (_, next_version) in pairwise([*versions, (None, None)]):
            column_specs = ",".join(
                f"{c.name}:{c.oid}:{c.mod}:{c.flags & 1}" for c in r.columns
            )
            valid_to = (
                (next_version.seq, next_version.msg_idx)
                if next_version
                else (None, None)
            )
            yield *event.at, r.msg_idx, r.rel_id, *r.table, r.identity, len(
                r.columns
            ), column_specs, *valid_to


def schema_asof_join(tables):
    for event, m in get_live_messages(tables):
        if m.op and (r := m.relation):
            counts_match = all(
                cells is None or len(cells) == len(r.columns)
                for cells in (m.cells, m.old_cells)
            )
            match = (
                r.seq,
                r.msg_idx,
                *r.table,
                len(r.columns),
                "ok" if counts_match else "column_count",
            )
            yield *event.at, m.msg_idx, m.op, m.rel_id, *match
        elif m.op:
            yield *event.at, m.msg_idx, m.op, m.rel_id, None, None, None, None, None, "unknown_relation"


def decode_typed_cells(tables, kinds):
    for event, m in get_live_messages(tables):
        images = {"row": m.cells, "old_row": m.old_cells} if m.op and m.relation else {}
        for image, cells in images.items():
            if cells is None or len(cells) != len(m.relation.columns):
                continue
            for index, (column, cell) in enumerate(zip(m.relation.columns, cells)):
                try:
                    value, status = decode_cell(column.oid, *cell)
                    result = status, canonical(value)
                except ValueError:
                    result = "bad", None
                if cell[0] in kinds:
                    yield event.source_id, event.seq, m.msg_idx, image, index, column.name, column.oid, *result


def type_text_rows(tables):
    return decode_typed_cells(tables, "tnu")


def type_binary_rows(tables):
    return decode_typed_cells(tables, "b")


def change_envelopes(tables):
    for e in get_envelopes(tables):
        unchanged = ",".join(
            column.name
            for column, cell in zip(e.relation.columns, e.cells)
            if cell[0] == "u"
        )
        rows = canonical(e.row), canonical_or_none(e.old_row)
        yield *e.at, e.change_idx, format_lsn(
            e.lsn
        ), e.xid, e.op, *e.table, e.rel_id, *rows, e.old_kind, unchanged


def insert_envelopes(tables):
    return [
        row[:12] + row[14:] for row in change_envelopes(tables) if row[7] == "insert"
    ]


def update_envelopes(tables):
    return [row for row in change_envelopes(tables) if row[7] == "update"]


def delete_envelopes(tables):
    return [
        row[:12] + row[13:] for row in change_envelopes(tables) if row[7] == "delete"
    ]


def reject_bad_chunks(tables):
    for run in gated_runs(tables):
        chunks = [event for event in run.events if event.is_chunk]
        for chunks_before, chunk in enumerate(chunks):
            if chunk.error:
                chunks_after = len(chunks) - chunks_before - 1
                yield *chunk.at, format_lsn(
                    chunk.position
                ), chunk.error, chunk is run.bad, chunks_before, chunks_after


def table_filter(tables):
    publications = group_by(tables.publication_tables, lambda row: row.source_id)
    for e in get_envelopes(tables):
        if e.table in (
            [(row.schema_name, row.table_name) for row in publications[e.source_id]]
            or [EVENTS_TABLE]
        ):
            yield *e.at, *e.table, e.op, canonical(e.row)


def size_gate_stall(tables):
    return [
        (*d.at, d.own_subject, d.e.size, d.outcome)
        for d in get_broker_outcomes(tables, 16384)
    ]


def size_gate_dead_letter(tables):
    return [
        (*d.at, d.e.size, d.outcome, d.subject, d.payload)
        for d in get_broker_outcomes(tables, 4096, True)
    ]


def ordered_delivery(tables):
    counts, previous = Counter(), {}
    for d in sent(tables):
        source = d.at[0]
        subject_key = (d.at[0], d.subject)
        counts.update([source, subject_key])
        yield *d.at, d.subject, counts[source], counts[subject_key], previous.get(
            subject_key
        )
        previous[subject_key] = counts[source]


def applied_lsn(tables):
    handled = {event for run in gated_runs(tables) for event in run.handled}
    applied_lsns = {}
    for event in events_of(tables):
        if event.kind in ("commit", "xlog_data"):
            if event in handled:
                applied_lsns[event.source_id] = largest(
                    [applied_lsns.get(event.source_id), event.position]
                )
            yield *event.at, event.kind, event.position, event in handled, applied_lsns.get(
                event.source_id
            )


def change_summary(tables):
    for key, group in group_by(
        get_envelopes(tables), lambda e: (*e.table, e.op)
    ).items():
        transactions = {(e.source_id, e.xid) for e in group if e.xid is not None}
        keys = {(e.source_id, e.key) for e in group if e.key is not None}
        sources = {e.source_id for e in group}
        yield *key, len(group), len(deduplicate_envelopes(group)), len(sources), len(
            transactions
        ), len(keys)


def delivery_counts(tables):
    groups = group_by(
        get_broker_outcomes(tables),
        lambda d: (d.at[0], d.own_subject, d.e.op, d.outcome),
    )
    return [
        (*key, len(deliveries), sum(d.e.size for d in deliveries))
        for key, deliveries in groups.items()
    ]


def size_distributions(tables):
    for source, runs in group_runs_by_source(tables).items():
        valid_chunks = [
            event
            for run in runs
            for event in run.events
            if event.is_chunk and event.sound
        ]
        metrics = {
            "chunk_bytes": [
                len(chunk.data or b"")
                for chunk in valid_chunks + [run.bad for run in runs if run.bad]
            ],
            "envelopes_per_chunk": [len(chunk.envelopes) for chunk in valid_chunks],
            "envelope_bytes": [
                e.size for chunk in valid_chunks for e in chunk.envelopes
            ],
        }
        for metric, values in metrics.items():
            if values:
                percentiles = (
                    approx_percentile(values, quantile) for quantile in (0.5, 0.9, 0.99)
                )
                yield source, metric, len(values), sum(values), min(values), max(
                    values
                ), *percentiles


def last_positions(tables):
    for run in gated_runs(tables):
        last = {event.kind: (event.seq, event.position) for event in run.handled}
        yield run.source_id, run.run_id, *last.get("commit", (None, None)), *last.get(
            "xlog_data", (None, None)
        )


def source_lag(tables):
    for source, runs in group_runs_by_source(tables).items():
        head = max(event.position for run in runs for event in run.events)
        applied = get_applied_lsn(runs)
        yield source, head, applied, (
            None if applied is None else head - applied
        ), format_lsn(head), format_lsn(applied)


def capture_delivery_audit(tables):
    deliveries = [
        d
        for run in gated_runs(tables)
        for d in run.fates
        if (d.e.table, d.e.op) == (EVENTS_TABLE, "insert")
    ]
    by_row = group_by(deliveries, lambda d: (d.at[0], d.e.key))
    for row in get_expected_rows(tables, set(group_runs_by_source(tables))):
        outcomes = {d.outcome for d in by_row[row.source_id, row.id]}
        runs = [
            d.at[1] for d in by_row[row.source_id, row.id] if d.outcome == "published"
        ]
        failure = (
            "dead_letter"
            if "dead_letter" in outcomes
            else "held" if outcomes else "missing"
        )
        yield row.source_id, row.id, len(runs), (
            "delivered" if runs else failure
        ), min_or_none(runs)


def get_transactions(tables):
    by_tx = group_by(
        (event for event in events_of(tables) if event.sound), lambda event: event.begin
    )
    for begin in events_of(tables):
        if begin.sound and begin.kind == "begin":
            end = next(
                (event for event in by_tx[begin] if event.kind in ("begin", "commit")),
                None,
            )
            status = (
                "unfinished"
                if end is None
                else "committed" if end.kind == "commit" else "superseded"
            )
            yield Record(
                begin=begin,
                end=end,
                status=status,
                envelopes=[e for c in by_tx[begin] for e in c.envelopes],
            )


def transaction_summary(tables):
    for t in get_transactions(tables):
        ops = Counter(e.op for e in t.envelopes)
        commit_lsn = t.end.position if t.status == "committed" else None
        totals = len({e.table for e in t.envelopes}), sum(e.size for e in t.envelopes)
        yield *t.begin.at, t.begin.xid, t.status, commit_lsn, ops["insert"], ops[
            "update"
        ], ops["delete"], *totals


def get_deliverable_transactions(tables):
    committed = [t for t in get_transactions(tables) if t.status == "committed"]
    deduped = [
        group[0]
        for group in group_by(
            committed, lambda t: (t.begin.source_id, t.end.position or t)
        ).values()
    ]
    return [t for t in deduped if t.envelopes]


def committed_changes(tables):
    for transactions in group_by(
        get_deliverable_transactions(tables), lambda t: t.begin.source_id
    ).values():
        for tx_no, t in enumerate(transactions, 1):
            for change_no, e in enumerate(t.envelopes, 1):
                yield *e.at, e.op, *e.table, canonical(
                    e.row
                ), t.end.position, tx_no, change_no, len(t.envelopes)


def stream_committed_transactions(tables):
    for t in get_deliverable_transactions(tables):
        yield from (
            (*e.at, e.payload, t.end.seq, t.end.position, len(t.envelopes))
            for e in t.envelopes
        )


def restart_replay_report(tables):
    for runs in group_runs_by_source(tables).values():
        seen, offline_since = set(), None
        for run in sorted(runs, key=lambda run: run.run_id):
            started = run.events[0].captured_at
            ended = run.events[-1].captured_at
            replayed = [d.e.size for d in run.fates if d.e.copy in seen]
            downtime = offline_since and micros_between(offline_since, started)
            yield run.source_id, run.run_id, started, ended, downtime, len(
                run.fates
            ), len(replayed), sum(replayed)
            seen, offline_since = seen | {d.e.copy for d in run.fates}, ended


def get_valid_relations(tables):
    return [
        (e.source_id, message)
        for e, message in get_live_messages(tables)
        if e.sound and message.op is None
    ]


def schema_changes(tables):
    for (source, rel_id), pairs in group_by(
        get_valid_relations(tables), lambda pair: (pair[0], pair[1].rel_id)
    ).items():
        schemas = group_by(
            (r for _, r in pairs),
            lambda r: (
                r.table,
                r.identity,
                *((c.name, c.oid, c.mod) for c in r.columns),
            ),
        )
        for old, new in pairwise(group[0] for group in schemas.values()):
            version_key = source, rel_id, new.seq, new.msg_idx
            if old.table != new.table:
                yield *version_key, "renamed", "", ".".join(old.table), ".".join(
                    new.table
                )
            if old.identity != new.identity:
                yield *version_key, "identity", "", str(old.identity), str(new.identity)
            before, after = (
                {c.name: f"{c.oid}:{c.mod}" for c in r.columns} for r in (old, new)
            )
            for name in before | after:
                if before.get(name) != after.get(name):
                    change = (
                        "added"
                        if name not in before
                        else "dropped" if name not in after else "retyped"
                    )
                    yield *version_key, change, name, before.get(name), after.get(name)


def merged_table_schemas(tables):
    type_oids = {
        "boolean": (16,),
        "bigint": (20, 21, 23),
        "double": (700, 701),
        "json": (114, 3802),
    }
    for table, pairs in group_by(
        get_valid_relations(tables), lambda pair: pair[1].table
    ).items():
        latest = dict(pairs)
        for name, definitions in group_by(
            ((s, c) for s, r in pairs for c in r.columns), lambda x: x[1].name
        ).items():
            oids = sorted({column.oid for _, column in definitions})
            types = {
                next(
                    (kind for kind, members in type_oids.items() if oid in members),
                    "string",
                )
                for oid in oids
            }
            current_count = sum(
                any(column.name == name for column in r.columns)
                for r in latest.values()
            )
            target = ("string", True) if len(types) > 1 else (types.pop(), False)
            yield *table, name, ",".join(map(str, oids)), *target, len(latest), len(
                dict(definitions)
            ), current_count


def get_cell_kinds(change, cells):
    return {
        column.name: cell[0]
        for column, cell in zip(change.relation.columns, cells or [])
    }


@cache
def applied_with_fills(tables):
    """The final rows, and every unchanged cell with what it was filled from. Unknown values are left out of rows."""
    rows, fills = {}, []
    for c in deduplicate_envelopes(get_envelopes(tables)):
        before = rows.get((c.source_id, *c.table, c.key_before), (None, {}))[1]
        old_kinds = get_cell_kinds(c, c.old_cells if c.old_kind == "O" else None)
        values = dict(c.row)
        for name in [
            name for name, kind in get_cell_kinds(c, c.cells).items() if kind == "u"
        ]:
            del values[name]
            if c.op == "update" and c.key is not None:
                origin, lookup = (
                    ("old_row", c.old_row)
                    if old_kinds.get(name) in ("t", "b")
                    else ("history", before)
                )
                if name in lookup:
                    values[name] = lookup[name]
                fill = (
                    (origin, canonical(lookup[name]))
                    if name in lookup
                    else ("unknown", None)
                )
                fills.append(
                    (c.source_id, c.seq, c.msg_idx, *c.table, c.key, name, *fill)
                )
        for row_key, effect, _ in effects([c]):
            rows[row_key] = (c, values) if effect == "put" else (None, {})
    return rows, fills


def fill_unchanged_values(tables):
    return applied_with_fills(tables)[1]


def wal_to_replica(tables):
    rows = applied_with_fills(tables)[0]
    return [
        (*row_key, canonical(c.row | values), c.seq, c.lsn)
        for row_key, (c, values) in rows.items()
        if c
    ]


def changed_columns(tables):
    def build_row_image(change, cells, row):
        return {
            name: canonical(row[name])
            for name, kind in get_cell_kinds(change, cells).items()
            if kind != "u"
        }

    rows = {}
    for c in deduplicate_envelopes(get_envelopes(tables)):
        after = build_row_image(c, c.cells, c.row)
        if c.op == "update":
            origin = "history"
            before = rows.get((c.source_id, *c.table, c.key_before), {})
            if c.old_kind == "O":
                origin = "old_row"
                before = build_row_image(c, c.old_cells, c.old_row)
            for name in before.keys() & after.keys():
                if before[name] != after[name]:
                    yield c.source_id, c.seq, c.msg_idx, *c.table, c.key, name, before[
                        name
                    ], after[name], origin
        rows.update(
            {
                row_key: after if effect == "put" else {}
                for row_key, effect, _ in effects([c])
            }
        )


def column_profile(tables):
    upserts = [e for e in get_envelopes(tables) if e.op != "delete"]
    cells = [
        (*e.table, c.name, c.oid, *cell)
        for e in upserts
        for c, cell in zip(e.relation.columns, e.cells)
    ]
    for key, group in group_by(cells, lambda cell: cell[:4]).items():
        kinds, sizes = Counter(cell[4] for cell in group), [
            len(cell[5]) for cell in group
        ]
        yield *key, len(group), *(kinds[kind] for kind in "nutb"), sum(sizes), max(
            sizes
        )


def dead_letter_redrive(tables):
    effects_by_row = group_effects_by_row(deduplicate_envelopes(get_envelopes(tables)))
    for deliveries in group_by(
        get_broker_outcomes(tables), lambda d: d.e.copy
    ).values():
        outcomes, e = {d.outcome for d in deliveries}, deliveries[0].e
        if "dead_letter" in outcomes and "published" not in outcomes:
            largest_column = min(
                e.row,
                key=lambda name: (-size(canonical(e.row[name])), name),
                default=None,
            )
            superseded = (
                e.key is not None
                and effects_by_row[e.source_id, *e.table, e.key][-1][1] is not e
            )
            yield *e.at, deliveries[
                0
            ].own_subject, e.key, e.payload, e.size, largest_column, superseded


def payload_limit_sweep(tables):
    for limit in (1024, 2500, 4096, 16384, 65536, 786432):
        for source, group in group_by(
            get_broker_outcomes(tables, limit), lambda d: d.at[0]
        ).items():
            oversized = [d.e.size for d in group if d.e.size > limit]
            outcomes = Counter(d.outcome for d in group)
            blocked_count = outcomes["stalled"] + outcomes["withheld"]
            yield source, limit, len(group), len(oversized), sum(oversized), outcomes[
                "stalled"
            ], blocked_count


def backfill_capture_day(tables):
    day_envelopes = [
        e
        for e in get_envelopes(tables)
        if e.event.captured_at.date() == MIDWEEK_CUTOFF.date()
    ]
    return [(*e.at, e.event.captured_at, *e.table, e.payload) for e in day_envelopes]


def stream_connector_metrics(tables):
    for source, runs in group_runs_by_source(tables).items():
        events = [
            event
            for run in runs
            for event in [*run.handled, run.stall or run.bad]
            if event
        ]
        kinds, outcomes = Counter(e.kind for e in events), Counter(
            d.outcome for run in runs for d in run.fates
        )
        published = outcomes["published"]
        delivered = (
            (published, outcomes["dead_letter"], 0)
            if runs[0].settings.is_broker
            else (0, 0, published)
        )
        yield source, *(kinds[kind] for kind in HANDLED_EVENT_KINDS), sum(
            len(e.envelopes) for e in events
        ), *delivered
