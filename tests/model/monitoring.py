"""Reference implementations of the queries over logs and replication slot samples."""

import re
from collections import Counter
from datetime import datetime
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise

from tests.model.basics import (
    EVENTS_TABLE,
    Record,
    canonical,
    get_expected_rows,
    group_by,
    largest,
    lsn_number,
    micros_between,
    approx,
    string,
)
from tests.model.capture import settings_of, build_subject
from tests.model.feed import parse_payload

LOG_ENTRY_PATTERN = re.compile(
    r"(?as)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6}Z) +\S+ \S+: (\S+)(?: (.*))?"
)


@cache
def entries_of(tables):
    entries = []
    for line in sorted(
        tables.log_lines, key=lambda line: (line.source_id, line.line_seq)
    ):
        match = LOG_ENTRY_PATTERN.fullmatch(
            re.sub("\x1b\\[[0-9;]*m", "", line.line_text or "")
        )
        try:
            time = datetime.fromisoformat(match[1] if match else "")
        except ValueError:
            continue
        entry = Record(
            source_id=line.source_id,
            seq=line.line_seq,
            time=time,
            event=match[2],
            fields=match[3] or "",
        )
        entries.append(
            parse_payload(
                entry, entry.fields[5:] if entry.fields.startswith("json=") else None
            )
        )
    return entries


def get_logged_envelopes(tables):
    return [
        entry
        for entry in entries_of(tables)
        if (entry.event, entry.type) == ("cdc_envelope", "envelope")
    ]


def parse_log_envelopes(tables):
    for e in entries_of(tables):
        if e.event == "cdc_envelope":
            is_valid = e.type == "envelope"
            columns = (
                (e.lsn, e.xid, e.op, *e.table, e.key, canonical(e.row))
                if is_valid
                else [None] * 7
            )
            yield e.source_id, e.seq, e.time, is_valid, *columns


def route_subjects(tables):
    for e in get_logged_envelopes(tables):
        yield e.source_id, e.seq, *e.table, e.op, build_subject(
            settings_of(tables, e.source_id).prefix, e.table
        )


def log_delivery_audit(tables):
    sources = {
        line.source_id
        for line in tables.log_lines
        if not settings_of(tables, line.source_id).is_broker
    }
    inserts = [
        e
        for e in get_logged_envelopes(tables)
        if (e.table, e.op) == (EVENTS_TABLE, "insert")
    ]
    insert_counts = Counter(
        (e.source_id, e.key, string(e.row.get("correlation_id"))) for e in inserts
    )
    for key, rows in group_by(
        get_expected_rows(tables, sources),
        lambda row: (row.source_id, row.correlation_id),
    ).items():
        line_counts = [
            insert_counts[row.source_id, row.id, row.correlation_id] for row in rows
        ]
        yield *key, len(rows), sum(map(bool, line_counts)), sum(line_counts), all(
            line_counts
        )


def log_run_outcomes(tables):
    for source, entries in group_by(
        entries_of(tables), lambda entry: entry.source_id
    ).items():
        start_indices = [
            index for index, entry in enumerate(entries) if entry.event == "started"
        ]
        for start, end in pairwise([*start_indices, None]):
            session = entries[start:end]
            outcome = "running" if end is None else "died"
            reason = None
            for entry in session:
                if entry.event in ("shutdown", "fatal"):
                    reasons = [
                        token[7:]
                        for token in entry.fields.split(" ")
                        if token.startswith("reason=")
                    ]
                    outcome = entry.event
                    reason = (
                        reasons[0] or None
                        if reasons and entry.event == "fatal"
                        else None
                    )
            event_counts = Counter(entry.event for entry in session)
            counts = (
                event_counts["cdc_envelope"],
                event_counts["publish_retry"],
                event_counts["dead_letter"],
            )
            yield source, session[0].seq, session[0].time, session[
                -1
            ].time, *counts, outcome, reason


@cache
def samples_by_source(tables):
    for sample in tables.slot_samples:
        sample.head = lsn_number(sample.current_lsn)
        sample.retained, sample.lag = (
            None if None in (sample.head, lsn) else sample.head - lsn
            for lsn in map(lsn_number, (sample.restart_lsn, sample.confirmed_flush_lsn))
        )
    return group_by(
        sorted(tables.slot_samples, key=lambda sample: sample.sampled_at),
        lambda sample: sample.source_id,
    )


def slot_retention(tables):
    for source, samples in samples_by_source(tables).items():
        limit = tables.setting(source, "wal_keep_bytes")
        for date, daily_samples in group_by(
            samples, lambda sample: sample.sampled_at.date()
        ).items():
            retained = [
                sample.retained
                for sample in daily_samples
                if sample.retained is not None
            ]
            peaks = largest(retained), largest(sample.lag for sample in daily_samples)
            over_limit_count = sum(
                limit is not None and value > limit for value in retained
            )
            is_lost = any(
                sample.restart_lsn is None and sample.active is not None
                for sample in daily_samples
            )
            yield source, date, len(daily_samples), *peaks, (
                retained[-1] if retained else None
            ), over_limit_count, is_lost


def slot_outages(tables):
    for source, samples in samples_by_source(tables).items():
        valid_samples = [sample for sample in samples if sample.active is not None]
        periods = [
            list(period)
            for _, period in groupby(valid_samples, lambda sample: sample.active)
        ]
        for period, next_period in pairwise([*periods, None]):
            first, last = period[0], period[-1]
            if not first.active:
                bytes_written = (
                    None if None in (first.head, last.head) else last.head - first.head
                )
                timestamps = (
                    first.sampled_at,
                    last.sampled_at,
                    next_period and next_period[0].sampled_at,
                )
                yield source, *timestamps, len(period), bytes_written, largest(
                    sample.lag for sample in period
                )


def slot_retention_forecast(tables):
    for source, samples in samples_by_source(tables).items():
        samples = [sample for sample in samples if sample.head is not None]
        if len(samples) < 2:
            continue
        hours = [
            Fraction(micros_between(samples[0].sampled_at, s.sampled_at), 3_600_000_000)
            for s in samples
        ]
        mean = sum(hours) / len(hours)
        slope = float(
            sum((x - mean) * s.head for x, s in zip(hours, samples))
            / sum((x - mean) ** 2 for x in hours)
        )
        retained = next(
            (
                sample.retained
                for sample in reversed(samples)
                if sample.active is not None
            ),
            None,
        )
        limit = tables.setting(source, "wal_keep_bytes")
        hours_to_limit = (
            None
            if None in (limit, retained) or slope <= 0
            else max(0, (limit - retained) / slope)
        )
        yield source, len(samples), approx(slope), retained, approx(hours_to_limit)


def stream_slot_alerts(tables):
    for source, samples in samples_by_source(tables).items():
        alert = []
        for sample in (sample for sample in samples if sample.lag is not None):
            if alert and sample.lag <= 268435456:
                yield source, alert[0].sampled_at, sample.sampled_at, len(alert), max(
                    s.lag for s in alert
                )
                alert = []
            elif alert or sample.lag > 1073741824:
                alert.append(sample)
        if alert:
            yield source, alert[0].sampled_at, None, len(alert), max(
                s.lag for s in alert
            )
