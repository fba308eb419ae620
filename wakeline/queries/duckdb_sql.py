"""Reference implementations of selected queries in DuckDB SQL, over views named after the input tables.

They define the expected results without regard to scale. The tests compare the Spark jobs against them.
"""

CAPTURE_BY_SOURCE_AND_DAY = """
    SELECT source_id, timezone('UTC', captured_at)::DATE AS capture_date, count(*) AS events,
           count(DISTINCT run_id) AS runs,
           coalesce(sum(octet_length(data)) FILTER (kind = 'xlog_data'), 0)::BIGINT AS data_bytes,
           min(seq) AS first_seq, max(seq) AS last_seq,
           count(*) FILTER (
               kind NOT IN ('begin', 'commit', 'xlog_data', 'keepalive', 'message', 'stopped')
               OR kind = 'begin' AND coalesce(xid, -1) NOT BETWEEN 0 AND 4294967295
               OR kind IN ('commit', 'xlog_data') AND coalesce(lsn, -1) < 0
               OR kind = 'xlog_data' AND data IS NULL
           ) AS flagged
    FROM wal_events GROUP BY ALL
"""

LIVE_EVENTS = """
    SELECT source_id, run_id, seq, kind, xid, lsn, octet_length(data) AS data_bytes
    FROM wal_events
    WHERE kind IN ('begin', 'commit', 'xlog_data', 'stopped')
    QUALIFY seq <= coalesce(min(seq) FILTER (kind = 'stopped') OVER (PARTITION BY source_id, run_id), seq)
"""

LIVE_EVENT_COUNTS = (
    f"SELECT source_id, kind, count(*) AS events FROM ({LIVE_EVENTS}) GROUP BY ALL"
)

STAMPED_CHUNKS = f"""
    WITH live AS ({LIVE_EVENTS})
    SELECT c.source_id, c.run_id, c.seq, if(b.kind = 'begin', b.xid, NULL) AS tx_xid,
           if(b.kind = 'begin', b.seq, NULL) AS begin_seq,
           printf('%X/%X', (coalesce(c.lsn, 0) >> 32) & 4294967295, coalesce(c.lsn, 0) & 4294967295) AS lsn_hex
    FROM (FROM live WHERE kind = 'xlog_data') c
    ASOF LEFT JOIN (FROM live WHERE kind IN ('begin', 'commit')) b
        ON c.source_id = b.source_id AND c.run_id = b.run_id AND c.seq > b.seq
"""

CONSUMER_FEEDS = """
    SELECT consumer_id, source_id, stream_seq, subject,
           row_number() OVER (PARTITION BY consumer_id ORDER BY stream_seq) AS delivery_no
    FROM (SELECT DISTINCT source_id, stream_seq, subject, split(subject, '.') AS tokens FROM broker_messages)
    JOIN (SELECT *, split(filter_subject, '.') AS wanted FROM subscriptions) USING (source_id)
    WHERE filter_subject IS NULL
       OR if(wanted[-1] = '>', len(tokens) >= len(wanted), len(tokens) = len(wanted))
          AND len([i FOR i IN range(1, len(wanted) + if(wanted[-1] = '>', 0, 1))
                     IF wanted[i] NOT IN ('*', tokens[i])]) = 0
"""


def _lsn(lsn_expr: str) -> str:
    high, low = (
        f"try_cast('0x' || split_part({lsn_expr}, '/', {part}) AS BIGINT)::HUGEINT"
        for part in (1, 2)
    )
    is_valid = f"regexp_full_match({lsn_expr}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}')"
    return f"if({is_valid}, try_cast({high} * 4294967296 + {low} AS BIGINT), NULL)"


def _json_member(path: str, *json_types: str) -> str:
    return f"if(json_type(body, '$.{path}') IN {list(json_types)}, json_extract_string(body, '$.{path}'), NULL)"


def _json_string(path: str) -> str:
    return _json_member(path, "VARCHAR")


def _json_integer(path: str) -> str:
    return f"try_cast({_json_member(path, 'BIGINT', 'UBIGINT')} AS BIGINT)"


_FEED_CTES = f"""
    members AS (
        SELECT *, {_lsn(_json_string("lsn_hex"))} AS lsn, {_json_string("op")} AS op,
               {_json_string("schema")} AS schema_name, {_json_string("table")} AS table_name,
               {_json_member("row.id", "VARCHAR", "BIGINT", "UBIGINT")} AS row_key,
               coalesce(json_type(body, '$.row') = 'OBJECT', false) AS has_row
        FROM (SELECT DISTINCT *, if(json_valid(payload), payload, NULL) AS body FROM broker_messages)
    ),
    readable AS (
        FROM members
        WHERE op IN ('insert', 'update', 'delete') AND lsn IS NOT NULL AND {_json_integer("rel_id")} IS NOT NULL
          AND schema_name IS NOT NULL AND table_name IS NOT NULL
    ),
    envelopes AS (FROM readable WHERE has_row),
    notices AS (FROM readable WHERE NOT has_row AND {_json_string("error")} = 'OVERSIZED_PAYLOAD'),
    new_events AS (FROM envelopes WHERE op = 'insert' AND schema_name = 'public' AND table_name = 'events')
"""

_EFFECTS_CTES = f"""
    {_FEED_CTES},
    changes AS (
        SELECT *, {_json_member("old_row.id", "VARCHAR", "BIGINT", "UBIGINT")} AS old_key
        FROM envelopes WHERE row_key IS NOT NULL
        QUALIFY stream_seq = min(stream_seq) OVER (PARTITION BY source_id, schema_name, table_name, lsn, op, row_key)
    ),
    effects AS (
        SELECT *, row_key AS key, op != 'delete' AS is_put FROM changes
        UNION ALL
        SELECT *, old_key, false FROM changes WHERE op = 'update' AND old_key != row_key
    )
"""

_COLUMN_SEQS = ", ".join(
    f"max(stream_seq) FILTER (is_standing AND json_type(body, '$.row.{name}') != 'NULL') AS {name}_seq"
    for name in ("correlation_id", "kind", "claim_uri", "claim_meta", "created_at")
)

EVENT_COLUMN_ORIGINS = f"""
    WITH {_EFFECTS_CTES},
    exporting AS (
        FROM connectors WHERE snapshot_lsn IS NOT NULL AND source_id IN (SELECT source_id FROM broker_messages)
    ),
    later AS (
        SELECT source_id, key AS id, stream_seq, body,
               is_put AND coalesce(
                   stream_seq > max(stream_seq) FILTER (NOT is_put) OVER (PARTITION BY source_id, key), true
               ) AS is_standing
        FROM effects JOIN exporting USING (source_id)
        WHERE schema_name = 'public' AND table_name = 'events' AND lsn > snapshot_lsn
    ),
    patches AS (SELECT source_id, id, bool_or(is_standing) AS is_present, {_COLUMN_SEQS} FROM later GROUP BY ALL),
    exported AS (SELECT source_id, id, true AS is_exported FROM snapshot_rows SEMI JOIN exporting USING (source_id))
    SELECT source_id, id,
           CASE WHEN is_present IS NULL THEN 'snapshot' WHEN is_exported THEN 'updated' ELSE 'inserted' END AS origin,
           COLUMNS('_seq$')
    FROM patches FULL JOIN exported USING (source_id, id)
    WHERE coalesce(is_present, true)
"""

PAYMENT_TOTALS = f"""
    WITH {_EFFECTS_CTES},
    payments AS (
        FROM effects WHERE schema_name = 'billing' AND table_name = 'payments'
        QUALIFY is_put AND stream_seq = max(stream_seq) OVER (PARTITION BY source_id, key)
    )
    SELECT source_id, {_json_string("row.currency")} AS currency, {_json_string("row.status")} AS status, count(*) AS payments,
           coalesce(sum(try_cast({_json_string("row.amount")} AS DECIMAL(28, 2))), 0)::DECIMAL(28, 2) AS total_amount
    FROM payments GROUP BY ALL
"""

DAILY_MERGES = f"""
    WITH {_EFFECTS_CTES},
    days AS (
        SELECT source_id, schema_name, table_name, key, timezone('UTC', published_at)::DATE AS merge_date,
               max(struct_pack(stream_seq, is_put)) AS newest
        FROM effects GROUP BY ALL
    ),
    decided AS (
        SELECT *, max(newest) OVER by_day AS winner,
               max(newest) OVER (by_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS former
        FROM days WINDOW by_day AS (PARTITION BY source_id, schema_name, table_name, key ORDER BY merge_date)
    ),
    merges AS (
        SELECT source_id, schema_name, table_name, merge_date,
               count(*) FILTER (winner.is_put AND former.is_put IS NOT TRUE) AS inserted,
               count(*) FILTER (winner.is_put AND former.is_put AND winner != former) AS updated,
               count(*) FILTER (NOT winner.is_put AND former.is_put) AS deleted
        FROM decided GROUP BY ALL
    )
    SELECT *, (
        sum(inserted - deleted) OVER (PARTITION BY source_id, schema_name, table_name ORDER BY merge_date)
    )::BIGINT AS rows_after
    FROM merges
"""

BROKER_DELIVERIES = f"""
    WITH {_FEED_CTES}
    SELECT s.source_id, s.id, count(e.stream_seq) AS deliveries,
           CASE deliveries WHEN 0 THEN 'missing' WHEN 1 THEN 'once' ELSE 'repeated' END AS status,
           min(e.stream_seq) AS first_stream_seq
    FROM snapshot_rows s
    LEFT JOIN connectors c USING (source_id)
    LEFT JOIN new_events e ON e.source_id = s.source_id AND e.row_key = s.id
    WHERE s.source_id IN (SELECT source_id FROM broker_messages)
      AND coalesce(s.created_at >= c.slot_created_at, true)
    GROUP BY s.source_id, s.id
"""

DEAD_LETTER_RECOVERIES = f"""
    WITH {_FEED_CTES},
    noticed AS (
        SELECT source_id, schema_name, table_name, lsn, op, count(*) AS notices, min(stream_seq) AS first_stream_seq,
               timezone('UTC', arg_min(published_at, stream_seq)) AS first_published_at,
               max({_json_integer("bytes")}) AS envelope_bytes, min({_json_integer("max")}) AS limit_bytes
        FROM notices GROUP BY ALL
    )
    SELECT *, recovered_stream_seq IS NULL AS lost
    FROM (
        SELECT n.*, min(e.stream_seq) FILTER (strlen(e.payload) > n.limit_bytes) AS recovered_stream_seq
        FROM noticed n LEFT JOIN envelopes e USING (source_id, schema_name, table_name, lsn, op)
        GROUP BY ALL
    )
"""

HOT_KEYS = f"""
    WITH {_FEED_CTES}
    SELECT source_id, schema_name, table_name, row_key, count(*) AS estimated_envelopes,
           (sum(count(*)) OVER (PARTITION BY source_id))::BIGINT AS source_envelopes
    FROM envelopes WHERE row_key IS NOT NULL
    GROUP BY source_id, schema_name, table_name, row_key
    QUALIFY estimated_envelopes * 100 >= source_envelopes
"""

SLIDING_RATES = f"""
    WITH {_FEED_CTES}
    SELECT source_id, subject, window_start, count(*) AS messages, count(*) FILTER (op = 'insert') AS inserts,
           count(*) FILTER (op = 'update') AS updates, count(*) FILTER (op = 'delete') AS deletes,
           coalesce(sum(size), 0)::BIGINT AS payload_bytes
    FROM (
        SELECT source_id, m.subject, e.op, strlen(m.payload) AS size,
               time_bucket(INTERVAL 15 MINUTE, timezone('UTC', m.published_at))
                   - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM members m LEFT JOIN envelopes e USING (source_id, stream_seq)
    )
    GROUP BY ALL
"""

CLAIM_ARRIVALS = f"""
    WITH {_FEED_CTES}
    SELECT source_id, stream_seq, claim_uri, timezone('UTC', min(o.stored_at)) AS stored_at,
           CASE WHEN min(o.stored_at) <= published_at THEN 'ready'
                WHEN min(o.stored_at) > published_at THEN 'late' ELSE 'absent' END AS status
    FROM (SELECT *, {_json_string("row.claim_uri")} AS claim_uri FROM new_events)
    LEFT JOIN claim_objects o
        ON o.uri = claim_uri AND o.stored_at BETWEEN published_at - INTERVAL 24 HOUR AND published_at + INTERVAL 1 HOUR
    GROUP BY source_id, stream_seq, claim_uri, published_at
"""

HOURLY_ANOMALIES = """
    WITH counted AS (
        SELECT source_id, date_trunc('hour', timezone('UTC', published_at)) AS hour_start,
               count(DISTINCT stream_seq) AS found
        FROM broker_messages GROUP BY ALL
    ),
    calendar AS (
        SELECT source_id,
               unnest(generate_series(min(hour_start), (SELECT max(hour_start) FROM counted), INTERVAL 1 HOUR))
                   AS hour_start
        FROM counted GROUP BY source_id
    ),
    centred AS (
        SELECT source_id, hour_start, coalesce(found, 0) AS messages,
               median(coalesce(found, 0)) OVER (PARTITION BY source_id) AS baseline
        FROM calendar LEFT JOIN counted USING (source_id, hour_start)
    )
    SELECT *, greatest(1.4826 * median(abs(messages - baseline)) OVER (PARTITION BY source_id), 1) AS spread,
           (messages - baseline) / spread AS score,
           CASE WHEN score > 3.5 THEN 'flood'
                WHEN score < -3.5 OR messages = 0 AND baseline >= 5 THEN 'silence' ELSE 'normal' END AS verdict
    FROM centred
"""

PROCESS_LIFETIMES = r"""
    WITH parsed AS (
        SELECT DISTINCT source_id, line_seq, unnest(regexp_extract(
            regexp_replace(line_text, '\x1b\[[0-9;]*m', '', 'g'),
            '(?s)^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6})Z +\S+ \S+: (\S+)( .*)?$', ['stamp', 'event', 'fields']
        ))
        FROM log_lines
    ),
    entries AS (
        SELECT *, try_cast(stamp AS TIMESTAMP) AS logged_at,
               max(line_seq) FILTER (event = 'started') OVER (PARTITION BY source_id ORDER BY line_seq) AS start_seq
        FROM parsed WHERE logged_at IS NOT NULL
    )
    SELECT source_id, start_seq, arg_min(logged_at, line_seq) AS started_at, arg_max(logged_at, line_seq) AS last_at,
           count(*) FILTER (event = 'cdc_envelope') AS envelopes, count(*) FILTER (event = 'publish_retry') AS retries,
           count(*) FILTER (event = 'dead_letter') AS dead_letters,
           coalesce(
               arg_max(event, line_seq) FILTER (event IN ('shutdown', 'fatal')),
               if(start_seq < max(start_seq) OVER (PARTITION BY source_id), 'died', 'running')
           ) AS ending,
           nullif(
               arg_max(if(event = 'fatal', regexp_extract(fields, ' reason=([^ ]*)', 1), ''), line_seq)
                   FILTER (event IN ('shutdown', 'fatal')),
               ''
           ) AS reason
    FROM entries WHERE start_seq IS NOT NULL GROUP BY source_id, start_seq
"""

_SAMPLES_CTE = f"""
    samples AS (
        SELECT DISTINCT source_id, timezone('UTC', sampled_at) AS taken_at, active, restart_lsn,
               {_lsn("current_lsn")} AS head, head - {_lsn("restart_lsn")} AS retained,
               head - {_lsn("confirmed_flush_lsn")} AS behind
        FROM slot_samples
    )
"""

DAILY_RETENTION = f"""
    WITH {_SAMPLES_CTE}
    SELECT source_id, taken_at::DATE AS sample_date, count(*) AS samples, max(retained) AS max_retained_bytes,
           max(behind) AS max_lag_bytes, arg_max(retained, taken_at) AS last_retained_bytes,
           count(*) FILTER (retained > wal_keep_bytes) AS over_cap_samples,
           bool_or(restart_lsn IS NULL AND active IS NOT NULL) AS slot_lost
    FROM samples LEFT JOIN connectors USING (source_id) GROUP BY ALL
"""

SLOT_OUTAGES = f"""
    WITH {_SAMPLES_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (active) OVER in_time AS stretch, lead(taken_at) OVER in_time AS next_at
        FROM samples WHERE active IS NOT NULL
        WINDOW in_time AS (PARTITION BY source_id ORDER BY taken_at)
    )
    SELECT source_id, min(taken_at) AS started_at, max(taken_at) AS last_seen_at,
           last(next_at ORDER BY taken_at) AS recovered_at, count(*) AS samples,
           last(head ORDER BY taken_at) - first(head ORDER BY taken_at) AS log_written_bytes,
           max(behind) AS peak_lag_bytes
    FROM numbered WHERE NOT active GROUP BY source_id, stretch
"""

LAG_ALERTS = f"""
    WITH {_SAMPLES_CTE},
    numbered AS (
        SELECT *, count(*) FILTER (behind <= 268435456) OVER in_time AS spell, lead(taken_at) OVER in_time AS next_at
        FROM samples WHERE behind IS NOT NULL
        WINDOW in_time AS (PARTITION BY source_id ORDER BY taken_at)
    )
    SELECT source_id, min(taken_at) AS opened_at, last(next_at ORDER BY taken_at) AS cleared_at,
           count(*) AS samples, max(behind) AS peak_lag_bytes
    FROM (FROM numbered QUALIFY max(behind) OVER (PARTITION BY source_id, spell ORDER BY taken_at) > 1073741824)
    GROUP BY source_id, spell
"""
