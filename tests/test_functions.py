"""Tests for column functions against hand-written expected values."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr, lit

from tests import wire
from tests.comparing import collect_rows
from tests.frames import create_df, make_broker_message
from wakeline.functions.binary_cells import decode_binary_fallback
from wakeline.functions.json_text import parse_decimal, key_value, quoted
from wakeline.functions.lsn import lsn_number, lsn_text
from wakeline.functions.strict_json import canonical_json
from wakeline.functions.subjects import subject_matches, build_subject
from wakeline.functions.times import server_time, to_utc_date
from wakeline.functions.unbounded_json import (
    parse_unbounded_json,
    serialize_unbounded_json,
)
from wakeline.operators.feed import classify_messages
from wakeline.operators.ledger import Ledger
from wakeline.operators.settings import resolve_settings
from wakeline.sinks.tables import folder_name_expr
from wakeline.sources.tables import BROKER_MESSAGES, CONNECTORS, WAL_EVENTS


def assert_column_mapping(spark, column_func, expected, input_type="STRING"):
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {input_type}"
    )
    assert (
        dict(
            collect_rows(
                input_df.select("value", column_func(col("value")).alias("result"))
            )
        )
        == expected
    )


def test_formats_lsn(spark):
    assert_column_mapping(
        spark,
        lsn_text,
        {0: "0/0", 2**32 + 10: "1/A", 2**63 - 1: "7FFFFFFF/FFFFFFFF", None: None},
        "BIGINT",
    )


def test_parses_lsn(spark):
    invalid = dict.fromkeys(
        ["80000000/0", "1/123456789", "1:A", "/1", "1/A\n", " 1/A", "", None]
    )
    valid = {"1/a": 2**32 + 10, "00000000/0000000F": 15, "7fffffff/ffffffff": 2**63 - 1}
    assert_column_mapping(spark, lsn_number, valid | invalid)


def test_canonical_json(spark):
    valid = {
        ' {"b": 1, "a": [3.0, 0.10, 1e2], "b": 2} ': '{"a":[3.0,0.1,100.0],"b":2}',
        "1" * 50: "1" * 50,
        '{"📦": 1, "\\uffff": "\\u00e9\\/\\u0007"}': '{"\uffff":"é/\\u0007","📦":1}',
        "null": "null",
    }
    invalid = dict.fromkeys(
        ["", "{} {}", "[1,]", "NaN", "1e999", "'a'", '"\\ud800"', "[" * 100_000, None]
    )
    assert_column_mapping(spark, canonical_json, valid | invalid)


def test_quoting_escapes_only_required_characters(spark):
    assert_column_mapping(
        spark,
        quoted,
        {
            "": '""',
            "é/📦\x7f": '"é/📦\x7f"',
            ']"\\\n\x07[': '"]\\"\\\\\\n\\u0007["',
            None: None,
        },
    )


def test_only_strings_and_integers_are_keys(spark):
    keys = {'"a"': "a", '""': "", '"\\"q\\""': '"q"', "-7": "-7", "9" * 30: "9" * 30}
    assert_column_mapping(
        spark, key_value, keys | dict.fromkeys(["7.0", "true", "null", '["a"]'])
    )


def test_parse_decimal_rounds_half_up_and_returns_null_for_invalid_input(spark):
    valid = {"1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), "7": Decimal(7)}
    invalid = dict.fromkeys(["NaN", "Infinity", " 1", "99.995", "9" * 60])
    assert_column_mapping(
        spark, lambda text: parse_decimal(text, 4, 2), valid | invalid
    )


def test_server_timestamps_and_dates_ignore_session_time_zone(strained_spark):
    timestamps = {
        "2025-09-01 03:30:00.25+05:30": datetime(2025, 8, 31, 22, 0, 0, 250_000, UTC)
    }
    invalid = dict.fromkeys(
        ["infinity", "2025-09-01 03:30:00", "2025-02-30 00:00:00+00"]
    )
    assert_column_mapping(strained_spark, server_time, timestamps | invalid)
    dates = {
        "2025-08-31 23:59:59.999999+00": date(2025, 8, 31),
        "1969-12-31 23:00:00+00": date(1969, 12, 31),
    }
    assert_column_mapping(
        strained_spark, lambda text: to_utc_date(server_time(text)), dates
    )


def test_build_subject_replaces_each_invalid_code_point_with_one_underscore(spark):
    subjects = {"Notes_V2": "a.b.s_d.Notes_V2", "pick list.📦": "a.b.s_d.pick_list__"}
    assert_column_mapping(
        spark, lambda table: build_subject(lit("a.b"), lit("süd"), table), subjects
    )


def test_subject_patterns(spark):
    matching = dict.fromkeys(
        [None, ">", "cdc.>", "*.*.*", "cdc.*.events", "cdc.public.>"], True
    )
    non_matching = dict.fromkeys(
        ["cdc.*", "cdc.>.events", "cdc.pub*.>", "CDC.>", "cdc.public.events.>", ""],
        False,
    )
    assert_column_mapping(
        spark,
        lambda pattern: subject_matches(lit("cdc.public.events"), pattern),
        matching | non_matching,
    )


def test_folder_names_are_sanitized_and_unique(spark):
    names = ["cdc.public.events", "a/b", "a b", "süd", "", "x" * 300, "x" * 301]
    names_df = spark.createDataFrame([(name,) for name in names], "name STRING")
    folders = dict(collect_rows(names_df.selectExpr("name", folder_name_expr("name"))))
    assert folders["cdc.public.events"] == "cdc.public.events"
    assert len(set(folders.values())) == len(names)
    assert all(
        folder.isascii() and "/" not in folder and 0 < len(folder) < 128
        for folder in folders.values()
    )


def test_unset_settings_use_defaults(spark):
    settings = resolve_settings(
        create_df(spark, CONNECTORS, [{"source_id": "shop", "broker_url": "broker"}])
    ).first()
    assert settings.asDict() == {
        "source_id": "shop",
        "valid": True,
        "sink": "broker",
        "writes_log": False,
        "prefix": "cdc",
        "dlq_subject": "cdc.dlq",
        "limit_bytes": 786_432,
        "dead_letter_oversized": False,
        "max_attempts": 8,
        "retry_initial_ms": 100,
        "retry_max_ms": 5000,
    }


def test_unknown_oversized_policy_defaults_to_stall(spark):
    policies = {
        "": False,
        "stall": False,
        "deadletter": False,
        "DEAD_LETTER": True,
        "\u2003dead-letter\n": True,
    }
    connectors = create_df(
        spark,
        CONNECTORS,
        [{"source_id": policy, "oversized_policy": policy} for policy in policies],
    )
    assert (
        dict(
            collect_rows(
                resolve_settings(connectors).select(
                    "source_id", "dead_letter_oversized"
                )
            )
        )
        == policies
    )


def test_binary_cells_decode_to_same_values_as_text_format(spark):
    expected = {
        (21, "fffe"): "-2",
        (700, "3dcccccd"): "0.1",
        (701, "c066251eb851eb85"): "-177.16",
        (701, "0000000000000001"): "4.9E-324",
        (701, "7ff8000000000000"): "null",
        (1082, "ffffffff"): '"1999-12-31"',
        (1184, "00000000000f4241"): '"2000-01-01 00:00:01.000001+00"',
        (1184, "7fffffffffffffff"): None,
        (1700, "0002 0000 4000 0002 01da 1fa4"): '"-474.81"',
        (1700, "0001 0002 0000 0000 0001"): '"100000000"',
        (1700, "0001 fffe 0000 0006 0064"): '"0.000001"',
        (1700, "0000 0000 0000 0002"): '"0.00"',
        (1700, "0000 0000 c000 0000"): None,
        (17, "00ff"): '"\\\\x00ff"',
        (25, "22"): '"\\""',
        (25, "ff"): None,
        (600, "00"): None,
    }
    cells = spark.createDataFrame(list(expected), "type_oid BIGINT, digits STRING")
    decoded = decode_binary_fallback(
        col("type_oid"), expr("unhex(replace(digits, ' '))")
    )
    assert {
        row[:2]: row[2] for row in collect_rows(cells.withColumn("decoded", decoded))
    } == expected


def test_cells_support_unbounded_integers_and_nesting(spark):
    digits = "7" * 5000
    nested = '{"a":[' * 20_000 + "]}" * 20_000
    inserts = [
        wire.insert(9, [cell])
        for text in (digits, nested)
        for cell in (text, wire.Binary(b"\1" + text.encode()))
    ]
    events = wire.run(wire.relation(9, "public.notes", [("doc", wire.JSONB)]), *inserts)
    decoded_df = (
        Ledger.of(create_df(spark, WAL_EVENTS, events), "row_json")
        .envelopes.orderBy("seq")
        .select("row_json")
    )
    assert collect_rows(decoded_df) == [
        (f'{{"doc":{text}}}',) for text in (digits, digits, nested, nested)
    ]


def test_payloads_support_unbounded_integers_and_nesting(spark):
    digits = "-" + "7" * 5000
    nested = "[" * 40_000 + "]" * 40_000
    valid = make_broker_message(1, 10, "insert", {"id": "DIGITS", "doc": "NESTED"})
    valid["payload"] = (
        valid["payload"].replace('"DIGITS"', digits).replace('"NESTED"', nested)
    )
    # The truncated payload is synthetic.
    truncated = valid | {"stream_seq": 2, "payload": valid["payload"][:-1]}
    parsed_df = classify_messages(
        create_df(spark, BROKER_MESSAGES, [valid, truncated])
    ).orderBy("stream_seq")
    assert collect_rows(parsed_df.select("message_type", "row_key", "row_json")) == [
        ("envelope", digits, f'{{"doc":{nested},"id":{digits}}}'),
        ("invalid", None, None),
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*'[]{},: "1-\f', '"a"', '"\\""', '{"b":', "0.5", "null", "[1,"]
        ),
        max_size=9,
    ).map("".join)
)
def test_unbounded_json_codec_matches_stdlib(text):
    def round_trip(parse, serialize):
        try:
            return serialize(parse(text))
        except ValueError:
            return None

    expected = round_trip(
        json.loads,
        lambda value: json.dumps(value, sort_keys=True, separators=(",", ":")),
    )
    assert (
        round_trip(
            lambda text: parse_unbounded_json(text, float),
            lambda value: serialize_unbounded_json(value, json.dumps),
        )
        == expected
    )
