"""Parse the broker feed that consumers receive into envelopes, dead-letter notices and invalid messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, contains, expr, inline, lit

from wakeline.columns import MESSAGE_KEY, TABLE_KEY
from wakeline.functions.lsn import lsn_number
from wakeline.functions.strict_json import (
    BIGINT,
    IS_OBJECT,
    KEY,
    OBJECT,
    STRING,
    FieldSpec,
    parse_json_fields,
    keyless_object_type,
)
from wakeline.functions.table_names import TableName, is_table
from wakeline.operators.changes import DEDUP_KEY
from wakeline.operators.envelopes import ROW_DIGEST
from wakeline.operators.gate import NOTICE_ERROR
from wakeline.plans.grouping import first_per_group
from wakeline.plans.parallel import repartition_if_small

ENVELOPE = "envelope"
NOTICE = "notice"
INVALID = "invalid"

TX_XID: FieldSpec = ("tx_xid", BIGINT)
ROW_JSON: FieldSpec = ("row", OBJECT)
OLD_ROW_JSON: FieldSpec = ("old_row", OBJECT)
NOTICE_BYTES: FieldSpec = ("bytes", BIGINT)
NOTICE_LIMIT: FieldSpec = ("max", BIGINT)
KEYLESS_ROW_JSON: FieldSpec = ("row", keyless_object_type("id"))

_HEADER_FIELDS: dict[str, FieldSpec] = {
    "lsn_hex": ("lsn_hex", STRING),
    "op": ("op", STRING),
    "schema_name": ("schema", STRING),
    "table_name": ("table", STRING),
    "rel_id": ("rel_id", BIGINT),
    "has_row": ("row", IS_OBJECT),
    "error": ("error", STRING),
    "row_key": ("row.id", KEY),
    "old_key": ("old_row.id", KEY),
}

_MESSAGE_TYPE = f"""
    CASE WHEN lsn IS NULL OR schema_name IS NULL OR table_name IS NULL OR rel_id IS NULL
              OR op IS NULL OR op NOT IN ('insert', 'update', 'delete') THEN '{INVALID}'
         WHEN has_row THEN '{ENVELOPE}'
         WHEN error = '{NOTICE_ERROR}' THEN '{NOTICE}'
         ELSE '{INVALID}' END
"""


def parse_payloads(df: DataFrame, **fields: FieldSpec) -> DataFrame:
    """Classify each `payload` as an envelope, a notice or invalid, in `message_type`. Bad payloads never fail the job.

    Also adds `lsn`, `op`, `schema_name`, `table_name`, `rel_id`, `row_key`, `old_key` and the requested `fields`.
    """
    # Unpacking through a generator keeps later filters from being pushed below the parse, which would repeat it.
    parsed = df.select(
        "*", inline(array(parse_json_fields(col("payload"), _HEADER_FIELDS | fields)))
    )
    classified = parsed.withColumn("lsn", _lsn()).withColumn(
        "message_type", expr(_MESSAGE_TYPE)
    )
    return classified.drop("lsn_hex", "has_row", "error")


def classify_messages(messages: DataFrame) -> DataFrame:
    """Classify each distinct message, populating the columns that apply to its type and leaving the rest null."""
    parsed = parse_payloads(
        repartition_if_small(messages, *MESSAGE_KEY).distinct(),
        tx_xid=TX_XID,
        row_json=ROW_JSON,
        old_row_json=OLD_ROW_JSON,
        envelope_bytes=NOTICE_BYTES,
        limit_bytes=NOTICE_LIMIT,
    )

    def select_if_type(condition: str, *names: str) -> list[str]:
        return [
            f"if(message_type {condition}, {name}, NULL) AS {name}" for name in names
        ]

    return parsed.selectExpr(
        *MESSAGE_KEY,
        "subject",
        "published_at",
        "message_type",
        *select_if_type(f"!= '{INVALID}'", "lsn", "tx_xid", "op", *TABLE_KEY, "rel_id"),
        *select_if_type(f"= '{ENVELOPE}'", "row_key", "row_json", "old_row_json"),
        *select_if_type(f"= '{NOTICE}'", "envelope_bytes", "limit_bytes"),
        *select_if_type(f"= '{INVALID}'", "payload"),
    )


def get_feed_envelopes(
    messages: DataFrame, *tables: TableName, **fields: FieldSpec
) -> DataFrame:
    """Return the envelopes in `messages` for `tables` (all by default), keeping duplicate rows and envelopes."""
    if tables:
        # Prefilter before parsing: an envelope contains its table name verbatim unless the name uses JSON escapes.
        may_match = contains("payload", lit("\\"))
        for _, table_name in tables:
            may_match |= contains("payload", lit(f'"{table_name}"'))
        messages = messages.where(may_match)
    envelopes = parse_payloads(
        repartition_if_small(messages, *MESSAGE_KEY), **fields
    ).where(f"message_type = '{ENVELOPE}'")
    return envelopes.where(is_table(*tables)) if tables else envelopes


def get_feed_changes(
    messages: DataFrame, *tables: TableName, **fields: FieldSpec
) -> DataFrame:
    """Return the first occurrence of each envelope, with its `published_at` and the requested `fields`."""
    envelopes = get_feed_envelopes(
        messages, *tables, **{"row_json": KEYLESS_ROW_JSON, **fields}
    )
    return deduplicate_envelopes(
        envelopes.withColumn("row_digest", expr(ROW_DIGEST)), *fields
    )


def get_keyed_changes(
    messages: DataFrame, *tables: TableName, **fields: FieldSpec
) -> DataFrame:
    """Return the `get_feed_changes` rows with a key (and so effects). Full rows are parsed only if in `fields`."""
    return deduplicate_envelopes(
        filter_keyed_envelopes(get_feed_envelopes(messages, *tables, **fields)), *fields
    )


def filter_keyed_envelopes(envelopes: DataFrame) -> DataFrame:
    """Drop the envelopes without a key. The rest can be deduplicated without hashing their rows."""
    return envelopes.where("row_key IS NOT NULL").selectExpr("*", "'' AS row_digest")


def deduplicate_envelopes(
    envelopes: DataFrame, *extra_columns: str, **aggregates: str
) -> DataFrame:
    """Keep the envelope with the lowest `stream_seq` per `DEDUP_KEY`, with `extra_columns` and `aggregates`."""
    projected = envelopes.selectExpr(
        *DEDUP_KEY, "stream_seq", "published_at", "old_key", *extra_columns
    )
    return first_per_group(projected, DEDUP_KEY, ["stream_seq"], **aggregates)


def count_deliveries_per_change(messages: DataFrame) -> DataFrame:
    """Return one row per change, with the number of messages that delivered it."""
    envelopes = parse_payloads(
        repartition_if_small(messages, *MESSAGE_KEY).distinct(), row_json=ROW_JSON
    )
    envelopes = envelopes.where(f"message_type = '{ENVELOPE}'").withColumn(
        "row_digest", expr(ROW_DIGEST)
    )
    changes = deduplicate_envelopes(envelopes, "row_json", copies="count(*)")
    return changes.selectExpr(
        *MESSAGE_KEY,
        "published_at",
        *TABLE_KEY,
        "lsn",
        "op",
        "row_key",
        "row_json",
        "copies",
    )


@cache
def _lsn() -> Column:
    return lsn_number(col("lsn_hex"))
