"""Restore any replicated table from the broker feed using a caller-supplied schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    LongType,
    StructType,
    TimestampType,
)

from wakeline.functions.json_text import parse_decimal
from wakeline.functions.strict_json import BIGINT, BOOLEAN, JSON, STRING
from wakeline.functions.table_names import TableName
from wakeline.functions.times import timestamp_literal, server_time
from wakeline.operators.changes import IS_PUT, effects
from wakeline.operators.feed import get_keyed_changes
from wakeline.plans.grouping import last_per_group

# Types that envelopes do not encode as JSON strings.
_JSON_KINDS = {BooleanType(): BOOLEAN, LongType(): BIGINT, DoubleType(): JSON}


def restore_table(
    messages: DataFrame, table: TableName, schema: str, as_of: datetime | None = None
) -> DataFrame:
    """Return each source's snapshot of `table` with the DDL `schema`, either current or as consumers saw it at `as_of`.

    Each row is built from its latest upsert only, and includes that upsert's `row_key` and `stream_seq`. JSON
    fields that are missing, of the wrong type or unparsable become null.
    """
    columns = {
        f"member_{index}": field
        for index, field in enumerate(StructType.fromDDL(schema))
    }
    json_fields = {
        name: (f"row.{field.name}", _JSON_KINDS.get(field.dataType, STRING))
        for name, field in columns.items()
    }
    changes = get_keyed_changes(messages, table, **json_fields)
    if as_of is not None:
        changes = changes.where(col("published_at") <= timestamp_literal(as_of))
    row_effects = effects(changes).selectExpr(
        "source_id", "key AS row_key", "stream_seq", "effect", *json_fields
    )
    latest_upserts = last_per_group(
        row_effects, ["source_id", "row_key"], ["stream_seq"]
    ).where(IS_PUT)
    typed_columns = [
        _cast_member(col(name), field.dataType).alias(field.name)
        for name, field in columns.items()
    ]
    return latest_upserts.select("source_id", "row_key", *typed_columns, "stream_seq")


def _cast_member(member: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        return parse_decimal(member, data_type.precision, data_type.scale)
    return (
        server_time(member)
        if data_type == TimestampType()
        else member.try_cast(data_type)
    )
