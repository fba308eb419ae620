"""Convert replicated cells to JSON values based on their column type and wire format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, conv, length, rpad, substring, when

from wakeline.functions.json_text import JSON_NULL

# PostgreSQL type OIDs.
BOOL = 16
BYTEA = 17
INT8 = 20
INT2 = 21
INT4 = 23
TEXT = 25
JSON = 114
FLOAT4 = 700
FLOAT8 = 701
CHAR = 1042
VARCHAR = 1043
DATE = 1082
TIMESTAMP = 1114
TIMESTAMPTZ = 1184
NUMERIC = 1700
UUID = 2950
JSONB = 3802
FIRST_USER_TYPE_OID = 16384

INTEGER_TYPES = (INT8, INT2, INT4)
FLOAT_TYPES = (FLOAT4, FLOAT8)
JSON_TYPES = (JSON, JSONB)

FIXED_WIDTHS = {BOOL: 1, INT4: 4, INT8: 8, UUID: 16}
"""Required byte length for each type with a binary decoder, other than jsonb."""

# Spark's casts also accept padded, suffixed and hexadecimal numbers, so validate the format first.
_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_FLOAT_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
_NON_FINITE_PATTERN = r"(?i)\A[+-]?(?:nan|inf|infinity)\z"


def get_cell_kind(kinds: Column, index: Column) -> Column:
    """Return the kind code of the tuple cell at the zero-based `index`."""
    return substring(kinds, index + 1, 1)


def get_value_type(type_oid: Column) -> Column:
    """Return the name of the type that a column's text cells have in envelopes."""
    return (
        when(type_oid == BOOL, "boolean")
        .when(type_oid.isin(*INTEGER_TYPES), "bigint")
        .when(type_oid.isin(*FLOAT_TYPES), "double")
        .when(type_oid.isin(*JSON_TYPES), "json")
        .otherwise("string")
    )


def number_to_json(type_oid: Column, text: Column) -> Column:
    """Convert an integer or float text cell to canonical JSON, or null if it is invalid for its type."""
    number = text.try_cast("double")
    float_json = when(F.abs(number) == float("inf"), JSON_NULL).otherwise(
        number.cast("string")
    )
    return (
        when(
            type_oid.isin(*INTEGER_TYPES),
            when(text.rlike(_INTEGER_PATTERN), text.try_cast("long").cast("string")),
        )
        .when(text.rlike(_FLOAT_PATTERN), float_json)
        .when(text.rlike(_NON_FINITE_PATTERN), JSON_NULL)
    )


def needs_fallback(type_oid: Column, cell: Column) -> Column:
    """Check whether a binary cell has no decoder for its type and length, and so falls back to base64."""
    has_decoder = type_oid == JSONB
    for fixed_type, width in FIXED_WIDTHS.items():
        has_decoder |= (type_oid == fixed_type) & length(cell).eqNullSafe(width)
    return ~has_decoder


def decode_big_endian(raw: Column) -> Column:
    """Decode a signed integer of 1 to 8 bytes. Right-padding to 8 bytes puts the sign bit where `conv` expects it."""
    padded = conv(rpad(F.hex(raw), 16, "0"), 16, -10).cast("long")
    return when(
        length(raw).between(1, 8),
        call_function("shiftright", padded, 64 - 8 * length(raw)),
    )
