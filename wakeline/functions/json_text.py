"""Build JSON text and extract scalars from canonical JSON text, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    from_json,
    lit,
    map_entries,
    replace,
    sort_array,
    to_json,
    transform,
    when,
)

JSON_NULL = "null"

# Quotes, backslashes and control characters. Listed individually, not as a range, so matching is one table lookup.
_NEEDS_ESCAPING_PATTERN = (
    '["\\\\' + "".join(f"\\x{code:02x}" for code in range(0x20)) + "]"
)

# Spark writes hex escapes in upper case, but canonical JSON uses lower case. Escaped backslashes are temporarily
# replaced with line feeds, which never occur in this JSON text, so that plain text is not mistaken for an escape.
_HEX_ESCAPES = [
    rf"array(r'\u{code:04X}', r'\u{code:04x}')"
    for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))
]
_ESCAPE_REPLACEMENTS = (
    rf"array(array(r'\\', chr(10)), {', '.join(_HEX_ESCAPES)}, array(chr(10), r'\\'))"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"


def quoted(text: Column) -> Column:
    """Encode `text` as a JSON string. Only quotes, backslashes and control characters are escaped."""
    escaped = aggregate(
        expr(_ESCAPE_REPLACEMENTS),
        btrim(to_json(array(text)), lit("[]")),
        lambda json, pair: replace(json, pair[0], pair[1]),
    )
    return when(text.rlike(_NEEDS_ESCAPING_PATTERN), escaped).otherwise(
        concat(lit('"'), text, lit('"'))
    )


def build_json_object(members: Column) -> Column:
    """Build a canonical JSON object from a map of keys to JSON-encoded values."""
    pairs = transform(
        sort_array(map_entries(members)),
        lambda entry: concat(quoted(entry["key"]), lit(":"), entry["value"]),
    )
    return concat(lit("{"), array_join(pairs, ","), lit("}"))


def parse_json_string(json: Column) -> Column:
    """Decode a JSON string, or return null for any other JSON value."""
    unescaped = from_json(concat(lit("["), json, lit("]")), "ARRAY<STRING>")[0]
    unquoted = replace(json, lit('"'))
    return when(
        json.startswith('"'), when(json.contains("\\"), unescaped).otherwise(unquoted)
    )


def extract_integer_text(json: Column) -> Column:
    """Return the JSON text unchanged if it is an integer of any size, otherwise null."""
    return when(json.rlike(r"\A-?\d+\z"), json)


def key_value(json: Column) -> Column:
    """Return a JSON string or integer as key text. Other values are not valid keys and return null."""
    return coalesce(parse_json_string(json), extract_integer_text(json))


def parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse decimal text, rounding half up. `NaN`, infinities and out-of-range values return null."""
    return when(
        text.rlike(_DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})")
    )
