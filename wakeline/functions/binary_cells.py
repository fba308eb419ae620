"""Decode the binary cells that envelopes carry as base64, for consumers that need their values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    date_add,
    greatest,
    left,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sequence,
    shiftright,
    substr,
    timestamp_add,
    transform,
    try_validate_utf8,
    when,
)

from wakeline.functions.cells import (
    BYTEA,
    CHAR,
    DATE,
    FIRST_USER_TYPE_OID,
    FLOAT4,
    FLOAT8,
    INT2,
    JSON,
    NUMERIC,
    TEXT,
    TIMESTAMP,
    TIMESTAMPTZ,
    VARCHAR,
    decode_big_endian,
)
from wakeline.functions.json_text import JSON_NULL, quoted
from wakeline.functions.times import MICROS_PER_DAY

# PostgreSQL stores dates and timestamps as offsets from this epoch.
_POSTGRES_EPOCH = "2000-01-01"
_MAX_DAYS = 2_900_000

# Values of the sign word in a binary numeric.
_NUMERIC_SIGN_POSITIVE = 0x0000
_NUMERIC_SIGN_NEGATIVE = 0x4000


def decode_binary_fallback(type_oid: Column, cell: Column) -> Column:
    """Decode a binary cell to the JSON of the equivalent text cell, or null if its format is unknown."""
    size = length(cell)
    text = try_validate_utf8(cell.cast("string"))
    number = decode_big_endian(cell)
    date = date_add(lit(_POSTGRES_EPOCH).cast("date"), number.cast("int"))
    timestamp = timestamp_add(
        "MICROSECOND", number, lit(_POSTGRES_EPOCH).cast("timestamp_ntz")
    ).cast("string")
    is_valid_timestamp = (size == 8) & number.between(
        -_MAX_DAYS * MICROS_PER_DAY, _MAX_DAYS * MICROS_PER_DAY
    )
    is_enum_label = (type_oid >= FIRST_USER_TYPE_OID) & ~text.rlike(r"\p{Cntrl}")
    formatted = (
        when(type_oid == NUMERIC, _numeric_to_text(cell))
        .when(
            (type_oid == DATE) & (size == 4) & number.between(-_MAX_DAYS, _MAX_DAYS),
            date.cast("string"),
        )
        .when((type_oid == TIMESTAMP) & is_valid_timestamp, timestamp)
        .when(
            (type_oid == TIMESTAMPTZ) & is_valid_timestamp,
            concat(timestamp, lit("+00")),
        )
        .when(type_oid == BYTEA, concat(lit(r"\\x"), lower(F.hex(cell))))
    )
    return (
        when(type_oid.isin(TEXT, CHAR, VARCHAR) | is_enum_label, quoted(text))
        .when(type_oid == JSON, text)
        .when((type_oid == INT2) & (size == 2), number.cast("string"))
        .when(
            (type_oid == FLOAT4) & (size == 4),
            _float_bits_to_json(number, "float", exponent_bits=8, fraction_bits=23),
        )
        .when(
            (type_oid == FLOAT8) & (size == 8),
            _float_bits_to_json(number, "double", exponent_bits=11, fraction_bits=52),
        )
        .otherwise(concat(lit('"'), formatted, lit('"')))
    )


def _float_bits_to_json(
    bits: Column, spark_type: str, exponent_bits: int, fraction_bits: int
) -> Column:
    """Convert IEEE 754 bits to a JSON number. As in text cells, NaN and infinities become JSON null."""
    max_exponent = (1 << exponent_bits) - 1
    exponent = shiftright(bits, fraction_bits).bitwiseAND(max_exponent)
    significand = bits.bitwiseAND((1 << fraction_bits) - 1) + when(
        exponent > 0, 1 << fraction_bits
    ).otherwise(0)
    magnitude = significand * F.pow(
        2, greatest(exponent, lit(1)) - max_exponent // 2 - fraction_bits
    )
    value = when(bits < 0, -magnitude).otherwise(magnitude)
    return when(exponent == max_exponent, JSON_NULL).otherwise(
        value.cast(spark_type).cast("string")
    )


def _numeric_to_text(cell: Column) -> Column:
    """Decode a binary numeric from its 16-bit words: digit count, weight, sign, scale, then base-10000 digits."""

    def read_word(index: Column) -> Column:
        return decode_big_endian(substr(cell, 2 * index + 1, lit(2)))

    def format_digits(powers: Column) -> Column:
        groups = transform(
            powers, lambda power: when(power <= weight, read_word(4 + weight - power))
        )
        return array_join(
            transform(groups, lambda group: lpad(group.cast("string"), 4, "0")),
            "",
            "0000",
        )

    count, weight, sign, scale = (read_word(lit(index)) for index in range(4))
    integer_part = regexp_replace(
        format_digits(sequence(greatest(weight, lit(0)), lit(0))), r"\A0+(?=\d)", ""
    )
    fraction = left(
        format_digits(sequence(lit(-1), -shiftright(scale + 3, 2))), scale.cast("int")
    )
    text = concat(
        when(sign == _NUMERIC_SIGN_NEGATIVE, "-").otherwise(""),
        concat_ws(".", integer_part, when(scale > 0, fraction)),
    )
    return when(
        (length(cell) == 8 + 2 * count)
        & sign.isin(_NUMERIC_SIGN_POSITIVE, _NUMERIC_SIGN_NEGATIVE),
        text,
    )
