"""Fast path that converts an Arrow batch of cells to JSON, one type at a time.

Spark interprets array expressions element by element, which is slow. It only handles numbers whose server
format differs from canonical JSON, because Spark's casts define the canonical number format.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Callable, Iterator
from json.encoder import encode_basestring

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from wakeline.functions.cells import (
    BOOL,
    FIXED_WIDTHS,
    FLOAT_TYPES,
    INT4,
    INT8,
    INTEGER_TYPES,
    JSON_TYPES,
    JSONB,
    UUID,
)
from wakeline.functions.json_text import JSON_NULL
from wakeline.functions.strict_json import canonicalize_json_arrow
from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

NEEDS_SLOW_PATH = ""
"""Sentinel for a cell that `number_to_json` must convert. Valid JSON text is never empty."""

# Eighteen digits always fit a BIGINT.
_INTEGER_PATTERN = r"0|-?[1-9]\d{0,17}"

# A double preserves 15 digits, and is formatted without an exponent from 0.001 to just under ten million.
_WHOLE_FLOAT_PATTERN = r"0|-?[1-9]\d{0,6}"
_FRACTIONAL_FLOAT_PATTERN = (
    r"0\.0|-?(?:[1-9]\d{0,6}\.(?:0|\d{0,7}[1-9])|0\.0{0,2}[1-9](?:\d{0,13}[1-9])?)"
)

# ASCII without quotes, backslashes and control characters.
_PLAIN_TEXT_PATTERN = r"[\x20\x21\x23-\x5b\x5d-\x7f]*"

_BOOLEANS = {b"t": "true", b"f": "false"}


def common_cells_to_json(type_oids: Column, kinds: Column, cells: Column) -> Column:
    """Convert a tuple's cells to canonical JSON: null if invalid for the type, `NEEDS_SLOW_PATH` for unusual numbers.

    The arguments must have equal lengths. Pass empty ones for a row without a tuple: Arrow is slow to write null lists.
    """

    def convert_batch(
        type_oids: pa.Array, kinds: pa.Array, cells: pa.Array
    ) -> pa.Array:
        kind_codes = np.frombuffer(
            "".join(kinds.to_numpy(zero_copy_only=False)).encode(), np.uint8
        )
        json_arrays = [pa.array([NEEDS_SLOW_PATH], pa.string())]
        indices = np.zeros(len(kind_codes), np.int64)
        for mask, converted in _convert_fast_path_cells(
            type_oids.flatten().to_numpy(),
            kind_codes,
            cells.flatten().cast(pa.binary()),
        ):
            indices[mask] = sum(map(len, json_arrays)) + np.arange(len(converted))
            json_arrays.append(converted.cast(pa.string()))
        offsets = pc.subtract(cells.offsets, cells.offsets[0])
        return pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(json_arrays).take(indices)
        )

    return arrow_udf(convert_batch, "ARRAY<STRING>")(type_oids, kinds, cells)


def _convert_fast_path_cells(
    type_oids: np.ndarray, kinds: np.ndarray, cells: pa.Array
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield disjoint masks over `cells`, each with the JSON values of the cells it selects."""
    is_text = kinds == ord("t")
    is_binary = kinds == ord("b")
    is_integer, is_float, is_bool, is_json = (
        is_text & np.isin(type_oids, types, kind="sort")
        for types in (INTEGER_TYPES, FLOAT_TYPES, [BOOL], JSON_TYPES)
    )
    is_string = is_text & ~(is_integer | is_float | is_bool | is_json)

    def match_pattern(mask: np.ndarray, pattern: str) -> np.ndarray:
        matches = mask.copy()
        matches[mask] = pc.match_substring_regex(
            cells.filter(mask), rf"\A(?:{pattern})\z"
        )
        return matches

    def map_cells(
        mask: np.ndarray, convert: Callable[..., str | None], *extra_args: list
    ) -> tuple[np.ndarray, pa.Array]:
        raw = cells.filter(mask).to_numpy(zero_copy_only=False)
        return mask, pa.array(list(map(convert, raw, *extra_args)), pa.string())

    is_absent = ~is_text & ~is_binary
    yield is_absent, pa.repeat(JSON_NULL, is_absent.sum())

    is_plain = match_pattern(is_string, _PLAIN_TEXT_PATTERN)
    for mask, prefix, suffix in (
        (match_pattern(is_integer, _INTEGER_PATTERN), b"", b""),
        (match_pattern(is_float, _FRACTIONAL_FLOAT_PATTERN), b"", b""),
        (match_pattern(is_float, _WHOLE_FLOAT_PATTERN), b"", b".0"),
        (is_plain, b'"', b'"'),
    ):
        yield mask, pc.binary_join_element_wise(prefix, cells.filter(mask), suffix, b"")

    yield map_cells(is_string & ~is_plain, _string_to_json)
    yield map_cells(is_bool, _BOOLEANS.get)
    yield is_json, canonicalize_json_arrow(cells.filter(is_json))

    # Binary jsonb starts with a version byte.
    is_jsonb = is_binary & (type_oids == JSONB)
    yield is_jsonb, canonicalize_json_arrow(
        pc.binary_replace_slice(cells.filter(is_jsonb), 0, 1, b"")
    )

    sizes = pc.binary_length(cells).fill_null(0).to_numpy()
    is_fallback = is_binary & ~is_jsonb
    for type_oid, convert in {
        BOOL: _boolean_to_json,
        INT4: _integer_to_json,
        INT8: _integer_to_json,
        UUID: _uuid_to_json,
    }.items():
        is_decodable = (
            is_binary & (type_oids == type_oid) & (sizes == FIXED_WIDTHS[type_oid])
        )
        is_fallback &= ~is_decodable
        yield map_cells(is_decodable, convert)
    yield map_cells(
        is_fallback, _encode_base64_fallback, type_oids[is_fallback].tolist()
    )


def _string_to_json(cell: bytes) -> str | None:
    try:
        return encode_basestring(cell.decode())
    except UnicodeDecodeError:
        return None


def _boolean_to_json(cell: bytes) -> str:
    return "true" if cell[0] else "false"


def _integer_to_json(cell: bytes) -> str:
    return str(int.from_bytes(cell, signed=True))


def _uuid_to_json(cell: bytes) -> str:
    digits = cell.hex()
    return (
        f'"{digits[:8]}-{digits[8:12]}-{digits[12:16]}-{digits[16:20]}-{digits[20:]}"'
    )


def _encode_base64_fallback(cell: bytes, type_oid: int) -> str:
    return f'{{"data":"{b64encode(cell).decode()}","encoding":"base64","type_oid":{type_oid}}}'
