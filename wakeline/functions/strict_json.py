"""Strict JSON parsing with canonical output: compact, with sorted keys, keeping the last value of a duplicate key.

Spark's own JSON functions cannot do this. They accept trailing text, conflate `"7"` with `7`, and
reformat numbers (`3.0` becomes `3`, long integers lose digits), which would change keys, sizes and
comparison results. These functions therefore run in Python, on Arrow batches.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.functions.unbounded_json import (
    RawJson,
    parse_unbounded_json,
    serialize_unbounded_json,
)
from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

_PARSE_BATCH_SIZE = 512
"""Parsed documents are large Python objects. A batch of this size fits in the CPU cache."""

_encode = json.JSONEncoder(
    ensure_ascii=False, sort_keys=True, separators=(",", ":"), check_circular=False
).encode


def _to_canonical_json(value: Any) -> str:
    try:
        return _encode(value)
    except (RecursionError, TypeError):
        return serialize_unbounded_json(value, _encode)


class FieldType(NamedTuple):
    """Output type of a JSON field. Values of the `accepted` Python types are converted; others become null."""

    arrow_type: pa.DataType
    accepted: tuple[type, ...]
    convert: Callable[[Any], Any] | None = None


STRING = FieldType(pa.string(), (str,))
BOOLEAN = FieldType(pa.bool_(), (bool,))
BIGINT = FieldType(
    pa.int64(), (int,), lambda number: number if -(2**63) <= number < 2**63 else None
)
KEY = FieldType(pa.string(), (str, int, RawJson), str)
JSON = FieldType(
    pa.string(), (str, int, RawJson, float, bool, list, dict), _to_canonical_json
)
OBJECT = FieldType(pa.string(), (dict,), _to_canonical_json)
IS_OBJECT = FieldType(pa.bool_(), (dict,), lambda _: True)
MEMBERS = FieldType(
    pa.map_(pa.string(), pa.string()),
    (dict,),
    lambda row: [(name, _to_canonical_json(value)) for name, value in row.items()],
)

FieldSpec = tuple[str, FieldType]
"""A dotted path into a JSON object, and the output type of the value at that path."""


def keyless_object_type(key_field: str) -> FieldType:
    """Return an `OBJECT` variant that skips serialization and gives null for objects with a valid `key_field`."""
    return OBJECT._replace(
        convert=lambda row: (
            None
            if type(row.get(key_field)) in KEY.accepted
            else _to_canonical_json(row)
        )
    )


def parse_json_fields(text: Column, fields: dict[str, FieldSpec]) -> Column:
    """Parse `text` once and return a struct of the named fields, all null if it is not exactly one JSON value."""
    struct_type = pa.struct(
        [(name, field_type.arrow_type) for name, (_, field_type) in fields.items()]
    )

    def parse_batch(texts: pa.Array) -> pa.Array:
        path_cache = {"": _parse_documents(texts)}
        columns = [
            _to_arrow_array(_get_values_at_path(path_cache, path), field_type)
            for path, field_type in fields.values()
        ]
        return pa.StructArray.from_arrays(columns, fields=list(struct_type))

    def read_json_fields(texts: pa.Array) -> pa.Array:
        starts = range(0, max(len(texts), 1), _PARSE_BATCH_SIZE)
        return pa.concat_arrays(
            [parse_batch(texts.slice(start, _PARSE_BATCH_SIZE)) for start in starts]
        )

    return arrow_udf(read_json_fields, from_arrow_type(struct_type))(
        text.cast("binary")
    )


def canonicalize_json_documents(documents: Column) -> Column:
    """Convert each UTF-8 document in an array to canonical JSON; invalid documents become null.

    Pass an empty array, not null, for a row without documents: Arrow is slow to write long runs of null lists.
    """

    def canonicalize_batch(arrays: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            arrays.offsets, canonicalize_json_arrow(arrays.values)
        )

    return arrow_udf(canonicalize_batch, "ARRAY<STRING>")(documents)


def canonical_json(text: Column) -> Column:
    """Convert `text` to canonical JSON, or null if it is not exactly one JSON value."""
    return canonicalize_json_documents(array(text.cast("binary")))[0]


def canonicalize_json_arrow(documents: pa.Array) -> pa.Array:
    """Convert an Arrow array of UTF-8 documents to canonical JSON; invalid documents become null."""
    batches = (
        _parse_documents(documents.slice(start, _PARSE_BATCH_SIZE))
        for start in range(0, len(documents), _PARSE_BATCH_SIZE)
    )
    return pa.array(
        [
            None if value is ... else _to_canonical_json(value)
            for batch in batches
            for value in batch
        ],
        pa.string(),
    )


def _parse_finite_float(text: str) -> float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is not a JSON number")
    return number


def _parse_documents(documents: pa.Array) -> list[Any]:
    """Parse each UTF-8 document. `...` is the sentinel for a missing or invalid one, since `None` is JSON null."""
    decode = json.JSONDecoder(
        parse_float=_parse_finite_float, parse_constant=_parse_finite_float
    ).raw_decode

    def decode_with_fallback(text: str) -> tuple[Any, int]:
        try:
            return decode(text)
        except json.JSONDecodeError:
            raise
        except (RecursionError, ValueError):
            return parse_unbounded_json(text, _parse_finite_float), len(text)

    def parse(document: bytes) -> Any:
        try:
            text = document.decode().strip(" \t\n\r")
            value, end = decode_with_fallback(text)
            if "\\" in text and "\\ud" in text.lower():
                _to_canonical_json(value).encode()  # Raises on an unpaired surrogate.
        except ValueError:
            return ...
        return value if end == len(text) else ...

    return [
        ... if document is None else parse(document)
        for document in documents.to_numpy(zero_copy_only=False)
    ]


def _get_values_at_path(path_cache: dict[str, list[Any]], path: str) -> list[Any]:
    if path not in path_cache:
        parent, _, name = path.rpartition(".")
        path_cache[path] = [
            value.get(name) if type(value) is dict else None
            for value in _get_values_at_path(path_cache, parent)
        ]
    return path_cache[path]


def _to_arrow_array(values: list[Any], field_type: FieldType) -> pa.Array:
    arrow_type, accepted, convert = field_type
    if convert is None:
        return pa.array(
            [value if type(value) in accepted else None for value in values], arrow_type
        )
    return pa.array(
        [convert(value) if type(value) in accepted else None for value in values],
        arrow_type,
    )
