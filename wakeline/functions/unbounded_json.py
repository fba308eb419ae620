"""Parse and serialize JSON that exceeds the standard library's limits: very deep nesting and very long integers.

Both are valid JSON, so neither may be treated as malformed. This fallback uses an explicit stack and is slow, so
it only runs after the standard codec has hit a limit.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

_TOKEN_PATTERN = re.compile(
    r'[\[\]{},:]|"(?:[^"\\]|\\.)*+"|[^\[\]{},:" \t\n\r]+|"', re.DOTALL
)
_CLOSING_BRACKETS = {list: "]", dict: "}"}


@dataclass(frozen=True)
class RawJson:
    """JSON text that is serialized verbatim. Integers too long to convert are parsed into this type."""

    text: str

    def __str__(self) -> str:
        return self.text


def parse_unbounded_json(text: str, parse_float: Callable[[str], float]) -> Any:
    """Parse `text` as JSON. Raises `ValueError` unless it contains exactly one value."""
    parse_scalar = json.JSONDecoder(
        parse_float=parse_float, parse_constant=parse_float, parse_int=_parse_integer
    ).decode
    tokens = ["", *reversed(_TOKEN_PATTERN.findall(text))]
    stack: list[list | dict] = []

    def consume(token: str) -> bool:
        return tokens[-1] == token and bool(tokens.pop())

    def begin_value() -> Any:
        container = [] if consume("[") else {} if consume("{") else None
        if container is None:
            return parse_scalar(tokens.pop())
        stack.append(container)
        return container

    root = begin_value()
    while stack:
        container = stack[-1]
        if consume(_CLOSING_BRACKETS[type(container)]):
            stack.pop()
        elif container and not consume(","):
            raise ValueError("a comma or closing bracket is missing")
        elif type(container) is list:
            container.append(begin_value())
        elif type(name := parse_scalar(tokens.pop())) is str and consume(":"):
            container[name] = begin_value()
        else:
            raise ValueError("a member lacks its name")
    if len(tokens) > 1:
        raise ValueError("text follows the value")
    return root


def serialize_unbounded_json(root: Any, encode_scalar: Callable[[Any], str]) -> str:
    """Serialize `root` as compact JSON with sorted keys."""
    parts, stack = [], [root]
    while stack:
        value = stack.pop()
        if type(value) not in _CLOSING_BRACKETS:
            parts.append(value.text if type(value) is RawJson else encode_scalar(value))
            continue
        is_object = type(value) is dict
        parts.append("{" if is_object else "[")
        stack.append(RawJson(_CLOSING_BRACKETS[type(value)]))
        for index, item in reversed(
            list(enumerate(sorted(value) if is_object else value))
        ):
            prefix = ("," if index else "") + (
                f"{encode_scalar(item)}:" if is_object else ""
            )
            stack += [value[item] if is_object else item, RawJson(prefix)]
    return "".join(parts)


def _parse_integer(digits: str) -> int | RawJson:
    try:
        return int(digits)
    except ValueError:
        return RawJson(digits)
