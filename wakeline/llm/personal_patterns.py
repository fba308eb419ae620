"""Regex rules for fixed-format personal data: email addresses, IP addresses, card numbers and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import to_numpy

register_module_by_value(__name__)

Span = tuple[str, int, int]
"""A personal data span as (kind, start, exclusive end), with offsets in code points."""


class Rule(NamedTuple):
    """A detection rule that reports matches of `pattern` whose text passes `is_valid`."""

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    screen: str
    """A cheaper prefilter regex. Text that does not match it cannot contain a valid match."""
    guard: str = ""
    """A lookbehind that prevents retrying from the middle of a run that already failed, keeping the search linear."""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        regex = re.compile(self.pattern)
        guarded_regex = re.compile(self.guard + self.pattern)
        pos = 0
        while match := regex.match(text, pos) or guarded_regex.search(text, pos):
            pos = match.end()
            if self.is_valid(match[0]):
                yield self.kind, *match.span()


def passes_luhn(digits: Sequence[int]) -> bool:
    """Return whether a card number has a valid Luhn checksum."""
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card_number(text: str) -> bool:
    return 14 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone_number(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"
RULES = (
    Rule(
        "email",
        _EMAIL_LOCAL_CHARS + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        bool,
        "@",
        guard=f"(?<!{_EMAIL_LOCAL_CHARS})",
    ),
    Rule(
        "ip",
        r"[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        r"\.[0-9]+\.[0-9]+\.[0-9]",
        guard="(?<![0-9])",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        r"[0-9]([\x20-]?[0-9]){13}",
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, r"\+[0-9]"),
)


def find_pattern_spans(texts: Sequence[str]) -> list[list[Span]]:
    """Return the spans matched by `RULES` in each text."""
    column = pa.array(texts, pa.large_string())
    spans_by_text = [[] for _ in texts]
    for rule in RULES:
        for row in np.flatnonzero(
            to_numpy(pc.match_substring_regex(column, rule.screen))
        ):
            spans_by_text[row] += rule.spans(texts[row])
    return spans_by_text
