"""Build and match subjects, the dot-separated names that a broker uses to route messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    element_at,
    forall,
    lit,
    regexp_replace,
    size,
    split,
    when,
    zip_with,
)


def build_subject(prefix: Column, schema_name: Column, table_name: Column) -> Column:
    """Build `prefix.schema.table`, replacing each code point outside `A-Za-z0-9` in the two names with `_`."""
    schema_token, table_token = (
        regexp_replace(name, "[^A-Za-z0-9]", "_") for name in (schema_name, table_name)
    )
    return concat(prefix, lit("."), schema_token, lit("."), table_token)


def subject_matches(subject: Column, pattern: Column) -> Column:
    """Check whether a subscription pattern matches the entire subject.

    The wildcard `*` matches one token and a trailing `>` matches one or more. A null pattern matches everything.
    """
    tokens = split(subject, r"\.")
    pattern_tokens = split(pattern, r"\.")
    has_tail_wildcard = element_at(pattern_tokens, -1) == ">"
    prefix_tokens = when(
        has_tail_wildcard, F.slice(pattern_tokens, 1, size(pattern_tokens) - 1)
    ).otherwise(pattern_tokens)
    lengths_match = when(
        has_tail_wildcard, size(tokens) >= size(pattern_tokens)
    ).otherwise(size(tokens) == size(pattern_tokens))
    token_matches = zip_with(
        prefix_tokens,
        tokens,
        lambda expected, token: expected.isNull()
        | (expected == "*")
        | expected.eqNullSafe(token),
    )
    return pattern.isNull() | (
        lengths_match & forall(token_matches, lambda is_match: is_match)
    )
