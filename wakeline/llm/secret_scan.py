"""Detection of passwords, keys and tokens in text.

A conditional random field tags every token (see `secret_tagger`), so it can detect credentials that no
regex covers. Matches from three fixed regex rules are also reported, as a baseline independent of training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import to_numpy, text_slices
from wakeline.llm.resources import limit_batch_bytes
from wakeline.llm.secret_examples import generate_training_examples
from wakeline.llm.secret_tagger import Example, SecretTagger

register_module_by_value(__name__)


class Rule(NamedTuple):
    """A regex rule that accepts matches of `pattern` whose `value_group` has at least `min_length` characters."""

    kind: str
    pattern: str
    value_group: int
    min_length: int
    screen: str
    """A cheaper prefilter regex. Texts that do not match it cannot match the rule."""

    def matches(self, text: str) -> Iterator[re.Match[str]]:
        """Return the leftmost non-overlapping matches, excluding those whose value is shorter than `min_length`."""
        candidates = re.finditer(self.pattern, text, re.ASCII)
        return (
            match
            for match in candidates
            if len(match[self.value_group]) >= self.min_length
        )


_KEYWORD_PATTERN = "(?i)(password|passwd|secret|token|api_?key)"
RULES = (
    Rule(
        "assign",
        _KEYWORD_PATTERN + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
        screen=_KEYWORD_PATTERN,
    ),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20, screen="AKIA"),
    Rule("hex", "[0-9a-f]+", 0, 24, screen="[0-9a-f]{24}"),
)
TAGGER_KIND = "crf"
"""The `kind` assigned to spans detected by the tagger."""

_KINDS = (*(rule.kind for rule in RULES), TAGGER_KIND)
_EXCERPT_CHARACTERS = 120


def train_tagger(
    docs: DataFrame, n_examples: int = 3000, seed: int = 0
) -> SecretTagger:
    """Train a tagger on an unlabelled corpus, using one short excerpt from each of up to `n_examples` texts.

    Rule matches in the excerpts are labelled as secrets, and `generate_training_examples` adds other
    formats. Sampling is based on a hash of the text, so it is independent of row order. Null texts are
    skipped; if there are no texts, training uses only synthetic data. If you have labelled data, call
    `SecretTagger.train` instead.
    """
    candidates = docs.select("text", xxhash64(lit(seed), "text").alias("draw")).dropna()
    # Downsample first; otherwise every task in a large scan would return a full `n_examples` rows.
    candidates = candidates.where(
        xxhash64("draw") % max(docs.count() // (4 * n_examples), 1) == 0
    )
    start = (
        pmod("draw", greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))).cast("int")
        + 1
    )
    sample = candidates.select(
        "draw", substring("text", start, _EXCERPT_CHARACTERS).alias("excerpt")
    )
    excerpts = [
        _label_with_rules(row.excerpt)
        for row in sample.distinct().orderBy("draw", "excerpt").take(n_examples)
    ]
    return SecretTagger.train(generate_training_examples(excerpts, n_examples, seed))


def scan_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """Scan the full `text` and add a `secrets` column of spans: `kind`, `start` and exclusive `end`, in code points.

    Spans are sorted by start, then by kind: `assign`, `access` and `hex` cover the full match of a regex
    rule, and `crf` marks tagger predictions. Spans of different kinds may overlap.

    Null or empty text yields an empty array. Each text is tagged as one sequence regardless of length, using
    about 20x its size in memory. Rows are processed independently, without a shuffle: duplicates are preserved,
    and empty input gives empty output. An existing `secrets` column is replaced; all others pass through.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
    def detect_secrets_udf(texts: pa.Array) -> pa.Array:
        spans_by_text = [
            spans
            for chunk in text_slices(texts)
            for spans in _detect_secrets(texts[chunk].fill_null(""), tagger)
        ]
        return pa.array(
            spans_by_text,
            pa.list_(
                pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
            ),
        )

    return docs.withColumn("secrets", detect_secrets_udf("text"))


def _label_with_rules(text: str) -> Example:
    return text, [
        match.span(rule.value_group) for rule in RULES for match in rule.matches(text)
    ]


def _detect_secrets(
    column: pa.Array, tagger: SecretTagger
) -> list[list[tuple[str, int, int]]]:
    texts = column.to_pylist()
    spans_by_text = [
        [(TAGGER_KIND, *span) for span in spans] for spans in tagger.spans(texts)
    ]
    for rule in RULES:
        for row_index in np.flatnonzero(
            to_numpy(pc.match_substring_regex(column, rule.screen))
        ):
            spans_by_text[row_index] += [
                (rule.kind, *match.span()) for match in rule.matches(texts[row_index])
            ]
    return [
        sorted(spans, key=lambda span: (span[1], _KINDS.index(span[0])))
        for spans in spans_by_text
    ]
