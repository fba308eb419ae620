"""License notice detection using a positional index of each template's rarest words.

1. Template words are weighted by their inverse document frequency (IDF) in the corpus, and the
   index records their positions in each template.
2. For each template whose keywords all occur in a document, the rarest template words present become *anchors*.
   Enough are selected that a match with fewer than two of them could not reach the minimum score.
3. Each anchor's postings give the possible start offsets of the template. An offset becomes a candidate
   if at least two anchors agree on it.
4. A candidate is accepted if its window contains every key phrase and enough of the template's weight.

The index is about the size of the templates and is embedded in the query plan. After the document frequency pass,
the scan is a single projection of Spark expressions, with no join or shuffle.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from wakeline.llm.license_templates import TEMPLATES, Template

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
"""Matches a word after A-Z are lowercased: a run of digits, a-z and non-ASCII characters."""

_SLACK_WORDS = 4
"""Number of words by which a reworded notice may extend past either end of its template."""

_TEMPLATE_ENTRIES_SCHEMA = """ARRAY<STRUCT<label: STRING, is_name: BOOLEAN, length: INT, slack: INT, phrases: ARRAY<STRING>,
    key_words: ARRAY<STRING>, weights: ARRAY<STRUCT<word: STRING, share: DOUBLE, places: ARRAY<INT>>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.6,
) -> DataFrame:
    """Add `n_words` and the license `notices` found in each row's full `text`, sorted by start offset.

    Each notice has a `label`, its template's zero-based `start` word offset, an `is_name` flag for name-only
    matches, and a `score`: the fraction of the template's IDF weight that matched, at least `min_score`.

    Null texts are treated as empty and have no notices, long texts are not truncated, and empty input produces an
    empty result. Rows are scanned independently of their ids, and duplicate rows each count towards the IDF.
    Existing `n_words` and `notices` columns are replaced.
    """
    if not templates or not all(
        _tokenize_string(template.text) for template in templates
    ):
        raise ValueError("a scan needs templates, each with at least one word")
    tokenized = docs.select(
        struct("*").alias("doc"), tokenize_column(col("text")).alias("words")
    )
    template_texts = [
        text
        for template in templates
        for text in (template.text, *template.key_phrases)
    ]
    vocabulary = sorted(set(_tokenize_string(" ".join(template_texts))))
    n_rows, frequencies = _document_frequencies(tokenized, vocabulary)
    index = _typed_literal(
        [_entry(template, n_rows, frequencies) for template in templates],
        _TEMPLATE_ENTRIES_SCHEMA,
    )

    def find_notices(doc_terms: Column) -> Column:
        candidates = F.filter(
            index,
            lambda entry: forall(
                entry["key_words"], lambda word: array_contains(doc_terms, word)
            ),
        )
        return flatten(
            transform(
                candidates,
                lambda entry: _match_template(entry, words, doc_terms, min_score),
            )
        )

    words = col("words")
    notices = _bind_once(
        array_intersect(words, _typed_literal(vocabulary, "ARRAY<STRING>")),
        find_notices,
    )
    accepted = sort_array(
        F.filter(notices, lambda notice: notice["score"] >= min_score)
    )
    annotated_doc = (
        col("doc")
        .withField("n_words", size(words).cast("bigint"))
        .withField("notices", accepted)
    )
    return tokenized.select(annotated_doc.alias("doc")).select("doc.*")


def tokenize_column(text: Column) -> Column:
    """Split a text column into words, lowercasing only A-Z."""
    lowercased = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _tokenize_string(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _document_frequencies(
    tokenized: DataFrame, vocabulary: list[str]
) -> tuple[int, Counter[str]]:
    """Return the row count and each `vocabulary` word's document frequency. An empty-string sentinel counts rows."""
    doc_terms = array_append(
        array_intersect("words", _typed_literal(vocabulary, "ARRAY<STRING>")), ""
    )
    frequencies = Counter(
        dict(
            tokenized.select(explode(doc_terms).alias("word"))
            .groupBy("word")
            .count()
            .collect()
        )
    )
    return frequencies.pop("", 0), frequencies


def _entry(template: Template, n_rows: int, frequencies: Counter[str]) -> dict:
    """Build the index entry for a template, with words sorted by ascending document frequency."""
    words = _tokenize_string(template.text)
    phrases = [
        _tokenize_string(text) for text in template.key_phrases or [template.text]
    ]
    idf = {word: 1 + math.log((1 + n_rows) / (1 + frequencies[word])) for word in words}
    positions = {
        word: [pos for pos, token in enumerate(words) if token == word] for word in idf
    }
    return {
        "label": template.label,
        "is_name": not template.key_phrases,
        "length": len(words),
        "slack": _SLACK_WORDS if template.key_phrases else 0,
        "phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "key_words": sorted(
            dict.fromkeys(chain(*phrases)), key=frequencies.__getitem__
        ),
        "weights": [
            {
                "word": word,
                "share": idf[word] / sum(idf.values()),
                "places": positions[word],
            }
            for word in sorted(idf, key=frequencies.__getitem__)
        ],
    }


def _match_template(
    entry: Column, words: Column, doc_terms: Column, min_score: float
) -> Column:
    """Return a template's scored candidate notices in `words`. `doc_terms` holds the vocabulary words present."""

    def select_anchors(matched: Column) -> Column:
        def is_anchor(_: Column, index: Column) -> Column:
            return (
                F.round(
                    matched[0]["share"]
                    + _sum_weights(F.slice(matched, index + 1, size(matched))),
                    6,
                )
                >= min_score
            )

        return F.filter(matched, is_anchor)

    def find_candidate_starts(anchors: Column) -> Column:
        def get_start_offsets(word: Column, index: Column) -> Column:
            posting = get(
                anchors, array_position(anchors["word"], word).cast("int") - 1
            )
            return transform(posting["places"], lambda pos: index - pos)

        def has_enough_anchors(start: Column) -> Column:
            def is_aligned(anchor: Column) -> Column:
                return exists(
                    anchor["places"],
                    lambda pos: get(words, start + pos) == anchor["word"],
                )

            return size(F.filter(anchors, is_aligned)) >= least(size(anchors), lit(2))

        return F.filter(
            array_distinct(flatten(array_compact(transform(words, get_start_offsets)))),
            has_enough_anchors,
        )

    anchors = _bind_once(
        F.filter(
            entry["weights"], lambda term: array_contains(doc_terms, term["word"])
        ),
        select_anchors,
    )
    return transform(
        _bind_once(anchors, find_candidate_starts),
        lambda start: _score_candidate(words, start, entry),
    )


def _score_candidate(words: Column, start: Column, entry: Column) -> Column:
    """Score a candidate and return it as a notice struct. The score is null if a key phrase is missing."""
    window_start = greatest(start - entry["slack"], lit(0))
    window_words = F.slice(
        words, window_start + 1, start + entry["length"] + entry["slack"] - window_start
    )
    passage = concat(lit(" "), array_join(window_words, " "), lit(" "))

    def score_passage(text: Column) -> Column:
        matched = F.filter(
            entry["weights"],
            lambda term: text.contains(concat(lit(" "), term["word"], lit(" "))),
        )
        return when(
            forall(entry["phrases"], lambda phrase: text.contains(phrase)),
            F.round(_sum_weights(matched), 6),
        )

    score = _bind_once(passage, score_passage)
    fields = {
        "start": start,
        "label": entry["label"],
        "is_name": entry["is_name"],
        "score": score,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _sum_weights(weights: Column) -> Column:
    return aggregate(weights, lit(0.0), lambda acc, term: acc + term["share"])


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
