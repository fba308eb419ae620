"""Detection and redaction of personal data (PII).

A skip-chain conditional random field labels every token (see `personal_tagger`), so it also detects names, addresses
and numbers that no regex covers. Matches from four fixed regex rules are always reported as well, which guarantees
baseline recall regardless of training.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import text_slices
from wakeline.llm.personal_examples import generate_training_examples
from wakeline.llm.personal_patterns import RULES, Span, find_pattern_spans
from wakeline.llm.personal_tagger import LABELS, PersonalDataTagger
from wakeline.llm.resources import limit_batch_bytes

register_module_by_value(__name__)

PATTERN_KINDS = tuple(rule.kind for rule in RULES)

_KINDS = (*PATTERN_KINDS, *LABELS)
_PATTERN_TO_LABEL = {
    "email": "contact",
    "ip": "identifier",
    "card": "identifier",
    "phone": "contact",
}
_EXCERPT_CHARACTERS = 160
_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


def train_tagger(
    docs: DataFrame, n_examples: int = 4000, seed: int = 0
) -> PersonalDataTagger:
    """Train a tagger on an unlabelled corpus, using one short excerpt from each of up to `n_examples` texts.

    Regex matches in the excerpts serve as weak labels, and `generate_training_examples` adds other kinds. Names
    already in the excerpts stay unlabelled, which makes the tagger conservative. Sampling uses a hash of the text,
    so it is independent of row order. Null texts are skipped; if there is no text at all, only synthetic data is
    used. If you have labelled data, call `PersonalDataTagger.train` instead.
    """
    candidates = docs.select("text", xxhash64(lit(seed), "text").alias("draw")).dropna()
    # Downsample first, or every task of a large scan would return a full-size sample.
    candidates = candidates.where(
        xxhash64("draw") % max(docs.count() // (4 * n_examples), 1) == 0
    )
    start = (
        pmod("draw", greatest(length("text") - _EXCERPT_CHARACTERS, lit(1))).cast("int")
        + 1
    )
    sample = candidates.select(
        "draw",
        make_valid_utf8(substring("text", start, _EXCERPT_CHARACTERS)).alias("excerpt"),
    )
    texts = [
        row.excerpt
        for row in sample.distinct().orderBy("draw", "excerpt").take(n_examples)
    ]
    labelled_spans = [
        [(_PATTERN_TO_LABEL[kind], *bounds) for kind, *bounds in spans]
        for spans in find_pattern_spans(texts)
    ]
    return PersonalDataTagger.train(
        generate_training_examples(list(zip(texts, labelled_spans)), n_examples, seed)
    )


def find_personal_data(docs: DataFrame, tagger: PersonalDataTagger) -> DataFrame:
    """Add a `personal_data` column with the spans detected in each row's full `text`.

    Each span has a `kind`, a `start` and an exclusive `end`, in code points. Spans are sorted by start and then by
    kind: `email`, `ip`, `card` and `phone` from the regex rules, then `person`, `address`, `contact` and `identifier`
    for additional spans from the tagger. Spans of different kinds may overlap.

    Null or empty text has no spans. Texts of any length are tagged in full, using about ten times their size in
    memory. Rows are processed independently, without a shuffle: duplicates are preserved, and empty input produces
    empty output. An existing `personal_data` column is overwritten, and all others pass through.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        batches = (
            texts[batch_slice].fill_null("").to_pylist()
            for batch_slice in text_slices(texts)
        )
        return pa.array(
            [spans for batch in batches for spans in _detect_spans(batch, tagger)],
            pa.list_(_SPAN_TYPE),
        )

    return docs.withColumn("personal_data", detect_spans_udf(make_valid_utf8("text")))


def redact(tagged_docs: DataFrame) -> DataFrame:
    """Replace each `personal_data` span in `text` with `[kind]`. Overlapping spans merge and use the first kind.

    Null text stays null. The `personal_data` column is dropped, and all others pass through.
    """

    @arrow_udf("STRING")
    def redact_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    return tagged_docs.withColumn(
        "text", redact_udf(make_valid_utf8("text"), "personal_data")
    ).drop("personal_data")


def _detect_spans(texts: list[str], tagger: PersonalDataTagger) -> list[list[Span]]:
    matches = find_pattern_spans(texts)
    return [
        _merge_spans(pattern_spans, tagger_spans)
        for pattern_spans, tagger_spans in zip(matches, tagger.spans(texts, matches))
    ]


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    """Merge both lists in sorted order, dropping tagger spans contained in a pattern span."""
    spans, covered_until = [], 0
    for kind, start, end in sorted(
        pattern_spans + tagger_spans, key=lambda span: (span[1], _KINDS.index(span[0]))
    ):
        if kind in PATTERN_KINDS:
            covered_until = max(covered_until, end)
        if kind in PATTERN_KINDS or end > covered_until:
            spans.append((kind, start, end))
    return spans


def _redact_text(text: str | None, spans: list[dict]) -> str | None:
    parts, pos = [], 0
    for span in spans:
        if span["start"] >= pos:
            parts += [text[pos : span["start"]], f"[{span['kind']}]"]
        pos = max(pos, span["end"])
    return "".join(parts) + text[pos:] if spans else text
