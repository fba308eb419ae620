"""Token-level PII tagging with a skip-chain conditional random field (CRF).

A token is an alphanumeric run, any other single non-whitespace character, or a newline. Its features are its word
shape, the shapes and cue words in its context window, and whether it falls inside a rule-based match.

Skip edges link each capitalized word and each long number to its next mention in the same text, at any distance,
ignoring case and a trailing `s`. A name identified once by a title or greeting is therefore also recognized where
it appears without that context, and the cost stays linear in the number of mentions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import find, lengths_to_offsets, run_offsets
from wakeline.llm.personal_patterns import RULES, Span, find_pattern_spans
from wakeline.llm.skip_chain import TrainingBatch, MentionGroups, SkipChainCRF, fit

register_module_by_value(__name__)

LABELS = ("outside", "person", "address", "contact", "identifier")
"""`contact` covers email addresses and phone numbers; `identifier` covers account, card, passport and computer IDs."""

Example = tuple[str, Sequence[Span]]
"""A text and its annotated PII spans. Each span's kind is one of `LABELS`."""

# Lowercase words that often appear near PII. Words in the same class share weights.
CUE_WORDS = (
    "mr mrs ms dr prof sr sra mme",
    "miss sir professor doctor herr frau monsieur madame señor señora",
    "dear hi hello lieber liebe cher estimado",
    "regards sincerely wishes",
    "name author patient customer contact attn",
    "heiße appelle llamo",
    "written signed posted contributed reported",
    "said wrote",
    "street st road rd avenue ave lane drive boulevard terrace",
    "straße weg allee platz",
    "rue calle avenida",
    "tel phone mobile fax call telefon",
    "ssn security iban passport account licence tax",
    "born birth dob",
    "number no id",
    "com org net",
    "my her his",
    "the this that all there world",
    *"at box by dot is me on po was".split(),
)

WINDOW = 1 << 18
"""Number of characters or tokens processed per chunk. Does not affect results."""

_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_CONTEXT_RADIUS = 3
"""Number of context tokens available to features on each side of a token."""
_FEATURE_BITS = 17
_EXAMPLES_PER_BATCH = 64
_SIZE_BUCKETS = np.digitize(
    np.arange(24), [1, 2, 3, 4, 5, 6, 8, 9, 10, 12, 16, 20]
).astype(np.uint16)
_HASH_BASE = 0x01000193
"""Must be odd to be invertible modulo 2**32."""


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build character class and lowercase lookup tables. Code points above U+FFFF share the last entry."""
    characters = np.arange(1 << 16, dtype="<u4").view("<U1")
    is_blank = np.strings.isspace(characters) & (characters != "\n")
    conditions = [
        np.strings.isupper(characters),
        np.strings.isdigit(characters),
        np.strings.isalpha(characters),
        is_blank,
    ]
    classes = np.select(conditions, [_UPPER, _DIGIT, _LOWER, 0], _SIGN).astype(np.uint8)
    return classes, np.strings.lower(characters).astype("<U1").view("<u4").astype(
        np.uint16
    )


def _build_cue_tables() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted cue word hashes and their class IDs, which start after the ASCII range."""
    class_by_hash = {
        sum(ord(char) * _HASH_BASE**position for position, char in enumerate(word))
        % (1 << 32): class_id
        for class_id, words in enumerate(CUE_WORDS, 128)
        for word in words.split()
    }
    return np.array(sorted(class_by_hash), np.uint32), np.array(
        [class_by_hash[key] for key in sorted(class_by_hash)], np.uint8
    )


_CLASSES, _LOWERED = _build_character_tables()
_CUE_HASHES, _CUE_CLASSES = _build_cue_tables()


@dataclass(frozen=True)
class PersonalDataTagger:
    """A trained PII tagger whose model size is independent of the training set.

    Consecutive tokens with the same label form a span if at least one has a marginal probability >= `confidence`.
    """

    model: SkipChainCRF
    confidence: float = 0.85

    @classmethod
    def train(cls, examples: Sequence[Example]) -> PersonalDataTagger:
        """Train a tagger. Requires at least one example."""
        batches = []
        for start in range(0, len(examples), _EXAMPLES_PER_BATCH):
            texts, spans = zip(*examples[start : start + _EXAMPLES_PER_BATCH])
            tokens = _TokenSequence(texts, find_pattern_spans(texts))
            indices = np.arange(len(tokens.starts))
            features = np.stack(list(tokens.features(0, len(indices))))
            chain_edges = (indices[:-1], indices[1:])
            batches.append(
                TrainingBatch(
                    features, chain_edges, tokens.mentions, tokens.marked(spans, LABELS)
                )
            )
        return cls(fit(batches, 1 << _FEATURE_BITS, len(LABELS)))

    def spans(
        self,
        texts: Sequence[str],
        pattern_spans: Sequence[Sequence[Span]] | None = None,
    ) -> list[list[Span]]:
        """Return the PII spans in each text. Pass `pattern_spans` to reuse the output of `find_pattern_spans`."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not texts:
            return spans_by_text
        tokens = _TokenSequence(
            texts, find_pattern_spans(texts) if pattern_spans is None else pattern_spans
        )
        labels, is_confident = self._labels(tokens)
        bounds = run_offsets(labels)
        is_span = (labels[bounds[:-1]] > 0) & np.logical_or.reduceat(
            is_confident, bounds[:-1]
        )
        first_tokens = bounds[:-1][is_span]
        last_tokens = bounds[1:][is_span] - 1
        text_ids = tokens.owners(first_tokens)
        starts, ends = (
            offsets - tokens.text_offsets[text_ids]
            for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        )
        for text_id, label, start, end in zip(
            *(
                array.tolist()
                for array in (text_ids, labels[first_tokens], starts, ends)
            )
        ):
            spans_by_text[text_id].append((LABELS[label], start, end))
        return spans_by_text

    def _labels(self, tokens: _TokenSequence) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's most likely label and whether it meets the confidence threshold.

        Most tokens are clearly `outside`, so message passing runs only on the remaining candidates.
        """
        labels = np.zeros(len(tokens.starts), np.uint8)
        is_candidate = np.zeros(len(tokens.starts), bool)
        is_candidate[tokens.mentions.tokens] = True
        scores = []
        for start in range(0, len(labels), WINDOW):
            chunk = slice(start, min(start + WINDOW, len(labels)))
            emissions = self.model.emissions(tokens.features(chunk.start, chunk.stop))
            is_candidate[chunk] |= (
                ~self.model.are_outside(emissions) & ~tokens.is_line_end[chunk]
            )
            scores.append(emissions[is_candidate[chunk]])

        candidates = np.flatnonzero(is_candidate)
        emissions = np.concatenate(scores)
        mentions = tokens.mentions._replace(
            tokens=np.searchsorted(candidates, tokens.mentions.tokens)
        )
        adjacent = np.flatnonzero(np.diff(candidates) == 1)
        marginals = self.model.beliefs(
            emissions, (adjacent, adjacent + 1), mentions
        ).marginals()
        is_confident = ~is_candidate
        labels[candidates], is_confident[candidates] = (
            marginals.argmax(axis=1),
            marginals.max(axis=1) >= self.confidence,
        )
        return labels, is_confident


class _TokenSequence:
    """Multiple texts as one token sequence. Newline padding prevents context from leaking between texts."""

    def __init__(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> None:
        padding = "\n" * _CONTEXT_RADIUS
        joined = padding.join(texts) + padding
        self.text_offsets = lengths_to_offsets(
            [len(text) + len(padding) for text in texts]
        )
        split_points = {
            joined.find(" ", start) for start in range(WINDOW, len(joined), WINDOW)
        } - {-1}
        chunks = [
            _read(joined[start:end], start)
            for start, end in pairwise([0, *sorted(split_points), len(joined)])
        ]
        self.starts, self.ends, self._cues, self._shapes, stem_hashes = map(
            np.concatenate, zip(*chunks)
        )
        self.mentions = self._grouped(stem_hashes)
        self.is_line_end = self._cues == ord("\n")
        self._rules = self.marked(pattern_spans, [None, *(rule.kind for rule in RULES)])

    def marked(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str | None]
    ) -> np.ndarray:
        """Label each token with the index in `kinds` of the span that covers it, or 0 if there is none."""
        labels = np.zeros(len(self.starts), np.uint8)
        for offset, text_spans in zip(self.text_offsets, spans):
            for kind, start, end in text_spans:
                token_start = self.ends.searchsorted(offset + start, "right")
                token_end = self.starts.searchsorted(offset + end)
                labels[token_start:token_end] = kinds.index(kind)
        return labels

    def owners(self, tokens: np.ndarray) -> np.ndarray:
        """Map token indices to the indices of their source texts."""
        return np.searchsorted(self.text_offsets, self.starts[tokens], "right") - 1

    def _grouped(self, stem_hashes: np.ndarray) -> MentionGroups:
        """Group tokens by text and stem hash, dropping singleton groups."""
        linkable = np.flatnonzero(stem_hashes)
        keys = self.owners(linkable) << 32 | stem_hashes[linkable]
        order = np.argsort(keys, kind="stable")
        sizes = np.diff(run_offsets(keys[order]))
        return MentionGroups(
            linkable[order[np.repeat(sizes > 1, sizes)]],
            lengths_to_offsets(sizes[sizes > 1]),
        )

    def features(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield one array of hashed feature indices per feature template for the tokens in `[start, end)`."""
        context_indices = np.arange(start - _CONTEXT_RADIUS, end + _CONTEXT_RADIUS)
        cue, shape, rule = (
            {
                offset: padded[_CONTEXT_RADIUS + offset :][: end - start]
                for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
            }
            for array in (self._cues, self._shapes, self._rules)
            for padded in [array.take(context_indices, mode="wrap").astype(np.uint32)]
        )
        cue_shape = {offset: cue[offset] << 8 | shape[offset] & 0xFF for offset in cue}
        raw_features = (
            cue_shape[0] & _UPPER,
            cue_shape[0] << 8 | rule[0],
            shape[0] << 8 | rule[0],
            rule[-1] << 8 | rule[0] << 4 | rule[1],
            shape[-1] << 20 | cue[0] << 12 | shape[1],
            (cue_shape[-1] << 16 | cue_shape[1]) * _HASH_BASE + cue_shape[0],
            *(shape[offset] << 16 | shape[0] for offset in (-1, 1)),
            *(
                shape[2 * offset] << 20 | cue[offset] << 12 | shape[0]
                for offset in (-1, 1)
            ),
            *(cue_shape[offset] << 16 | cue_shape[0] for offset in (-1, 1)),
            *(
                (cue[2 * offset] << 16 | cue_shape[offset]) * _HASH_BASE + cue_shape[0]
                for offset in (-1, 1)
            ),
            cue[-2] << 16 | cue[-1] << 8 | cue_shape[0] & _UPPER,
            (cue[-3] << 24 | cue[-2] << 16 | cue_shape[-1]) * _HASH_BASE + cue_shape[0],
            *(cue[offset] << 16 | cue_shape[0] for offset in (-3, -2, 3)),
        )
        for template_id, values in enumerate(raw_features):
            # Odd multipliers from MurmurHash3.
            mixed = (
                values + np.uint32(template_id * 0x9E3779B1 & 0xFFFFFFFF)
            ) * np.uint32(0x85EBCA6B)
            yield ((mixed ^ mixed >> 15) * np.uint32(0xC2B2AE35)) >> (
                32 - _FEATURE_BITS
            )


def _read(text: str, base_offset: int) -> tuple[np.ndarray, ...]:
    """Tokenize `text` into starts, ends, cues (ASCII symbol or cue class), shapes and stem hashes (0 if unlinkable)."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
    classes = _CLASSES.take(code_points, mode="clip")
    lowered = _LOWERED.take(code_points, mode="clip")
    is_alphanumeric = classes & (_LOWER | _UPPER | _DIGIT) > 0
    continues_token = np.zeros(len(code_points) + 1, bool)
    continues_token[1:-1] = is_alphanumeric[1:] & is_alphanumeric[:-1]
    starts = np.flatnonzero((classes > 0) & ~continues_token[:-1])
    ends = np.flatnonzero((classes > 0) & ~continues_token[1:]) + 1

    powers, inverse_powers = (
        np.cumprod(
            np.full(len(code_points), pow(_HASH_BASE, n, 1 << 32), np.uint32),
            dtype="u4",
        )
        for n in (1, -1)
    )
    prefix_hashes = np.append(
        np.uint32(0), np.cumsum(lowered * powers, dtype=np.uint32)
    )
    token_hashes = (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers[
        starts
    ]

    first_class = classes[starts]
    class_mask = np.bitwise_or.reduceat(classes, starts)
    lengths = ends - starts
    adjoins_previous = (
        (starts > 0)
        & (classes[starts - 1] > 0)
        & (code_points[starts - 1] != ord("\n"))
        & (token_hashes != ord("\n"))
    )
    length_buckets = np.where(
        class_mask & _DIGIT, _SIZE_BUCKETS.take(lengths, mode="clip"), 0
    )
    shapes = (
        length_buckets << 8
        | (lengths == 1).view(np.uint8) << 6
        | class_mask << 2
        | first_class & _UPPER
        | adjoins_previous
    )
    cue_indices, is_cue = find(token_hashes, _CUE_HASHES)
    cues = np.where(
        is_cue,
        _CUE_CLASSES[cue_indices],
        np.where(class_mask == _SIGN, np.minimum(token_hashes, 127), 0),
    ).astype(np.uint8)

    linkable = np.flatnonzero(
        (first_class == _UPPER) & (lengths >= 3) & ~is_cue
        | (class_mask & _DIGIT > 0) & (lengths >= 4)
    )
    stem_hashes = np.zeros_like(token_hashes)
    stem_ends = ends[linkable] - (lowered[ends[linkable] - 1] == ord("s"))
    stem_hashes[linkable] = (
        prefix_hashes[stem_ends] - prefix_hashes[starts[linkable]]
    ) * inverse_powers[starts[linkable]]
    return base_offset + starts, base_offset + ends, cues, shapes, stem_hashes
