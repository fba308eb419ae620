"""BIO (begin, inside, outside) tagging of secrets with a conditional random field.

A token is a run of letters and digits, or any other single non-whitespace character. A newline is also
a token. A token's features are its shape and prefix, those of its neighbours, the shape of the
whitespace-delimited *chunk* that contains it, and how closely its file resembles source code.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import lengths_to_offsets
from wakeline.llm.crf import LinearChainCRF, fit, viterbi

register_module_by_value(__name__)

Span = tuple[int, int]
"""A half-open range [start, end) of code point offsets."""
Example = tuple[str, Sequence[Span]]
"""A text with the spans of its secrets."""

OUTSIDE, BEGIN, INSIDE = range(3)

WINDOW = 1 << 18
"""Number of characters or tokens processed at a time. Does not affect results."""

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _NOT_ASCII, _SIGN = (1 << bit for bit in range(6))
_ALPHANUMERIC = _LOWER | _UPPER | _DIGIT
_FEATURE_BITS = 16
_TOKENS_PER_CHAIN = 64
"""Training examples are split into chains of this length and processed as one vectorized batch."""
_CONTEXT_RADIUS = 4
"""Maximum distance, in tokens, of the context a feature can use."""


def _build_character_classes() -> np.ndarray:
    """Build the class bitmask table for ASCII, plus a final entry for non-ASCII. Whitespace has no bits set."""
    classes = np.full(129, _SIGN, np.uint8)
    for characters, bits in (
        (" \t\r\v\f", 0),
        (string.ascii_lowercase, _LOWER | _NOT_HEX),
        (string.ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
        (string.digits, _DIGIT),
        ("\x80", _LOWER | _NOT_HEX | _NOT_ASCII),
    ):
        classes[list(map(ord, characters))] = bits
    return classes


_CHARACTER_CLASSES = _build_character_classes()
_SIZE_BUCKETS = np.digitize(
    np.arange(65), [1, 2, 3, 4, 6, 8, 12, 16, 20, 24, 32, 48, 64]
).astype(np.uint32)


@dataclass(frozen=True)
class SecretTagger:
    """A trained secret tagger. The model size is independent of the training set."""

    model: LinearChainCRF

    @classmethod
    def train(cls, examples: Sequence[Example]) -> SecretTagger:
        """Fit a tagger. Requires at least one example."""
        tokens = _TokenSequence([text for text, _ in examples])
        tags = np.full(len(tokens.starts), OUTSIDE)
        for text_offset, (_, spans) in zip(tokens.text_offsets, examples):
            for start, end in spans:
                start_token = np.searchsorted(tokens.ends, text_offset + start, "right")
                end_token = np.searchsorted(tokens.starts, text_offset + end)
                tags[start_token:end_token], tags[start_token] = INSIDE, BEGIN
        chains = np.resize(
            np.arange(len(tags)),
            (-(-len(tags) // _TOKENS_PER_CHAIN), _TOKENS_PER_CHAIN),
        ).T
        features = np.stack(
            [feature_ids[chains] for feature_ids in tokens.features(0, len(tags))]
        )
        return cls(fit(features, tags[chains], 1 << _FEATURE_BITS, n_tags=3))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted secret spans for each text. Texts are tagged independently."""
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not texts:
            return spans_by_text
        tokens = _TokenSequence(texts)
        windows = pairwise([*range(0, len(tokens.starts), WINDOW), len(tokens.starts)])
        emissions = np.concatenate(
            [self.model.emissions(tokens.features(*window)) for window in windows]
        )
        emissions[tokens.is_line_end, BEGIN:] = -np.inf
        tags = viterbi(emissions, self.model.transitions)

        is_span_start = (tags == BEGIN) | (tags == INSIDE) & (
            np.roll(tags, 1) == OUTSIDE
        )
        is_span_end = (tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)
        for start, end in zip(
            tokens.starts[is_span_start].tolist(), tokens.ends[is_span_end].tolist()
        ):
            text_index = np.searchsorted(tokens.text_offsets, start, "right") - 1
            text_offset = int(tokens.text_offsets[text_index])
            spans_by_text[text_index].append((start - text_offset, end - text_offset))
        return spans_by_text


class _TokenSequence:
    """The concatenated tokens of several texts. Newline padding keeps features from crossing text boundaries."""

    def __init__(self, texts: Sequence[str]) -> None:
        padding = "\n" * _CONTEXT_RADIUS
        joined = padding.join(texts) + padding
        self.text_offsets = lengths_to_offsets(
            [len(text) + len(padding) for text in texts]
        )
        boundaries = {
            joined.find(" ", start) + 1 for start in range(WINDOW, len(joined), WINDOW)
        } | {0, len(joined)}
        segments = [
            _TextSegment(joined[start:end]).traits(start)
            for start, end in pairwise(sorted(boundaries))
        ]
        self.starts, self.ends, *self._own = map(np.concatenate, zip(*segments))
        shape, word, *_ = self._own
        self.is_line_end = (word == ord("\n")) & (shape >> 8 == _SIGN)
        self._file_kinds = self._file_kind(shape >> 8, word)

    def features(self, start: int, end: int) -> Iterator[np.ndarray]:
        """Yield one array per feature template for tokens in [start, end), hashed into a fixed range."""
        for template, values in enumerate(
            self._traits(np.arange(start - _CONTEXT_RADIUS, end + _CONTEXT_RADIUS))
        ):
            # Odd multipliers from MurmurHash3.
            hashes = (
                values[_CONTEXT_RADIUS:-_CONTEXT_RADIUS]
                + np.uint32(template * 0x01000193)
            ) * np.uint32(0x85EBCA6B)
            yield ((hashes ^ hashes >> 15) * np.uint32(0xC2B2AE35)) >> (
                32 - _FEATURE_BITS
            )

    def _traits(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        shape, word, coarse_shape, chunk_shape = (
            values.take(tokens, mode="wrap") for values in self._own
        )
        is_adjacent = coarse_shape & 1
        yield from (
            shape,
            word,
            coarse_shape,
            shape & 0xF,
            chunk_shape,
            chunk_shape << 17 | coarse_shape,
        )
        yield np.roll(shape, 1) << 1 | is_adjacent
        yield np.roll(shape << 1 | is_adjacent, -1)
        yield np.roll(coarse_shape, 1) << 16 | np.roll(coarse_shape, -1)
        yield from (
            np.roll(word, distance) for distance in (-2, -1, 1, 2, 3, _CONTEXT_RADIUS)
        )
        yield self._file_kinds.take(tokens, mode="wrap") << 8 | shape >> 8

    def _file_kind(self, classes: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return file-level bit flags for each token: high symbol ratio, high digit ratio, and contains `=`."""
        boundaries = np.searchsorted(self.starts, self.text_offsets)

        def mean_per_file(mask: np.ndarray) -> np.ndarray:
            return np.add.reduceat(mask, boundaries[:-1], dtype=np.int64) / np.diff(
                boundaries
            )

        symbol_ratio = mean_per_file((classes == _SIGN) & ~self.is_line_end)
        digit_ratio = mean_per_file(classes & _DIGIT > 0)
        flags = (
            4 * (symbol_ratio > 0.3)
            + 2 * (digit_ratio > 0.1)
            + (mean_per_file(word == ord("=")) > 0)
        )
        return np.repeat(flags.astype(np.uint32), np.diff(boundaries))


class _TextSegment:
    """A text segment that ends in whitespace, so no token or chunk crosses its boundary."""

    def __init__(self, text: str) -> None:
        self._codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self._classes = _CHARACTER_CLASSES.take(self._codes, mode="clip")
        is_alphanumeric = self._classes & _ALPHANUMERIC > 0
        self._continues = is_alphanumeric & np.roll(is_alphanumeric, 1)
        self.starts = np.flatnonzero((self._classes > 0) & ~self._continues)
        self.ends = (
            np.flatnonzero((self._classes > 0) & ~np.roll(self._continues, -1)) + 1
        )

    def traits(self, offset: int) -> tuple[np.ndarray, ...]:
        """Return each token's start and end (shifted by `offset`), shape, prefix, coarse shape and chunk shape."""
        lengths = self.ends - self.starts
        is_line_end = self._codes[self.starts] == ord("\n")
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.uint32)
        is_class_change = self._continues & (
            (self._classes ^ np.roll(self._classes, 1)) & _ALPHANUMERIC > 0
        )
        n_changes = np.bincount(
            np.searchsorted(self.ends, np.flatnonzero(is_class_change), "right"),
            minlength=len(lengths),
        )
        shape = (
            classes << 8
            | _bucketize_counts(lengths) << 4
            | _bucketize_counts(n_changes)
        )
        word = self._first_letters(lengths)
        is_adjacent = (
            (self.starts == np.roll(self.ends, 1))
            & ~is_line_end
            & ~np.roll(is_line_end, 1)
        )
        coarse_shape = np.where(classes == _SIGN, word << 8, classes) << 1 | is_adjacent
        chunk_shape = self._chunk_shape(classes, n_changes, is_adjacent)
        return (
            offset + self.starts,
            offset + self.ends,
            shape,
            word,
            coarse_shape,
            chunk_shape,
        )

    def _first_letters(self, lengths: np.ndarray) -> np.ndarray:
        """Pack each token's lowercased prefix of up to four characters into one integer."""
        lowercased = (
            self._codes.astype(np.uint8) | (self._classes & _UPPER) << 4
        ).tobytes() + bytes(3)
        prefixes = np.ndarray(len(self._codes), "<u4", lowercased, strides=(1,))[
            self.starts
        ]
        return prefixes & np.array(
            [0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32
        ).take(lengths, mode="clip")

    def _chunk_shape(
        self, classes: np.ndarray, n_changes: np.ndarray, is_adjacent: np.ndarray
    ) -> np.ndarray:
        boundaries = np.append(np.flatnonzero(~is_adjacent), len(classes))
        lengths = self.ends[boundaries[1:] - 1] - self.starts[boundaries[:-1]]
        chunk_changes = np.diff(lengths_to_offsets(n_changes)[boundaries])
        shapes = (
            np.bitwise_or.reduceat(classes, boundaries[:-1]) << 8
            | _bucketize_counts(lengths) // 2 << 4
            | _bucketize_counts(chunk_changes) // 2
        )
        return np.repeat(shapes, np.diff(boundaries))


def _bucketize_counts(counts: np.ndarray) -> np.ndarray:
    """Map counts to coarse bucket indices below 16."""
    return _SIZE_BUCKETS.take(counts, mode="clip")
