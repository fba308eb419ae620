"""Word shingling and signature generation for exact set-similarity joins.

Shingles are stored as 64-bit hashes. For two texts of a million words each, the probability of any hash
collision is below one in ten million.

Signatures follow the pigeonhole argument of Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity
Joins" (2006). Sets that meet the threshold differ in at most `leeway` shingles. Partition the hash range
and compute one signature per partition of each set: two similar sets then differ in at most `leeway`
signatures, so they must share one of their `leeway + 1` rarest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import ArrowColumn, run_offsets, mix_hash64, split_words

register_module_by_value(__name__)

_PARTS_PER_ALLOWED_DIFFERENCE = Fraction(4, 3)
"""Extra partitions let a set skip its most frequent signatures, such as those from boilerplate."""


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard index of their `shingle_words`-word shingles is at least `threshold`."""

    shingle_words: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs that meet the threshold, using exact arithmetic."""
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def leeway(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum number of shingles by which a set of this `size` can differ from a similar set."""
        return (
            size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def sets(self, texts: ArrowColumn) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text.

        A text with fewer than `shingle_words` words produces one shingle, or none if it has no words.
        """
        vocabulary, word_ids, offsets = split_words(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        ).view(np.int64)[word_ids]
        shingles = _hash_shingles(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in pairwise(offsets.tolist()):
            if end - start < self.shingle_words:
                shingle_sets.append(
                    _hash_shingles(word_hashes[start:end], max(end - start, 1))
                )
            else:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_shingles[run_offsets(sorted_shingles)[:-1]])
        return shingle_sets

    def signatures(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield signature families. Similar sets share one of the `leeway + 1` rarest signatures in some family.

        The number of partitions doubles with each size class of the smaller set in a pair, so a set gets one
        family for each size class that it or a smaller match can belong to.
        """
        size = len(shingles)
        if not size:
            return
        min_match_size = -(
            -size * self.threshold.numerator // self.threshold.denominator
        )
        hash_prefixes = (shingles >> 34) + (1 << 29)
        for size_class in range(min_match_size.bit_length(), size.bit_length() + 1):
            max_difference = self.leeway((1 << size_class) - 1)
            n_partitions = (
                max_difference
                * _PARTS_PER_ALLOWED_DIFFERENCE.numerator
                // _PARTS_PER_ALLOWED_DIFFERENCE.denominator
                + 1
            )
            partition_starts = run_offsets(hash_prefixes * n_partitions >> 30)[:-1]
            yield np.add.reduceat(shingles, partition_starts) + size_class
            # Similar sets that agree only on empty partitions both have this few non-empty ones, so use prefix filtering.
            if len(partition_starts) <= self.leeway(size):
                yield shingles[: self.leeway(size) + 1]


def _hash_shingles(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of `length` consecutive word hashes."""
    n_shingles = max(len(word_hashes) - length + 1, 0)
    hashes = np.zeros(n_shingles, np.int64)
    for offset in range(length):
        # The multiplier of Knuth's 64-bit linear congruential generator.
        hashes *= 6364136223846793005
        hashes += word_hashes[offset : offset + n_shingles]
    return mix_hash64(hashes)
