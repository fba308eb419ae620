"""Suffix sorting by bucket-pointer refinement, for one task's partition of a corpus.

See Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007). Suffixes
are bucketed by their first eight bytes, and each points to its bucket. A bucket is refined by
sorting its suffixes on the pointers at a fixed offset ahead. Pointers are updated in place, so
each refinement benefits from the earlier ones.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import run_offsets

register_module_by_value(__name__)

GRAM_BYTES = 8
WAVE_SUFFIXES = 1 << 14
"""Approximate number of suffixes per vectorized batch of bucket refinement."""


def grams(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each position as an order-preserving integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(GRAM_BYTES, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def rank_prefixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Dense-rank the substrings of `length` bytes at `starts`. Requires distinct `starts` and `length` >= 8."""
    keys = grams(data)
    is_target = np.zeros(len(data), bool)
    is_target[starts] = True
    suffixes = _SuffixArray(keys, is_target, length).sort()
    suffixes = suffixes[is_target[suffixes]]

    is_new_prefix = np.zeros(len(suffixes), bool)
    for offset in gram_offsets(length):
        is_new_prefix[1:] |= np.diff(keys[suffixes + offset]) != 0
    rank_by_position = np.empty(len(data), np.int64)
    rank_by_position[suffixes] = np.cumsum(is_new_prefix)
    return rank_by_position[starts]


def gram_offsets(length: int) -> list[int]:
    """Return the start offsets of the grams that together cover exactly `length` bytes."""
    return [*range(0, length - GRAM_BYTES, GRAM_BYTES), length - GRAM_BYTES]


class _SuffixArray:
    """A suffix array refined until the suffixes marked by `is_target` are sorted on at least `depth` bytes.

    A bucket is a contiguous range of slots in the array, identified by its first slot.
    """

    def __init__(self, keys: np.ndarray, is_target: np.ndarray, depth: int) -> None:
        self._keys = keys
        self._wanted = is_target
        self._depth = depth
        self._suffixes = np.arange(len(keys))
        self._pointers = np.full(len(keys) + depth, -1)

    def sort(self) -> np.ndarray:
        slots = self._split(np.arange(len(self._keys)), self._keys)
        batch_offsets = run_offsets(
            self._pointers[self._suffixes[slots]] // WAVE_SUFFIXES
        )
        for start, end in pairwise(batch_offsets):
            self._refine(slots[start:end], GRAM_BYTES)
        return self._suffixes

    def _refine(self, slots: np.ndarray, offset: int) -> None:
        """Refine the buckets in `slots`. The suffixes in each bucket share a prefix of `offset` bytes."""
        if len(slots) and offset < self._depth:
            suffixes = self._suffixes[slots]
            keys = (
                self._pointers[suffixes] * len(self._pointers)
                + self._pointers[suffixes + offset]
            )
            self._refine(self._split(slots, keys), offset + GRAM_BYTES)

    def _split(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort `slots` into one bucket per key and return the slots of buckets with multiple target suffixes."""
        order = np.argsort(keys)
        suffixes = self._suffixes[slots] = self._suffixes[slots[order]]
        bucket_offsets = run_offsets(keys[order])
        starts = bucket_offsets[:-1]
        sizes = np.diff(bucket_offsets)
        self._pointers[suffixes] = np.repeat(slots[starts], sizes)
        needs_refinement = (
            np.add.reduceat(self._wanted[suffixes], starts, dtype=np.int64) > 1
        )
        return slots[np.repeat(needs_refinement, sizes)]
