"""Enhanced suffix arrays over integer sequences, built with vectorized operations.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004). All operations
take O(n) memory and O(n log n) or O(n log^2 n) time, even on highly repetitive input.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import run_offsets

register_module_by_value(__name__)

_COMPARISONS_PER_BATCH = 1 << 20


class SuffixArray(NamedTuple):
    """The suffixes of a sequence in sorted order."""

    starts: np.ndarray
    """The start position of the suffix at each rank."""
    ranks: np.ndarray
    """The rank of the suffix at each position: the inverse suffix array."""
    lcp: np.ndarray
    """The longest common prefix (LCP) length between the suffix at each rank and its predecessor."""

    @classmethod
    def of(cls, symbols: np.ndarray) -> SuffixArray:
        """Build the suffix array of `symbols`, which must be non-negative and end with a unique sentinel."""
        starts, ranks = _sort_by_prefix_doubling(symbols)
        return cls(starts, ranks, _compute_lcp_array(symbols, starts, ranks))

    def splits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split every non-root LCP interval at its child boundaries. Return the ranks `low`, `boundary` and `high`.

        The interval has depth `lcp[boundary]`. One child covers [low, boundary), and its later siblings cover
        [boundary, high). Any two suffixes in it with exactly that LCP length are separated by exactly one split.
        """
        boundaries = np.flatnonzero(self.lcp)
        last_rank = len(self.lcp) - 1
        lows = last_rank - find_next_below(
            self.lcp[::-1], last_rank - boundaries, self.lcp[boundaries] + 1
        )
        return (
            lows,
            boundaries,
            find_next_below(self.lcp, boundaries, self.lcp[boundaries]),
        )


def compute_match_lengths(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    step: int = 1,
) -> np.ndarray:
    """Return the match length of each pair of distinct positions, scanning forwards or backwards up to a sentinel."""
    lengths, active_pairs, width = (
        np.zeros(len(left_starts), np.int64),
        np.arange(len(left_starts)),
        1,
    )
    while len(active_pairs):
        offsets = step * (lengths[active_pairs, None] + np.arange(width))
        left_symbols, right_symbols = (
            symbols.take(starts[active_pairs, None] + offsets, mode="wrap")
            for starts in (left_starts, right_starts)
        )
        mismatches = left_symbols != right_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active_pairs] += np.where(
            has_mismatch, mismatches.argmax(axis=1), width
        )
        active_pairs = active_pairs[~has_mismatch]
        width = max(
            min(2 * width, _COMPARISONS_PER_BATCH // (len(active_pairs) + 1)), 1
        )
    return lengths


def find_next_below(
    values: np.ndarray, positions: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """For each position, return the next index with a value below its positive threshold, or `len(values)` if none.

    All queries ascend a segment tree of minima until a node contains such a value, then descend to its leaf.
    """
    level = values
    queries = np.arange(len(positions))
    nodes = positions + 1
    stack = []
    while len(queries):
        level = np.append(level, [0] * (2 - len(level) % 2))
        is_below = level[nodes] < thresholds[queries]
        stack.append((level, queries[is_below], nodes[is_below]))
        level = np.minimum(level[::2], level[1::2])
        queries = queries[~is_below]
        nodes = (nodes[~is_below] + 1) >> 1
    for level, matched_queries, matched_nodes in reversed(stack):
        nodes = 2 * nodes + (level[2 * nodes] >= thresholds[queries])
        queries = np.append(queries, matched_queries)
        nodes = np.append(nodes, matched_nodes)
    next_positions = np.empty(len(positions), np.int64)
    next_positions[queries] = nodes
    return next_positions


def _sort_by_prefix_doubling(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by prefix doubling. Each round re-sorts only the suffixes that are still tied."""
    size = len(symbols)
    starts = np.arange(size)
    ranks = np.zeros(size, np.int64)
    tied = np.arange(size)
    keys, prefix_length = symbols, 1
    while len(tied):
        order = np.argsort(keys)
        starts[tied] = suffixes = starts[tied][order]
        group_offsets = run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[suffixes] = np.repeat(tied[group_offsets[:-1]], group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = ranks[starts[tied]] * size + ranks[starts[tied] + prefix_length]
        prefix_length = 2 * prefix_length
    return starts, ranks


def _compute_lcp_array(
    symbols: np.ndarray, starts: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Compute the LCP array, comparing suffixes directly only for irreducible LCP values.

    If a suffix and its sorted predecessor follow the same symbol, its LCP is one less than at the previous position.
    See Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009).
    """
    predecessors = starts[ranks - 1]
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = np.zeros(len(symbols), np.int64)
    match_ends[irreducible] = irreducible + compute_match_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum(np.maximum.accumulate(match_ends)[starts] - starts, 0)
