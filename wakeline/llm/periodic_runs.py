"""Detection of periodic runs (tandem repeats) in text, typical of degenerate model output and spam.

A *square* is a word sequence immediately followed by a copy of itself. It is *branching* if the next word does not
continue the repetition. The suffixes starting at its two halves then have a longest common prefix (LCP) of exactly one
half, so they lie in different children of one LCP interval. Every run ends in such a square, and left-rotating it gives
the run's other squares. See Stoye and Gusfield, "Simple and flexible detection of contiguous repeats" (2002).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    list_column,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    text_slices,
)
from wakeline.llm.resources import limit_batch_bytes
from wakeline.llm.suffix_arrays import SuffixArray, compute_match_lengths

register_module_by_value(__name__)

_RUN_TYPE = "STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>"
_TESTS_PER_BATCH = 1 << 20


def find_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Add `n_words`, `runs` and `collapsed` columns computed from each row's full `text`.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a span of at least
    `min_length` words in which words `period` apart are equal. The period is minimal and fits at least twice, and
    the span cannot be extended in either direction. Runs may overlap, and are sorted by `start` and then `period`.
    `collapsed` drops the words after the first period of each run and joins the rest with single spaces.

    Null or empty text has no words or runs, and collapses to an empty string. Long texts are indexed in full so
    that periods of any length are found, which takes about 150 bytes per word. Rows are processed independently,
    without a shuffle: duplicates are preserved, and empty input produces empty output. Existing columns with the
    three output names are overwritten, and all others pass through.
    """
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf(f"STRUCT<n_words: BIGINT, runs: ARRAY<{_RUN_TYPE}>, collapsed: STRING>")
    def analyse_runs_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _analyse_runs(texts[batch_slice], min_length)
                for batch_slice in text_slices(texts)
            ]
        )

    analysis = analyse_runs_udf("text")
    return docs.withColumns(
        {name: analysis[name] for name in ("n_words", "runs", "collapsed")}
    )


def find_sequence_runs(
    symbols: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, lengths and periods of all runs, sorted by start and period. The last symbol must be unique."""
    squares = [
        (np.zeros(0, np.int64),) * 2,
        *_find_branching_squares(SuffixArray.of(symbols)),
    ]
    ends, periods = _filter_primitive_squares(*map(np.concatenate, zip(*squares)))
    lengths = 2 * periods + compute_match_lengths(
        symbols, ends - 2 * periods - 1, ends - periods - 1, step=-1
    )
    order = np.lexsort((periods, ends - lengths))
    return (ends - lengths)[order], lengths[order], periods[order]


def _find_branching_squares(
    suffix_array: SuffixArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ends and periods of the branching squares, testing candidates in bounded batches.

    For each suffix on the smaller side of a split, look up the ranks of the suffixes `depth` positions after and
    before it. A rank on the other side identifies a square. Each suffix is on the smaller side O(log n) times.
    """
    lows, splits, highs = suffix_array.splits()
    sizes = np.minimum(splits - lows, highs - splits)
    for batch_start, batch_end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // _TESTS_PER_BATCH)
    ):
        low, split, high, size = (
            values[batch_start:batch_end] for values in (lows, splits, highs, sizes)
        )
        is_left = split - low == size
        suffix_starts = suffix_array.starts[
            concat_ranges(np.where(is_left, low, split), size)
        ]
        depth = np.repeat(suffix_array.lcp[split], size)
        other_low = np.repeat(np.where(is_left, split, low), size)
        other_size = np.repeat(high - low - size, size)
        for other_start, end in (
            (suffix_starts + depth, suffix_starts + 2 * depth),
            (suffix_starts - depth, suffix_starts + depth),
        ):
            relative_rank = suffix_array.ranks[other_start] - other_low
            is_square = (
                (other_start >= 0) & (relative_rank >= 0) & (relative_rank < other_size)
            )
            yield end[is_square], depth[is_square]


def _filter_primitive_squares(
    ends: np.ndarray, periods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop non-primitive squares, whose halves are themselves repetitions.

    The run containing such a square also ends in a square for every smaller multiple of the run's period, with none
    in between. A square is therefore non-primitive if its period is divisible by the gap to the next smaller period
    at the same end position.
    """
    order = np.lexsort((periods, ends))
    ends, periods = ends[order], periods[order]
    same_end_idx = np.flatnonzero(np.diff(ends) == 0) + 1
    non_primitive_idx = same_end_idx[
        periods[same_end_idx] % (periods[same_end_idx] - periods[same_end_idx - 1]) == 0
    ]
    return np.delete(ends, non_primitive_idx), np.delete(periods, non_primitive_idx)


def _analyse_runs(texts: pa.Array, min_length: int) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word)
    offsets = lengths_to_offsets(to_numpy(is_word))[
        lengths_to_offsets(to_numpy(tokens.value_lengths()))
    ]

    # Give each text a disjoint symbol range, so one suffix array covers the batch without matches across texts.
    symbols = (
        (offsets_to_row_indices(offsets) << 32)
        + to_numpy(words.dictionary_encode().indices)
        + 1
    )
    all_runs = find_sequence_runs(np.append(symbols, 0))
    starts, lengths, periods = (
        values[all_runs[1] >= min_length] for values in all_runs
    )

    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words) + 1)
        for positions in (starts + periods, starts + lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    run_list_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(run_list_offsets))
    runs = list_column(
        pa.StructArray.from_arrays(
            [relative_starts, lengths, periods], ["start", "length", "period"]
        ),
        run_list_offsets,
    )
    collapsed = pc.binary_join(
        list_column(words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]),
        " ",
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), runs, collapsed], ["n_words", "runs", "collapsed"]
    )
