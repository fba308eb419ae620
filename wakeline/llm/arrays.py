"""Conversions between Arrow batches and flat NumPy arrays inside tasks.

A ragged column is stored as a flat array of values plus `offsets`, which has one more entry than there are rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

ArrowColumn = pa.Array | pa.ChunkedArray

SLICE_BYTES = 1 << 20
"""Approximate number of text bytes a task processes at a time."""


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return the column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a column without nulls to a NumPy array."""
    return to_contiguous_array(column).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert row `lengths` to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_binary(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column without nulls."""
    values = to_contiguous_array(column).cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from bytes and offsets. Inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating null lists as empty."""
    lists = to_contiguous_array(column)
    return to_numpy(lists.flatten()), lengths_to_offsets(
        to_numpy(lists.value_lengths().fill_null(0))
    )


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets. Inverse of `flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged column."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all `columns`."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def positions_within_rows(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its row of a ragged column."""
    return concat_ranges(np.zeros(len(offsets) - 1, np.int64), np.diff(offsets))


def find(
    targets: np.ndarray, sorted_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search `sorted_values` for `targets`, returning their indices and a mask of which were found."""
    if not len(sorted_values):
        return np.zeros(len(targets), np.int64), np.zeros(len(targets), bool)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return indices, sorted_values[indices] == targets


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with a bijective mixer in which every output bit depends on all input bits."""
    bits = values.view(np.uint64)
    # The shifts and multipliers of the SplitMix64 finalizer.
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def text_slices(texts: ArrowColumn) -> Iterator[slice]:
    """Split a text column into row slices of at most `SLICE_BYTES` each, not counting a slice's last text."""
    starts = lengths_to_offsets(to_numpy(pc.binary_length(texts).fill_null(0)))[:-1]
    return (
        slice(int(start), int(end))
        for start, end in pairwise(run_offsets(starts // SLICE_BYTES))
    )


def split_words(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the vocabulary, each token's index into it, and row offsets."""
    vocabulary, word_ids, offsets = split_words_arrow(texts)
    return to_numpy(vocabulary), word_ids, offsets


def split_words_arrow(texts: ArrowColumn) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like `split_words`, but keep the vocabulary in Arrow to avoid creating Python strings."""
    tokens = pc.ascii_split_whitespace(to_contiguous_array(texts).fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(to_numpy(is_word))[
        lengths_to_offsets(to_numpy(tokens.value_lengths()))
    ]
    return words.dictionary, to_numpy(words.indices), offsets
