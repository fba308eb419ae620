"""Vectorized parser for the chunks in an Arrow batch that contain exactly one row message.

Servers mostly send such chunks. They are parsed one cell position at a time across the batch, to avoid creating
a Python object per message or cell. All other chunks, including malformed ones, fall back to `framing`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

_MAX_CELLS = 1664
"""PostgreSQL's column limit per tuple. Parsing loops once per cell, so chunks declaring more fall back to `framing`."""

_PADDING = 16
"""Number of bytes the parser may read past the end of the last chunk."""


def parse_single_row_chunks(
    chunks: pa.Array, has_xid: bool | None
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the indices and parsed fields of the binary `chunks` that are exactly one well-formed row message.

    If `has_xid` is `None`, the layout is inferred for each message.
    """
    offsets = np.frombuffer(
        chunks.buffers()[1], np.int32, len(chunks) + 1, 4 * chunks.offset
    ).astype(np.int64)
    data = np.pad(
        np.frombuffer(chunks.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        (0, _PADDING),
    )
    start = offsets[:-1] - offsets[0]
    end = offsets[1:] - offsets[0]
    is_valid = chunks.is_valid().to_numpy(zero_copy_only=False)
    is_insert, is_update, is_delete = (
        is_valid & (data[start] == tag) for tag in b"IUD"
    )

    def has_tuple_marker(pos: np.ndarray) -> np.ndarray:
        is_new = _is_in(data[pos], b"N")
        is_old = _is_in(data[pos], b"KO")
        return (pos < end) & (
            is_new & (is_insert | is_update) | is_old & (is_update | is_delete)
        )

    matches_no_xid = has_tuple_marker(start + 5)
    matches_xid = has_tuple_marker(start + 9)
    with_xid = (
        matches_xid & (is_insert | ~matches_no_xid)
        if has_xid is None
        else np.full(len(chunks), has_xid)
    )
    is_legacy = is_insert & ~matches_no_xid & ~matches_xid & (has_xid is None)
    marker_pos = start + 5 + 4 * with_xid
    has_marker = has_tuple_marker(marker_pos)
    has_old_kind = has_marker & _is_in(data[marker_pos], b"KO")
    has_old = has_old_kind & is_update

    old_tuples = _TupleBatch(data, marker_pos + 1, end, has_old)
    has_tuple = np.where(
        has_old,
        (old_tuples.after < end) & _is_in(data[old_tuples.after], b"N"),
        has_marker | is_legacy,
    )
    tuples = _TupleBatch(
        data, np.where(has_old, old_tuples.after, marker_pos) + 1, end, has_tuple
    )
    is_single_row = tuples.after == end

    kinds, cells = tuples.of(is_single_row)
    old_kinds, old_cells = old_tuples.of(is_single_row & has_old)
    old_indices = pa.array(
        np.cumsum(has_old[is_single_row]) - 1, mask=~has_old[is_single_row]
    )
    old_kind = pa.array(
        (data[marker_pos] == ord("O")).astype(np.int8), mask=~has_old_kind
    ).filter(is_single_row)
    zeros = pa.array(np.zeros(len(kinds), np.int32))
    return np.flatnonzero(is_single_row), {
        "msg_idx": zeros,
        "change_idx": zeros,
        "op": pa.array(["insert", "update", "delete"]).take(
            (is_update + 2 * is_delete)[is_single_row]
        ),
        "rel_id": pa.array(
            _read_uints(data, (marker_pos - 4 + is_legacy)[is_single_row], 4)
        ),
        "old_kind": pa.array(["K", "O"]).take(old_kind),
        "kinds": kinds,
        "cells": cells,
        "old_kinds": old_kinds.take(old_indices),
        "old_cells": old_cells.take(old_indices),
    }


class _TupleBatch:
    """Parses the tuple that begins at `start` in each chunk selected by `mask`."""

    def __init__(
        self, data: np.ndarray, start: np.ndarray, end: np.ndarray, mask: np.ndarray
    ) -> None:
        self._data = data
        self._counts = _read_uints(data, start, 2)

        self.after = np.where(
            mask & (self._counts <= _MAX_CELLS) & (start + 2 <= end), start + 2, end + 1
        )
        """End offset of each tuple, or `end + 1` if the chunk has no well-formed tuple."""

        self._steps: list[tuple[np.ndarray, np.ndarray]] = []
        active = np.arange(len(start))
        while len(active):
            active = active[
                (self.after[active] <= end[active])
                & (self._counts[active] > len(self._steps))
            ]
            pos = self.after[active]
            past_end = end[active] + 1
            cell_end = np.minimum(self._contents(pos)[1], past_end)
            self.after[active] = np.where(
                _is_in(data[pos], b"tbnu"), cell_end, past_end
            )
            self._steps.append((active, pos))

    def of(self, mask: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return the kind codes and cells of the chunks selected by `mask`, whose tuples must be well-formed."""
        pos = np.sort(
            np.concatenate(
                [
                    step_pos[mask[chunk_indices]]
                    for chunk_indices, step_pos in self._steps
                ]
            )
        )
        offsets = np.append(0, np.cumsum(self._counts[mask])).astype(np.int32)
        kind_codes = self._data[pos]
        kinds = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(kind_codes)
        )

        # Splitting at both ends of each cell gives segments that alternate between cell values and the gaps after them.
        boundaries = np.append(
            np.column_stack(self._contents(pos)), len(self._data)
        ).astype(np.int32)
        segments = pa.Array.from_buffers(
            pa.binary(),
            2 * len(pos),
            [None, pa.py_buffer(boundaries), pa.py_buffer(self._data)],
        )
        cells = segments.take(
            pa.array(2 * np.arange(len(pos)), mask=~_is_in(kind_codes, b"tb"))
        )
        return kinds, pa.ListArray.from_arrays(offsets, cells)

    def _contents(self, pos: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        has_length_prefix = _is_in(self._data[pos], b"tb")
        start = pos + 1 + 4 * has_length_prefix
        return start, start + has_length_prefix * _read_uints(self._data, pos + 1, 4)


def _read_uints(data: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Read an unsigned big-endian integer of `size` bytes at each of `offsets`."""
    return np.ndarray(len(data) - size + 1, f">u{size}", data, strides=1)[
        offsets
    ].astype(np.int64)


def _is_in(values: np.ndarray, codes: bytes) -> np.ndarray:
    return np.logical_or.reduce([values == code for code in codes])
