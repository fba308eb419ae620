"""Directly addressable codes: a variable-length integer encoding that supports random access.

See Brisaboa, Ladra and Navarro, "DACs: Bringing Direct Access to Variable-Length Codes" (2013). Level 0
stores the lowest bits of every value, and each further level stores the next bits of the values that need them.
A bitmap marks which values continue, and the number of set bits before a value's bit is its index in the next
level. A rank directory provides that count from one entry and one block of the bitmap.

Binary format, all little-endian:

    u8 levels; per level: u8 chunk width, u32 chunks
    per level: the chunks, bit-packed and padded to a multiple of 64 chunks
               and except on the last: the bitmap, padded to blocks of 512 bits; u32 per block, the set bits before it
"""

from __future__ import annotations

import struct
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from wakeline.functions.workers import register_module_by_value

register_module_by_value(__name__)

RangeReader = Callable[[int, int], bytes]
"""Reads a byte range of an encoded sequence, given an offset and a length."""

_LEVEL_HEADER = "<BI"
_WORD_BITS = 64
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8
_RANK_BYTES = 4


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit `values` using the chunk widths that minimize the encoded size."""
    widths = optimize_chunk_widths(values)
    header = [bytes([len(widths)])]
    sections = []
    remaining = values.astype(np.uint32, copy=False)
    for level_number, width in enumerate(widths, 1):
        header.append(struct.pack(_LEVEL_HEADER, width, len(remaining)))
        sections.append(_pack_bits(remaining & ((1 << width) - 1), width))
        if level_number < len(widths):
            has_more_bits = remaining >= 1 << width
            sections.append(_encode_rank_bitmap(has_more_bits))
            remaining = remaining.compress(has_more_bits) >> width
    return b"".join(header + sections)


def optimize_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize the size of chunks, bitmaps and directories, by dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    count_by_bit = [
        len(values),
        *(np.count_nonzero(values >= 1 << bit) for bit in range(1, max_bits)),
    ]
    flag_bits = 1 + 8 * _RANK_BYTES / _BLOCK_BITS
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        best[low] = min(
            (
                count_by_bit[low] * (high - low + flag_bits * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


class _Level(NamedTuple):
    width: int
    n_chunks: int
    chunks_at: int
    bitmap_at: int
    ranks_at: int


class DacSequence:
    """A view of an encoded sequence that reads from storage on demand."""

    def __init__(self, read_range: RangeReader) -> None:
        self._read, self._levels = read_range, []
        header = read_range(1, read_range(0, 1)[0] * struct.calcsize(_LEVEL_HEADER))
        offset = 1 + len(header)
        for width, n_chunks in struct.iter_unpack(_LEVEL_HEADER, header):
            n_blocks = -(-n_chunks // _BLOCK_BITS)
            bitmap_offset = offset + -(-n_chunks // _WORD_BITS) * 8 * width
            self._levels.append(
                _Level(
                    width,
                    n_chunks,
                    offset,
                    bitmap_offset,
                    bitmap_offset + n_blocks * _BLOCK_BYTES,
                )
            )
            offset = bitmap_offset + n_blocks * (_BLOCK_BYTES + _RANK_BYTES)

    def __len__(self) -> int:
        return self._levels[0].n_chunks

    def __getitem__(self, index: int) -> int:
        """Decode the value at `index`, using up to three small reads for each level it spans."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            chunk = (
                self._number(level.chunks_at + byte, (bit + level.width + 7) // 8)
                >> bit
            )
            value |= (chunk & ((1 << level.width) - 1)) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _BLOCK_BITS)
            flags = self._number(level.bitmap_at + block * _BLOCK_BYTES, _BLOCK_BYTES)
            if not flags >> bit & 1:
                break
            block_rank = self._number(level.ranks_at + block * _RANK_BYTES, _RANK_BYTES)
            index = block_rank + (flags & ((1 << bit) - 1)).bit_count()
            shift = shift + level.width
        return value

    def decode(self) -> np.ndarray:
        """Decode all values as unsigned 32-bit integers."""
        decoded = None
        for level in reversed(self._levels):
            values = _unpack_bits(
                self._read(level.chunks_at, level.bitmap_at - level.chunks_at),
                level.width,
            )
            if decoded is not None:
                bitmap = np.frombuffer(
                    self._read(level.bitmap_at, level.ranks_at - level.bitmap_at),
                    np.uint8,
                )
                values[
                    np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
                ] |= (decoded << level.width)
            decoded = values[: level.n_chunks]
        return decoded

    def _number(self, offset: int, size: int) -> int:
        return int.from_bytes(self._read(offset, size), "little")


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack `chunks`. Every 64 chunks fill exactly `width` words, so the shifts are vectorized per lane."""
    lanes = (
        np.pad(chunks, (0, -len(chunks) % _WORD_BITS))
        .reshape(-1, _WORD_BITS)
        .T.astype(np.uint64, order="C")
    )
    words = np.zeros((width, lanes.shape[1]), "<u8")
    for lane_index, lane in enumerate(lanes):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        words[word] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= lane >> (_WORD_BITS - shift)
    return words.T.tobytes()


def _unpack_bits(data: bytes, width: int) -> np.ndarray:
    words = np.frombuffer(data, "<u8").reshape(-1, width).T.copy()
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_index in range(_WORD_BITS):
        word, shift = divmod(lane_index * width, _WORD_BITS)
        overflow_bits = (
            words[word + 1] << (_WORD_BITS - shift) if shift + width > _WORD_BITS else 0
        )
        lanes[lane_index] = (words[word] >> shift | overflow_bits) & ((1 << width) - 1)
    return lanes.T.ravel()


def _encode_rank_bitmap(flags: np.ndarray) -> bytes:
    bitmap = np.packbits(
        np.pad(flags, (0, -len(flags) % _BLOCK_BITS)), bitorder="little"
    )
    popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
    return bitmap.tobytes() + (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes()
