"""Batch encoding of texts to token ids with a saved tokenizer."""

from __future__ import annotations

import os
import pickle
from functools import cached_property, reduce
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext, cloudpickle
from tokenizers import Tokenizer

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    binary_column,
    find,
    flatten_binary,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
    split_words_arrow,
)

register_module_by_value(__name__)

TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1 << 20
_MAX_CACHED_WORD_BYTES = 24
_MAX_CACHED_IDS_PER_WORD = 9
_WORDS_PER_TEXT = 32
"""Number of uncached words packed into one tokenizer input, since per-input overhead exceeds the per-word cost."""

_CODE_POINT_TO_BYTE = dict(enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD], 0x100))
"""Maps the placeholder code points in byte-level vocabularies to the unprintable bytes they represent."""


class Encoder:
    """Wraps a `tokenizers` tokenizer loaded from its JSON file. Adds no special tokens.

    Set `by_word` if the tokenizer drops whitespace and never uses context across it. This produces the same ids
    several times faster, because each worker caches the ids of up to a million words.
    """

    def __init__(self, tokenizer_file: str, *, by_word: bool = False) -> None:
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._by_word = by_word

    def broadcast(self, sc: SparkContext) -> Broadcast[Encoder]:
        """Broadcast the encoder so that each worker reuses it and its word cache across tasks."""
        return sc.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and the offset of each text. Null text is treated as empty."""
        if not self._by_word:
            return self._tokenize(texts.fill_null("").to_pylist())
        words, word_indices, text_offsets = split_words_arrow(texts)
        data, offsets = flatten_binary(self._recall(words).take(word_indices))
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[text_offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        """The lowercased bytes of each token id without subword markers, assuming a byte-level vocabulary."""
        tokenizer = self._tokenizer
        affix_attrs = "continuing_subword_prefix", "end_of_word_suffix"
        prefix, suffix = (
            getattr(tokenizer.model, attr, None) or "" for attr in affix_attrs
        )
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        stripped = (
            (token or "").removeprefix(prefix).removesuffix(suffix) for token in tokens
        )
        return pa.array(
            [
                token.translate(_CODE_POINT_TO_BYTE)
                .encode("latin-1", "replace")
                .lower()
                for token in stripped
            ]
        )

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    def _recall(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `words` as bytes, tokenizing and caching any cache misses."""
        is_hit, cached_ids = self._memory.recall(words)
        misses = np.flatnonzero(~is_hit)
        is_encoded, batched_ids = self._tokenize_together(words.take(misses))
        fallback_ids = _ids_to_binary(
            *self._tokenize(to_numpy(words.take(misses[~is_encoded])).tolist())
        )
        misses = np.concatenate([misses[is_encoded], misses[~is_encoded]])
        new_ids = pa.concat_arrays([batched_ids, fallback_ids])
        self._memory.keep(words.take(misses), new_ids)
        inverse_order = np.empty(len(words), np.int64)
        inverse_order[np.concatenate([np.flatnonzero(is_hit), misses])] = np.arange(
            len(words)
        )
        return (
            pa.concat_arrays([cached_ids, new_ids])
            .cast(pa.large_binary())
            .take(inverse_order)
        )

    def _tokenize_together(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Tokenize `words` in space-joined batches. Return a mask of the successfully encoded words and their ids.

        A batch's ids are mapped back to its words only if they decode to exactly those words, ignoring case.
        """
        word_list = to_numpy(words).tolist()
        bounds = np.append(np.arange(0, len(words), _WORDS_PER_TEXT), len(words))
        ids, id_bounds = self._tokenize(
            [" ".join(word_list[start:end]) for start, end in pairwise(bounds)]
        )
        token_bytes, token_offsets = flatten_binary(self._spellings.take(ids))
        word_bytes, word_offsets = flatten_binary(pc.utf8_lower(words))
        texts = binary_column(token_bytes, token_offsets[id_bounds]), binary_column(
            word_bytes, word_offsets[bounds]
        )
        is_match = to_numpy(pc.equal(*texts))
        is_encoded = np.repeat(is_match, np.diff(bounds))
        token_mask = np.repeat(is_match, np.diff(id_bounds))
        lengths = np.diff(token_offsets)[token_mask]
        offsets, is_boundary = find(
            lengths_to_offsets(np.diff(word_offsets)[is_encoded]),
            lengths_to_offsets(lengths),
        )
        if is_boundary.all() and lengths.all():
            return is_encoded, _ids_to_binary(ids[token_mask], offsets)
        return np.zeros(len(words), bool), pa.array([], pa.binary())

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, ids)))


class _WordCache:
    """A fixed-size, direct-mapped cache of token ids for short words. A slot collision evicts the existing entry."""

    def __init__(self) -> None:
        slot_dtype = [
            ("word", "<i8", (_MAX_CACHED_WORD_BYTES // 8,)),
            ("n_ids", "<i4"),
            ("ids", TOKEN_ID_DTYPE, (_MAX_CACHED_IDS_PER_WORD,)),
        ]
        self._slots = np.zeros(_REMEMBERED_WORDS, slot_dtype)

    def recall(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Look up `words` and return a mask of the cache hits and the token ids of each hit."""
        padded, slot_indices, is_cacheable = self._keys(words)
        slots = self._slots.take(slot_indices)
        is_hit = is_cacheable & (slots["word"] == padded).all(axis=1)
        slots = slots.compress(is_hit)
        ids = slots["ids"][
            np.arange(_MAX_CACHED_IDS_PER_WORD) < slots["n_ids"][:, None]
        ]
        return is_hit, _ids_to_binary(ids, lengths_to_offsets(slots["n_ids"]))

    def keep(self, words: pa.Array, encoded: pa.Array) -> None:
        """Cache `words` with their token ids, skipping entries too large for a slot."""
        (padded, slot_indices, is_cacheable), (data, offsets) = self._keys(
            words
        ), flatten_binary(encoded)
        starts = offsets[:-1] // TOKEN_ID_DTYPE.itemsize
        counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize
        to_cache = np.flatnonzero(is_cacheable & (counts <= _MAX_CACHED_IDS_PER_WORD))
        slots = np.zeros(len(to_cache), self._slots.dtype)
        ids = data.view(TOKEN_ID_DTYPE)[
            concat_ranges(starts[to_cache], counts[to_cache])
        ]
        slots["word"], slots["n_ids"] = padded[to_cache], counts[to_cache]
        slots["ids"][
            np.arange(_MAX_CACHED_IDS_PER_WORD) < slots["n_ids"][:, None]
        ] = ids
        self._slots.put(slot_indices[to_cache], slots)

    def _keys(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's space-padded key, its slot index, and whether it is short enough to cache.

        A cacheable key has at least one padding space, which distinguishes it from an empty slot.
        """
        fixed_width = pc.binary_slice(
            pc.ascii_rpad(words, _MAX_CACHED_WORD_BYTES).cast(pa.large_binary()),
            0,
            _MAX_CACHED_WORD_BYTES,
        )
        padded = (
            flatten_binary(fixed_width)[0]
            .view("<i8")
            .reshape(len(words), _MAX_CACHED_WORD_BYTES // 8)
        )
        hashes = mix_hash64(
            reduce(lambda acc, chunk: mix_hash64(acc) ^ chunk, padded.T)
        )
        return (
            padded,
            hashes % len(self._slots),
            to_numpy(pc.binary_length(words)) < _MAX_CACHED_WORD_BYTES,
        )


def _ids_to_binary(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_column(ids.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize)


class _PickleByValue:
    """Unpickles as `value` even on workers where its class is not installed, unlike a plain broadcast."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
