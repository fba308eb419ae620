"""Exact counts of frequent phrases (n-grams), using fingerprints to avoid materializing rare ones as text.

The corpus is materialized once as *blocks* of dictionary-encoded words. For each phrase length:

1. Each block computes the Rabin-Karp fingerprint of every phrase from prefix hashes. It emits each distinct one
   with its local count and a pointer to one occurrence, packed into one binary value per fingerprint range.
2. Each range sums the counts and returns the pointers of the frequent fingerprints.

Each block then decodes the phrases at the returned pointers, and the counts are re-aggregated by phrase text. This
separates phrases that share a fingerprint, so a hash collision adds a little work but never changes a count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    binary_column,
    flatten_binary,
    flatten_lists,
    list_column,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_contiguous_array,
)
from wakeline.llm.resources import compute_partition_count
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize, release

register_module_by_value(__name__)

UNDETERMINED = "und"

# Phrase delimiters end a segment, and phrases never span segments. Word separators only end a word.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
WORD_SEPARATORS = b" \t"

BLOCK_WORDS = 1 << 20
RANGE_WORDS = 1 << 21
"""Target number of corpus words per fingerprint range."""

_BLOCK_SCHEMA = (
    "tokens BINARY, vocabulary BINARY, langs ARRAY<STRING>, lang_words ARRAY<BIGINT>"
)
_LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "compression": "zstd",
}
_POINTER_DTYPE = np.dtype([("place", "<u4"), ("count", "<u4")])
_ENTRY_DTYPE = np.dtype([("fingerprint", "<u8"), ("pointer", _POINTER_DTYPE)])

_HASH_BASE = 0x9E3779B97F4A7C15
"""Must be odd to be invertible modulo 2**64."""


def count_frequent_phrases(
    docs: DataFrame, max_words: int, min_count: int, fingerprint_bits: int = 64
) -> tuple[DataFrame, DataFrame]:
    """Count the phrases in `text` per `lang`, as defined by `collocations.mine_collocations`.

    Returns two materialized DataFrames: phrase counts (`lang`, `phrase`, `count`) for phrases of up to `max_words`
    words that occur at least `min_count` times, and total word counts (`lang`, `n`).
    """
    texts = docs.selectExpr(
        f"coalesce(string(lang), '{UNDETERMINED}') AS lang", "binary(text) AS text"
    ).dropna()
    encoded = texts.mapInArrow(
        partial(_encode, overlap=max_words - 1, block_words=BLOCK_WORDS), _BLOCK_SCHEMA
    )
    blocks = materialize(
        encoded.withColumn("block", monotonically_increasing_id()),
        options=_LARGE_ROW_WRITE_OPTIONS,
    )
    lang_counts = blocks.selectExpr(
        "inline(arrays_zip(langs, lang_words)) AS (lang, n)"
    )
    totals = materialize(aggregate(lang_counts, ["lang"], n="sum(n)"))
    n_words = totals.selectExpr("coalesce(sum(n), 0)").first()[0]

    n_partitions = compute_partition_count(
        docs.sparkSession, n_words * _ENTRY_DTYPE.itemsize
    )
    n_ranges = n_partitions * (n_words // (n_partitions * RANGE_WORDS) + 1)
    pointer_dfs = []
    for length in range(1, max_words + 1):
        emit_counts = partial(
            _emit_fingerprint_counts,
            length=length,
            n_ranges=n_ranges,
            bits=fingerprint_bits,
        )
        entries = blocks.mapInArrow(
            emit_counts, "key_range INT, block BIGINT, entries BINARY"
        )
        by_range = entries.repartitionById(n_partitions, "key_range").groupBy(
            "key_range"
        )
        frequent_pointers = by_range.applyInArrow(
            _make_frequency_filter(min_count), "block BIGINT, pointers BINARY"
        )
        pointer_dfs.append(
            materialize(
                frequent_pointers.withColumn("length", lit(length)),
                options=_LARGE_ROW_WRITE_OPTIONS,
            )
        )

    cogrouped = blocks.groupBy("block").cogroup(
        reduce(DataFrame.union, pointer_dfs).groupBy("block")
    )
    decoded = cogrouped.applyInArrow(
        _decode_phrases, "lang STRING, phrase BINARY, count BIGINT"
    )
    counts = aggregate(
        decoded, ["lang", expr("string(phrase) AS phrase")], count="sum(count)"
    )
    phrases = materialize(counts.where(col("count") >= min_count))
    release(blocks, *pointer_dfs)
    return phrases, totals


class _TokenBlock:
    """A block of consecutive dictionary-encoded words, sorted by language.

    Includes the first few words of the next block, so every phrase that starts in this block is complete.
    """

    def __init__(self, row: pa.RecordBatch | pa.Table) -> None:
        tokens = np.frombuffer(row["tokens"][0].as_buffer(), "<u4")
        self.words = tokens >> 1
        self._pieces = np.cumsum(tokens & 1, dtype=np.uint32)
        self.vocabulary = pc.split_pattern(
            to_contiguous_array(row["vocabulary"]), b" "
        ).flatten()
        self.lang_names = to_contiguous_array(row["langs"]).flatten()
        counts = flatten_lists(row["lang_words"])[0]
        self.langs = np.repeat(np.arange(len(counts), dtype=np.int32), counts)

    def places(self, length: int) -> np.ndarray:
        """Return the start positions of all phrases of `length` words."""
        n_starts = min(len(self.langs), max(len(self.words) - length + 1, 0))
        return np.flatnonzero(
            self._pieces[:n_starts] == self._pieces[length - 1 :][:n_starts]
        )

    def fingerprints(self, places: np.ndarray, length: int) -> np.ndarray:
        """Return the polynomial rolling hash of each phrase's word hashes plus its language hash, modulo 2**64."""
        prefix_hashes = np.zeros(len(self.words) + 1, np.uint64)
        np.cumsum(
            _hash_texts(self.vocabulary)[self.words]
            * _powers(_HASH_BASE, len(self.words)),
            out=prefix_hashes[1:],
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(self.words))[places]
        lang_hashes = _hash_texts(self.lang_names.cast(pa.binary()), seed=1)[
            self.langs[places]
        ]
        return (
            prefix_hashes[places + length] - prefix_hashes[places]
        ) * inverse_powers + lang_hashes


def _hash_texts(texts: pa.Array, seed: int = 0) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(text, seed) for text in to_numpy(texts)], np.uint64
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _encode(
    batches: Iterator[pa.RecordBatch], overlap: int, block_words: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each batch of texts into one block, or several if it exceeds `block_words` words."""
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        words, is_segment_start, text_offsets = _split(sorted_batch["text"])
        langs = pc.run_end_encode(sorted_batch["lang"])
        lang_offsets = text_offsets[np.append(0, to_numpy(langs.run_ends))]
        for start in range(0, len(words), block_words):
            block_slice = slice(start, start + block_words + overlap)
            encoded = words[block_slice].dictionary_encode()
            tokens = (
                to_numpy(encoded.indices).astype("<u4") << 1
                | is_segment_start[block_slice]
            )
            lang_counts = np.diff(np.clip(lang_offsets, start, start + block_words))
            yield pa.record_batch(
                {
                    "tokens": [tokens.tobytes()],
                    "vocabulary": [b" ".join(to_numpy(encoded.dictionary))],
                    "langs": pa.ListArray.from_arrays(
                        [0, np.count_nonzero(lang_counts)],
                        langs.values.filter(lang_counts > 0),
                    ),
                    "lang_words": [lang_counts[lang_counts > 0]],
                }
            )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize `texts`, returning the lowercase words, a segment-start mask and each text's word offset."""
    data, offsets = flatten_binary(
        pc.binary_join_element_wise(texts, b"", PHRASE_DELIMITERS[:1])
    )
    class_lookup = np.zeros(256, np.uint8)
    class_lookup[list(WORD_SEPARATORS)], class_lookup[list(PHRASE_DELIMITERS)] = 1, 2
    byte_classes = class_lookup.take(data)
    starts, ends = (
        np.flatnonzero(np.diff(byte_classes == 0, prepend=False)).reshape(-1, 2).T
    )
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, PHRASE_DELIMITERS + WORD_SEPARATORS).lower(),
        np.uint8,
    )
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(byte_classes == 2))] = True
    return (
        binary_column(word_bytes, lengths_to_offsets(ends - starts)),
        is_segment_start[:-1],
        np.searchsorted(starts, offsets),
    )


def _emit_fingerprint_counts(
    batches: Iterator[pa.RecordBatch], length: int, n_ranges: int, bits: int
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        block = _TokenBlock(row)
        positions = block.places(length)
        fingerprints = (
            block.fingerprints(positions, length) >> (64 - bits) << (64 - bits)
        )
        order = np.argsort(fingerprints)
        positions, fingerprints = positions[order], fingerprints[order]
        # Also compare the language and words, so hash collisions do not merge different phrases.
        group_offsets = run_offsets(
            fingerprints,
            block.langs[positions],
            *(block.words[i:][positions] for i in range(length)),
        )

        entries = np.empty(len(group_offsets) - 1, _ENTRY_DTYPE)
        entries["fingerprint"] = fingerprints[group_offsets[:-1]]
        entries["pointer"]["place"], entries["pointer"]["count"] = positions[
            group_offsets[:-1]
        ], np.diff(group_offsets)
        key_range = ((entries["fingerprint"] >> 32) * n_ranges >> 32).astype(np.int32)
        offsets = run_offsets(key_range)
        yield pa.record_batch(
            {
                "key_range": key_range[offsets[:-1]],
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "entries": _pack_records(entries, offsets),
            }
        )


def _make_frequency_filter(
    min_count: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def filter_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit entries once their fingerprint is frequent, so fewer than `min_count` stay buffered per fingerprint."""
        frequent = np.zeros(0, np.uint64)
        pending = np.zeros(0, _ENTRY_DTYPE)
        block_ids = np.zeros(0, np.int64)
        for table in _coalesce_batches(
            batches, 2 * RANGE_WORDS * _ENTRY_DTYPE.itemsize
        ):
            entries, lengths = _unpack_records(table["entries"], _ENTRY_DTYPE)
            pending = np.concatenate([pending, entries])
            block_ids = np.append(
                block_ids, np.repeat(to_numpy(table["block"]), lengths)
            )
            distinct, inverse = np.unique(pending["fingerprint"], return_inverse=True)
            is_frequent = (
                np.bincount(inverse, pending["pointer"]["count"]) >= min_count
            ) | np.isin(distinct, frequent)
            emit_mask = is_frequent[inverse]
            offsets = run_offsets(block_ids[emit_mask])
            yield pa.record_batch(
                {
                    "block": block_ids[emit_mask][offsets[:-1]],
                    "pointers": _pack_records(pending["pointer"][emit_mask], offsets),
                }
            )
            frequent = np.union1d(frequent, distinct[is_frequent])
            pending = pending[~emit_mask]
            block_ids = block_ids[~emit_mask]

    return filter_range


def _decode_phrases(row: pa.Table, answers: pa.Table) -> pa.Table:
    """Decode the phrases in a block that the pointers in `answers` reference."""
    block, (pointers, sizes) = _TokenBlock(row), _unpack_records(
        answers["pointers"], _POINTER_DTYPE
    )
    positions = pointers["place"].astype(np.int64)
    lengths = np.repeat(to_numpy(answers["length"]), sizes)
    words = list_column(
        block.vocabulary.take(block.words[concat_ranges(positions, lengths)]),
        lengths_to_offsets(lengths),
    )
    return pa.table(
        {
            "lang": block.lang_names.take(block.langs[positions]),
            "phrase": pc.binary_join(words, b" "),
            "count": pointers["count"].astype(np.int64),
        }
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer = [*buffer, batch]
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_column(
        np.ascontiguousarray(records).view(np.uint8), offsets * records.itemsize
    )


def _unpack_records(
    column: pa.ChunkedArray, layout: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a column written by `_pack_records`, returning the records and the record count per row."""
    data, offsets = flatten_binary(column)
    return data.view(layout), np.diff(offsets) // layout.itemsize
