"""Corpus-wide key counts for documents that each have hundreds of keys.

Nearly all keys are unique, and one row per key with its document and position would be larger than the
corpus. Instead, documents are hash-partitioned into blocks. Each block emits its distinct keys, packed
into one array per key range, and receives counts only for keys that occur more than once. It then
recomputes its keys to recover their positions. Even a hot key is shuffled only once per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    find,
    flatten_lists,
    list_column,
    to_numpy,
    offsets_to_row_indices,
    run_offsets,
)
from wakeline.plans.scratch import materialize

register_module_by_value(__name__)

BLOCK_BYTES = 4 << 20

KeyCountLookup = Callable[[np.ndarray], np.ndarray]
"""Maps a block's keys to their corpus-wide counts."""


def map_with_key_counts(
    df: DataFrame,
    id_columns: Sequence[str],
    total_bytes: int,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, KeyCountLookup], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `transform` to each block of `df`, passing it a lookup of exact corpus-wide key counts.

    `extract_keys` must return a block's keys as uniformly distributed 64-bit integers. Rows are
    hash-partitioned into blocks by `id_columns`, and `total_bytes` determines the number of blocks.
    """
    n_blocks = max(
        total_bytes // BLOCK_BYTES + 1, df.sparkSession.sparkContext.defaultParallelism
    )
    blocks = df.withColumn("block", pmod(xxhash64(*id_columns), lit(n_blocks))).groupBy(
        "block"
    )
    partial_counts_df = blocks.applyInArrow(
        lambda block: _emit_partial_counts(
            block["block"][0].as_py(), extract_keys(block), n_blocks
        ),
        "key_range BIGINT, block BIGINT, keys ARRAY<BIGINT>, counts ARRAY<INT>",
    )
    total_counts_df = partial_counts_df.groupBy("key_range").applyInArrow(
        _aggregate_key_counts, "block BIGINT, keys ARRAY<BIGINT>, counts ARRAY<INT>"
    )
    counts_by_block = materialize(total_counts_df).groupBy("block")
    return blocks.cogroup(counts_by_block).applyInArrow(
        lambda block, key_counts: transform(block, _build_count_lookup(key_counts)),
        schema,
    )


def _emit_partial_counts(block_id: int, keys: np.ndarray, n_ranges: int) -> pa.Table:
    """Pack a block's distinct keys into one array per range. Repeated keys come first, and only they have counts."""
    distinct_keys, counts = np.unique(keys, return_counts=True)
    key_range = distinct_keys % n_ranges
    order = np.argsort(2 * key_range + (counts == 1))
    distinct_keys = distinct_keys[order]
    counts = counts[order]
    key_range = key_range[order]
    offsets = run_offsets(key_range)
    repeated_indices = np.flatnonzero(counts > 1)
    return pa.table(
        {
            "key_range": key_range[offsets[:-1]],
            "block": np.full(len(offsets) - 1, block_id),
            "keys": list_column(distinct_keys, offsets),
            "counts": list_column(
                counts[repeated_indices].astype(np.int32),
                np.searchsorted(repeated_indices, offsets),
            ),
        }
    )


def _aggregate_key_counts(announced: pa.Table) -> pa.Table:
    """Sum the partial counts for one key range and return each block's non-unique keys with their totals."""
    keys, offsets = flatten_lists(announced["keys"])
    repeat_counts, repeat_offsets = flatten_lists(announced["counts"])
    row_indices = offsets_to_row_indices(offsets)
    counts = np.ones(len(keys), np.int64)
    counts[
        np.arange(len(keys)) - offsets[row_indices]
        < np.diff(repeat_offsets)[row_indices]
    ] = repeat_counts

    _, key_ids = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(key_ids, counts), np.iinfo(np.int32).max).astype(
        np.int32
    )[key_ids]
    repeated_indices = np.flatnonzero(totals > 1)
    block_offsets = run_offsets(row_indices[repeated_indices])
    return pa.table(
        {
            "block": to_numpy(announced["block"])[
                row_indices[repeated_indices][block_offsets[:-1]]
            ],
            "keys": list_column(keys[repeated_indices], block_offsets),
            "counts": list_column(totals[repeated_indices], block_offsets),
        }
    )


def _build_count_lookup(key_counts: pa.Table) -> KeyCountLookup:
    repeated_keys = flatten_lists(key_counts["keys"])[0]
    counts = flatten_lists(key_counts["counts"])[0]
    order = np.argsort(repeated_keys)

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        positions, is_repeated = find(keys, repeated_keys[order])
        totals = np.ones(len(keys), np.int64)
        totals[is_repeated] = counts[order[positions[is_repeated]]]
        return totals

    return lookup_counts
