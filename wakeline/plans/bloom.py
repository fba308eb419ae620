"""Bloom filters stored as tables, built by aggregation and probed by a join, so neither step has a size limit.

Each key is represented by a hash with a leading 1 bit. Shifting the hash right gives the ID of its hash range:
range 1 covers all hashes, and range `n` splits into `2n` and `2n + 1`. A filter has one 64-bit word per range at a
given depth, and each key sets a few bits in the word for its range. See Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from wakeline.plans.grouping import aggregate

HASH_BITS = 62

KEYS_PER_WORD = 3
BITS_PER_KEY = 7
"""These settings give a false positive rate of at most about 1 in 700."""

_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(xxhash64(_spot), {6 * n}) & 63))"
    for n in range(BITS_PER_KEY)
)


def key_hash_sql(columns: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key `columns`, aliased as `_spot`."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), {64 - HASH_BITS}) | {1 << HASH_BITS}L AS _spot"


def get_hash_range(key_hash: int, depth: int) -> int:
    """Return the ID of the range that contains `key_hash` at the given `depth`."""
    return key_hash >> (HASH_BITS - depth)


def compute_filter_depth(n_keys: int) -> int:
    """Return how many times a range with `n_keys` keys must be halved to give its filter enough words."""
    return (max(n_keys - 1, 0) // KEYS_PER_WORD).bit_length()


def build_filters(keys: DataFrame, per: Sequence[str]) -> DataFrame:
    """Build a filter for each `per` group, as rows of `word` and `bits`. `keys` must have `_spot` and `filter_depth`."""
    word_masks = keys.selectExpr(
        *per,
        f"shiftright(_spot, int({HASH_BITS} - filter_depth)) AS word",
        f"{_MASK} AS mask",
    )
    return aggregate(word_masks, [*per, "word"], bits="bit_or(mask)")


def build_probes(keys: DataFrame, filter_depths: Collection[int]) -> DataFrame:
    """Return the `word` to look up and the bit `mask` to test for each key hash (`_spot`) and filter depth."""
    words_sql = ", ".join(
        f"shiftright(_spot, {HASH_BITS - depth})" for depth in sorted(filter_depths)
    )
    return keys.selectExpr(
        "_spot", f"explode(array({words_sql})) AS word", f"{_MASK} AS mask"
    )


def probe_filters(filters: DataFrame, probes: DataFrame) -> DataFrame:
    """Join each probe to every filter that may contain its key."""
    return filters.join(probes, "word").where("bits & mask = mask")
