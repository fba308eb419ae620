"""Aggregation helpers. All use map-side partial aggregation, so no single task receives every row of a hot key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aggregate(
    df: DataFrame, keys: Sequence[str | Column], **aggregates: str
) -> DataFrame:
    """Group by `keys` and compute the named SQL `aggregates`."""
    return df.groupBy(*keys).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )


def count_distinct_in_blocks(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return partial counts (`n_distinct`) that sum to the number of distinct non-null `column` values per group.

    Each row covers a block of 64 consecutive integers. Tasks shuffle one bitmap per block instead of the values.
    Spark's built-in bitmaps take 4 KB each, which is too large when most of a group's blocks are sparse.
    """
    block = expr(f"shiftright({column}, 6) AS _block")
    count_sql = f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))"
    return aggregate(
        df.dropna(subset=[column]), [block, *keys], n_distinct=count_sql
    ).drop("_block")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the first row of each group by `order`, plus any SQL `aggregates` over the whole group."""
    return _select_one_per_group("min_by", df, keys, order, aggregates)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the last row of each group by `order`, plus any SQL `aggregates` over the whole group."""
    return _select_one_per_group("max_by", df, keys, order, aggregates)


def _select_one_per_group(
    agg_function: str,
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, str],
) -> DataFrame:
    value_columns = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    row_sql = f"{agg_function}(struct({value_columns}), struct({', '.join(order)}))"
    # This runs as a sort-based aggregate. A leading hash lets the 8-byte sort prefix resolve nearly every comparison.
    key_hash = expr(f"xxhash64({', '.join(keys)}) AS _hash")
    return aggregate(df, [key_hash, *keys], _chosen=row_sql, **aggregates).selectExpr(
        *keys, "_chosen.*", *aggregates
    )
