"""Pushdown predicates that limit a table scan to the data that new rows can match."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from wakeline.plans.grouping import aggregate

MAX_RANGES = 64

MAX_PUSHED_VALUES = 512
"""The maximum number of individual values worth pushing down to a scan."""


def build_range_predicate(df: DataFrame, source_col: str, position_col: str) -> Column:
    """Build a predicate that covers every row of `df`, using the range of `position_col` for each source.

    Spark pushes it down to the scan, which skips out-of-range files and pages of a sorted table. With more than
    `MAX_RANGES` sources, adjacent sources share a range. Position 0 means unknown and gets separate ranges.
    """
    is_unknown = expr(f"string({position_col}) <=> '0' AS is_unknown")
    bounds = aggregate(
        df,
        [source_col, is_unknown],
        low=f"min({position_col})",
        high=f"max({position_col})",
    )
    ranges = aggregate(
        bounds.selectExpr(
            "*",
            f"ntile({MAX_RANGES}) OVER (PARTITION BY is_unknown ORDER BY {source_col}) AS band",
        ),
        ["is_unknown", "band"],
        first_source=f"min({source_col})",
        last_source=f"max({source_col})",
        low="min(low)",
        high="max(high)",
    )
    conditions = (
        col(source_col).between(row.first_source, row.last_source)
        & col(position_col).between(row.low, row.high)
        for row in ranges.take(2 * MAX_RANGES)
    )
    return reduce(or_, conditions, lit(False))


def build_in_predicate(column: str, values: Iterable[int]) -> str:
    """Build a SQL predicate that limits a scan of a table sorted by `column` to the pages containing `values`."""
    # Batch the values, because Parquet treats an IN list of more than ten as a single min/max range.
    in_lists = (
        ", ".join(f"{value}L" for value in batch)
        for batch in batched(sorted(values), 10)
    )
    return " OR ".join(f"{column} IN ({in_list})" for in_list in in_lists) or "false"
