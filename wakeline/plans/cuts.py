"""Range boundaries for splitting skewed groups into slices.

Slices have a bounded row count, so the number of boundaries grows with the data and they are stored in tables. They
form a search tree per group, with one table per level. Assigning a row to its slice takes one join per level, each
of which attaches at most `FAN_OUT - 1` boundaries. One level is enough for groups of a few hundred million rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import broadcast_if_small, materialize_and_check_size
from wakeline.plans.skew import sample_groups

_FAN_OUT_BITS = 8
FAN_OUT = 1 << _FAN_OUT_BITS


class RangeBoundaries:
    """Evenly spaced range boundaries for each skewed group in `df`.

    `group` is a SQL expression for a numeric group ID, and `sort_key` is a SQL expression for an array of numbers.
    """

    def __init__(
        self, df: DataFrame, group: str, sort_key: str, fineness: int, min_rows: int
    ) -> None:
        self._group = group
        self._point = sort_key
        self._levels = []

        self.most = 0
        """The number of boundaries in the largest group."""

        sample = sample_groups(
            df.selectExpr(f"{group} AS _group", f"{sort_key} AS point"), min_rows
        )
        if sample is None:
            return
        stride = math.ceil(sample.long_count / fineness)
        ranked = sample.rows.selectExpr(
            "*",
            "row_number() OVER (PARTITION BY _group ORDER BY point) AS place",
            "count(*) OVER (PARTITION BY _group) AS samples",
        )
        boundaries = ranked.where(
            f"samples > {sample.long_count} AND place % {stride} = 0"
        ).selectExpr(
            "_group",
            "point",
            f"place div {stride} AS number",
            f"samples div {stride} AS _n_cuts",
        )
        # Boundaries are numbered from 1. The trailing zero bits of that number determine the boundary's tree level.
        with_level = boundaries.selectExpr(
            "*", f"int(bit_count((number & -number) - 1) div {_FAN_OUT_BITS}) AS level"
        )
        node_id = expr(f"shiftright(number, {_FAN_OUT_BITS} * (level + 1)) AS _node")
        tree, is_small = materialize_and_check_size(
            aggregate(
                with_level,
                ["_group", "_n_cuts", "level", node_id],
                _cuts="sort_array(collect_list(point))",
            )
        )
        self.most = tree.selectExpr("coalesce(max(_n_cuts), 0)").first()[0]
        for level in range(math.ceil(self.most.bit_length() / _FAN_OUT_BITS)):
            nodes = tree.where(f"level = {level}").drop("level")
            self._levels.append(
                broadcast(nodes) if is_small else broadcast_if_small(nodes)
            )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries in each row's group that are at or before its sort key."""
        result = df.withColumn("_slice", lit(0).cast("bigint"))
        if not self.most:
            return result
        result = result.selectExpr(
            "*", f"{self._group} AS _group", f"{self._point} AS _point"
        )
        for level, nodes in reversed(list(enumerate(self._levels))):
            # The slice index accumulated from higher levels is the ID of the node to search at this level.
            with_node = result.withColumnRenamed("_slice", "_node")
            searched = _binary_search(
                with_node.join(nodes.drop("_n_cuts"), ["_group", "_node"], "left"),
                self.most,
            )
            result = searched.withColumn(
                "_slice", expr(f"_node * {FAN_OUT} + _passed")
            ).drop("_node", "_passed")
        return result.drop("_group", "_point")

    def of_long_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of skewed groups, with each group's boundary count as `_n_cuts`."""
        return self._against_long_groups(df, "inner")

    def of_short_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows of groups that are not skewed."""
        return self._against_long_groups(df, "left_anti")

    def _against_long_groups(self, df: DataFrame, how: str) -> DataFrame:
        boundary_counts = self._levels[0].where("_node = 0").select("_group", "_n_cuts")
        return (
            df.selectExpr("*", f"{self._group} AS _group")
            .join(boundary_counts, "_group", how)
            .drop("_group")
        )


def _binary_search(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Replace `_cuts` with `_passed`, the number of boundaries at or before `_point`.

    Each search step is a projection, so Spark can compile it with code generation.
    """
    df = df.withColumn("_passed", lit(0))
    for bit in reversed(range(min(max_boundaries.bit_length(), _FAN_OUT_BITS))):
        candidate = f"_passed + {1 << bit}"
        df = df.withColumn(
            "_passed",
            expr(f"if(get(_cuts, {candidate} - 1) <= _point, {candidate}, _passed)"),
        )
    return df.drop("_cuts")
