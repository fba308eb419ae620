"""Skew-tolerant running aggregates over ordered groups.

Most change log queries look back or ahead within a group: the open transaction of a run, the
previous version of a row, the sequence number of a message. A window function computes these, but
sorts each group in one task, and one source or key may hold a third of all rows.

A `Timeline` range-partitions skewed groups into slices of consecutive rows, using sampled
boundaries, and evaluates the window within each slice:

1. Each slice of a skewed group is aggregated to one summary row.
2. A window over the summaries computes what the other slices contribute to each slice.
3. That contribution is added as seed rows, one at each end of the slice, which are dropped after the window.

Seed rows share a shuffle with the data. The sample only affects task balance: results are exact
for any boundaries, and without boundaries the plan is a single window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from wakeline.plans.cuts import RangeBoundaries
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize
from wakeline.plans.skew import SLICES_PER_SKEWED_GROUP, MIN_SKEW_THRESHOLD_ROWS

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate over a timeline, with the SQL templates needed to merge it across slices."""

    value: Column
    along: str
    """Aggregates `{value}` over `{window}`, excluding the current row."""
    summary: str
    """Reduces `{value}` over one slice, ordered by `{position}`, to that slice's partial aggregate."""
    result: str = "{others}"
    """Combines the aggregate of the other rows, `{others}`, with the current row's `{value}`."""


def previous_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null `value` before each row."""
    return RunningAggregate(
        value,
        along=f"last({{value}}) IGNORE NULLS OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
    )


def next_non_null(value: Column) -> RunningAggregate:
    """Return the nearest non-null `value` after each row."""
    return RunningAggregate(
        value,
        along="lead({value}) IGNORE NULLS OVER ({window})",
        summary="min_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the maximum `value` up to and including each row."""
    return RunningAggregate(
        value,
        along=f"max({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="max({value})",
        result="greatest({value}, {others})",
    )


def running_count(condition: str = "true") -> RunningAggregate:
    """Count the rows that match the SQL `condition`, up to and including each row."""
    return running_sum(expr(f"if({condition}, 1L, 0L)"))


def running_sum(value: Column) -> RunningAggregate:
    """Sum `value`, which must be non-null, up to and including each row."""
    return RunningAggregate(
        value,
        along=f"sum({{value}}) OVER ({{window}} {_PRECEDING_ROWS_FRAME})",
        summary="sum({value})",
        result="{value} + coalesce({others}, 0)",
    )


@dataclass(frozen=True)
class Scan:
    """Running aggregates that share a window, keyed by output column name."""

    values: Mapping[str, RunningAggregate]
    within: Sequence[str] = ()
    """Additional partition columns that subdivide the timeline's groups."""
    then_by: Sequence[str] = ()
    """Columns that break ties in the timeline's order."""
    contributors: Callable[[], DataFrame] | None = None
    """An optional, cheaper way to read only the rows with non-null values."""

    @property
    def inputs(self) -> dict[str, Column]:
        """The input expressions to aggregate, keyed by helper column name."""
        return {f"_{name}": agg.value for name, agg in self.values.items()}


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` per `keys` in `order`. Reads `df` more than once, so materialize expensive inputs first."""
    return Timeline(df, keys, order).annotate(df, Scan(aggregates))


class Timeline:
    """A range partitioning of a table's ordered groups into slices.

    `order` names integer or timestamp columns. A group at the skew threshold is split into `fineness`
    slices, and a larger one into more slices of the same size. By default, groups of up to
    `min_skew_threshold` rows are not split.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        fineness: int = SLICES_PER_SKEWED_GROUP,
        min_skew_threshold: int = MIN_SKEW_THRESHOLD_ROWS,
    ) -> None:
        dtypes = dict(df.dtypes)
        order_exprs = [
            f"unix_micros({name})" if dtypes[name] == "timestamp" else f"bigint({name})"
            for name in order
        ]
        self._keys, self._order = list(keys), list(order)
        self._cuts = RangeBoundaries(
            df,
            f"xxhash64({', '.join(keys)})",
            f"array({', '.join(order_exprs)})",
            fineness,
            min_skew_threshold,
        )

    def annotate(
        self, df: DataFrame, *scans: Scan, history: DataFrame | None = None
    ) -> DataFrame:
        """Add the aggregates in `scans` to `df`. All scans share one shuffle if the first has no `within`.

        Rows in `history` contribute to the aggregates but are not returned.
        """
        flagged_df = df.selectExpr("*", "true AS _wanted")
        sliced_df = self._cuts.sliced(_union_optional(flagged_df, history)).selectExpr(
            "*", "0 AS _edge"
        )
        sliced_df = sliced_df.withColumns(
            {name: value for scan in scans for name, value in scan.inputs.items()}
        )
        if self._cuts.most:
            for scan in scans:
                sliced_df = _union_optional(sliced_df, self._seeds(df, scan, history))

        for scan in scans:
            window = _window(
                [*self._keys, "_slice", *scan.within],
                ["_edge", *self._order, *scan.then_by],
            )
            result_columns = {
                name: expr(
                    agg.result.format(
                        value=f"_{name}",
                        others=_aggregate_other_rows(name, agg, window),
                    )
                )
                for name, agg in scan.values.items()
            }
            sliced_df = sliced_df.withColumns(result_columns)
        return sliced_df.where("_wanted").selectExpr(
            *df.columns, *(name for scan in scans for name in scan.values)
        )

    def by_slice(self, df: DataFrame) -> GroupedData:
        """Group `df` by slice, for operations that can process each part of a group independently."""
        return self._cuts.sliced(df).groupBy(*self._keys, "_slice")

    def in_turns(self, df: DataFrame, max_tracks: int) -> list[Iterator[DataFrame]]:
        """Distribute groups across independent tracks, for processing that must stay ordered within each group.

        A track is an iterator of batches: the first slice of each of its groups, then the second, and so on.
        Non-skewed groups share one track with a single batch. `max_tracks` must be at least 2.
        """
        if not self._cuts.most:
            return [iter([df])]
        skewed_df = self._cuts.sliced(self._cuts.of_long_groups(df).drop("_n_cuts"))
        track_col = pmod(xxhash64(*self._keys), lit(max_tracks - 1))
        materialized_df = materialize(
            skewed_df.withColumn("_track", track_col).hint(
                "rebalance", "_track", "_slice"
            ),
            "_track",
            "_slice",
        )

        def iter_batches(track_id: int, last_slice: int) -> Iterator[DataFrame]:
            for slice_id in range(last_slice + 1):
                yield materialized_df.where(
                    f"_track = {track_id} AND _slice = {slice_id}"
                ).select(*df.columns)

        tracks = aggregate(
            materialized_df, ["_track"], last_slice="max(_slice)"
        ).collect()
        return [
            iter([self._cuts.of_short_groups(df)]),
            *(iter_batches(*track) for track in tracks),
        ]

    def _seeds(self, df: DataFrame, scan: Scan, history: DataFrame | None) -> DataFrame:
        """Build leading and trailing seed rows for each slice of a skewed group, with the other slices' contribution."""
        keys = [*self._keys, *scan.within]
        position = f"struct({', '.join([*self._order, *scan.then_by])})"
        contributors_df = _union_optional(
            scan.contributors() if scan.contributors else df, history
        )
        summaries_df = aggregate(
            self._cuts.sliced(
                self._cuts.of_long_groups(contributors_df).drop("_n_cuts")
            ).withColumns(scan.inputs),
            [*keys, "_slice"],
            **{
                f"_{name}": agg.summary.format(value=f"_{name}", position=position)
                for name, agg in scan.values.items()
            },
        )
        if scan.contributors:
            summaries_df = self._with_empty_slices(
                summaries_df, keys, list(scan.inputs)
            )
        cross_slice_window = _window(keys, ["_slice"])
        seed_exprs = [
            f"{_aggregate_other_rows(name, agg, cross_slice_window)} AS _{name}"
            for name, agg in scan.values.items()
        ]
        return summaries_df.selectExpr(*keys, "_slice", *seed_exprs).selectExpr(
            "*", "explode(array(-1, 1)) AS _edge"
        )

    def _with_empty_slices(
        self, summaries_df: DataFrame, keys: list[str], value_columns: list[str]
    ) -> DataFrame:
        """Add null summary rows for slices with no contributing rows, so that they also receive seed rows."""
        cross_slice_window = _window(keys, ["_slice"])
        return (
            self._cuts.of_long_groups(summaries_df)
            .selectExpr(
                "*",
                f"if(lag(_slice) OVER ({cross_slice_window}) IS NULL, 0, _slice) AS _from",
                f"coalesce(lead(_slice) OVER ({cross_slice_window}) - 1, _n_cuts) AS _to",
            )
            .selectExpr("*", "explode(sequence(_from, _to)) AS _each")
            .selectExpr(
                *keys,
                "_each AS _slice",
                *(
                    f"if(_each = _slice, {name}, NULL) AS {name}"
                    for name in value_columns
                ),
            )
        )


def _union_optional(df: DataFrame, other_df: DataFrame | None) -> DataFrame:
    return (
        df if other_df is None else df.unionByName(other_df, allowMissingColumns=True)
    )


def _window(keys: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"


def _aggregate_other_rows(name: str, agg: RunningAggregate, window: str) -> str:
    return agg.along.format(value=f"_{name}", window=window)
