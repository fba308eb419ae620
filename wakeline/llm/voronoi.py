"""Executor-side steps of a metric-space similarity join.

See Jacox and Samet, "Metric Space Similarity Joins" (2008). Jaccard distance (1 - Jaccard index) is a metric,
and similar sets are within a `radius` of each other. Each set is assigned to the Voronoi *cell* of its nearest
pivot. By the triangle inequality, it can have a match in another cell only if that cell's pivot is at most
two radii further away, and only then is it replicated to the *window* between the two cells. Every cell and
window is a smaller *region* that is joined recursively, and each pair is compared in only one of them.

In a cell, all sets have `side` 0 and are self-joined. In a window, side 1 is only joined with side 2.

Each cell has two parts: the *core*, whose sets are similar to the pivot itself, and the rest. When only
connected components are needed, cores already connected through their pivots are not joined. This avoids
quadratic cost on large clusters of near-duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from math import isqrt

import numpy as np
import pyarrow as pa

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    flatten_lists,
    to_numpy,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix_hash64,
)
from wakeline.llm.shingles import JaccardSimilarity

register_module_by_value(__name__)

SET_COLUMNS = ["doc_id", "side", "shingles", "centrality"]
LINK_SCHEMA = "doc_id BIGINT, other_id BIGINT, similarity DOUBLE"
ROUTED_SCHEMA = (
    f"{LINK_SCHEMA}, child INT, side INT, shingles ARRAY<BIGINT>, centrality BIGINT"
)
"""Each row is either a set assigned to a `child` region or a link found during routing."""

N_PIVOTS = 8
_MAX_LEAF_SETS = 2 * N_PIVOTS
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class VoronoiSimilarityJoin:
    """Finds all links between similar sets if `every_link` is set, otherwise enough to preserve connected components."""

    similarity: JaccardSimilarity
    every_link: bool

    def split(self, members: pa.Table, pivots: pa.Table) -> pa.Table:
        """Partition any subset of a region's `members` into the cells and windows defined by its `pivots`."""
        pivots_first = [
            pivots.sort_by("slot").select(SET_COLUMNS),
            members.select(SET_COLUMNS),
        ]
        table = pa.concat_tables(pivots_first, promote_options="permissive")
        region = _Region(self, table)
        rows = np.arange(pivots.num_rows, table.num_rows)
        rows, child_ids, sides = region.route(
            rows, to_numpy(table["side"])[rows], np.arange(pivots.num_rows)
        )
        routed = (
            table.take(rows)
            .drop_columns("side")
            .add_column(1, "child", [child_ids])
            .add_column(2, "side", [sides])
        )
        return pa.concat_tables([region.links(), routed], promote_options="permissive")

    def join(self, members: pa.Table) -> pa.Table:
        """Return the links of a region that fits in a single task."""
        region = _Region(self, members)
        region.join(np.arange(members.num_rows), to_numpy(members["side"]), leaf_sets=0)
        return region.links()


class _Region:
    """A task's shingle sets, indexed by row, and the links found between them."""

    def __init__(self, settings: VoronoiSimilarityJoin, table: pa.Table) -> None:
        self._similarity = settings.similarity
        self._every_link = settings.every_link
        self._ids = to_numpy(table["doc_id"])
        shingles, self._offsets = flatten_lists(table["shingles"])
        unique_shingles, self._codes = np.unique(shingles, return_inverse=True)
        self._sizes = np.diff(self._offsets)
        self._marks = np.zeros(len(unique_shingles), np.int32)
        self._components = np.arange(table.num_rows)
        self._links = [(self._ids[:0], self._ids[:0], np.zeros(0))]

    def links(self) -> pa.Table:
        doc_ids, other_ids, similarity = map(np.concatenate, zip(*self._links))
        return pa.table(
            {"doc_id": doc_ids, "other_id": other_ids, "similarity": similarity}
        )

    def join(
        self, rows: np.ndarray, sides: np.ndarray, leaf_sets: int = _MAX_LEAF_SETS
    ) -> None:
        """Join a region by recursively partitioning it around up to sqrt(n) pivots, as long as that saves comparisons.

        Otherwise, or with at most `leaf_sets` candidate pairs per set, fall back to pairwise comparison.
        """
        if (
            not _count_pairs(sides)
            or not self._every_link
            and np.ptp(self._components[rows]) == 0
        ):
            return
        if _count_pairs(sides) > leaf_sets * len(rows):
            pivots = rows[
                np.argsort(mix_hash64(self._ids[rows] + len(rows)))[
                    : min(isqrt(len(rows)), N_PIVOTS)
                ]
            ]
            child_rows, child_ids, child_sides = self.route(rows, sides, pivots)
            partitions = [
                slice(start, end) for start, end in pairwise(run_offsets(child_ids))
            ]
            if sum(
                _count_pairs(child_sides[partition]) for partition in partitions
            ) <= 0.75 * _count_pairs(sides):
                for partition in partitions:
                    self.join(child_rows[partition], child_sides[partition])
                return
        self._compare(rows, sides)

    def route(
        self, rows: np.ndarray, sides: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Assign rows to cells and windows. Return the row indices, child ids and sides, sorted by child id."""
        intersection, union = self._overlaps(pivots, rows)
        distances = 1 - intersection / union
        is_linked = self._similarity.links(intersection, union)
        nearest = distances.argmin(axis=1)
        in_core = is_linked[np.arange(len(rows)), nearest]

        margin = 2 * float(1 - self._similarity.threshold) + _FLOAT_TOLERANCE
        may_match_core = distances <= margin
        may_match_rest = distances <= distances.min(axis=1, keepdims=True) + margin
        if not self._every_link:
            pivot_overlaps = self._overlaps(pivots, pivots)
            for i, pivot in enumerate(pivots):
                self._link(
                    pivot, pivots, pivot_overlaps[0][:, i], pivot_overlaps[1][:, i]
                )
            # Use only pivot-to-pivot links here, since only those are consistent across all partitions of a region.
            pivot_components = self._components[pivots]
            may_match_core &= ~(
                in_core[:, None]
                & (pivot_components[nearest][:, None] == pivot_components)
            )
            for i, pivot in enumerate(pivots):
                self._link(pivot, rows, intersection[:, i], union[:, i])

        member_indices, other_cell = np.nonzero(
            np.concatenate([may_match_core, may_match_rest], axis=1)
        )
        own_cell = np.where(in_core, nearest, nearest + len(pivots))[member_indices]
        side = sides[member_indices]
        side = np.where(
            side == 0, (own_cell < other_cell) + 2 * (own_cell > other_cell), side
        ).astype(np.int32)
        child_ids = np.where(
            side == 2,
            other_cell * 2 * N_PIVOTS + own_cell,
            own_cell * 2 * N_PIVOTS + other_cell,
        ).astype(np.int32)
        order = np.argsort(child_ids, kind="stable")
        return rows[member_indices][order], child_ids[order], side[order]

    def _compare(self, rows: np.ndarray, sides: np.ndarray) -> None:
        """Compute the exact similarity of every pair in a region, one probe set against all its candidates at a time."""
        is_cell = sides[0] == 0
        probes, candidates = (
            (rows[:-1], rows)
            if is_cell
            else sorted((rows[sides == 1], rows[sides == 2]), key=len)
        )
        codes, offsets = self._gather(candidates)
        for i, probe in enumerate(probes, 1):
            skip = i if is_cell else 0
            intersection = self._common(
                probe, codes[offsets[skip] :], offsets[skip:] - offsets[skip]
            )
            self._link(
                probe,
                candidates[skip:],
                intersection,
                self._sizes[probe] + self._sizes[candidates[skip:]] - intersection,
            )

    def _link(
        self,
        row: int,
        candidates: np.ndarray,
        intersection: np.ndarray,
        union: np.ndarray,
    ) -> None:
        """Link `row` to all its matches if `every_link` is set, otherwise to one match per not yet connected component."""
        matches = np.flatnonzero(self._similarity.links(intersection, union))
        if not self._every_link:
            matches = matches[
                self._components[candidates[matches]] != self._components[row]
            ]
            if len(matches):
                matched_components, first_indices = np.unique(
                    self._components[candidates[matches]], return_index=True
                )
                self._components[np.isin(self._components, matched_components)] = (
                    self._components[row]
                )
                matches = matches[first_indices]
        if len(matches):
            other_ids = self._ids[candidates[matches]]
            self._links.append(
                (
                    np.full_like(other_ids, self._ids[row]),
                    other_ids,
                    intersection[matches] / union[matches],
                )
            )

    def _overlaps(
        self, pivots: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes, indexed by row and pivot."""
        codes, offsets = self._gather(rows)
        intersection = np.stack(
            [self._common(pivot, codes, offsets) for pivot in pivots], axis=1
        )
        return (
            intersection,
            self._sizes[rows][:, None] + self._sizes[pivots] - intersection,
        )

    def _gather(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._codes[
            concat_ranges(self._offsets[rows], self._sizes[rows])
        ], lengths_to_offsets(self._sizes[rows])

    def _common(self, row: int, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        row_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
        self._marks[row_codes] = 1
        intersection = np.add.reduceat(
            self._marks.take(codes), offsets[:-1], dtype=np.int32
        )
        self._marks[row_codes] = 0
        return intersection.astype(np.int64)


def _count_pairs(sides: np.ndarray) -> int:
    n_cell, n_left, n_right = np.bincount(sides, minlength=3).tolist()
    return n_cell * (n_cell - 1) // 2 + n_left * n_right
