"""Exact Jaccard similarity self-join on word shingles, implemented as a metric-space join.

Regions are recursively partitioned around pivots into Voronoi cells and boundary windows (see `voronoi`):
level by level across the cluster until each fits in a task, then locally within that task.

Pivots cannot separate unrelated texts, which are all at distance 1 from each other and would be
replicated to every window. The initial regions are therefore the connected components of texts that share
rare signatures (see `shingles`), rather than the whole corpus. This blocking step loses no similar pairs.

Texts are tokenized on ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    list_column,
    lengths_to_offsets,
    positions_within_rows,
    offsets_to_row_indices,
    run_offsets,
)
from wakeline.llm.copies import DIGEST_SQL, ExactDuplicates, find_exact_duplicates
from wakeline.llm.resources import compute_partition_count, run_in_steps
from wakeline.llm.shared_keys import KeyCountLookup, map_with_key_counts
from wakeline.llm.shingles import JaccardSimilarity
from wakeline.llm.voronoi import (
    LINK_SCHEMA,
    N_PIVOTS,
    ROUTED_SCHEMA,
    SET_COLUMNS,
    VoronoiSimilarityJoin,
)
from wakeline.plans.graphs import find_connected_components
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize

register_module_by_value(__name__)

SHINGLES_PER_TASK = 1 << 19
"""Approximate maximum number of shingles joined in one task. Does not affect results."""
MIN_SHINGLES_PER_TASK = 1 << 15
"""Regions with fewer shingles are not worth distributing across tasks, even on an idle cluster."""

_ROW_WEIGHT_SQL = "size(shingles) + 32"
"""A shingle set's contribution to task load. The constant overhead limits the number of tiny sets per task."""
_SAMPLING_HASH_SQL = "xxhash64(region, doc_id, shingles)"
"""Hash that distributes a region's shingle sets, even when they share a `doc_id`."""
_PROFILE_SCHEMA = (
    "doc_id BIGINT, digest BINARY, n_shingles BIGINT, signatures ARRAY<BIGINT>, shingles ARRAY<BIGINT>, "
    "centrality BIGINT"
)
"""`centrality` is the frequency of a text's rarest signature. Among near duplicates, the original scores highest."""


class _JoinResult(NamedTuple):
    copies: ExactDuplicates
    profiles: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`. A text
    shorter than `shingle_words` forms a single shingle. Null texts and texts without words are never linked.
    Rows that share a `doc_id` are treated as one document with the union of their links. Rows with a null
    `doc_id` are never linked and have a null component. Other columns are ignored, and empty input
    produces an empty result.
    """

    def build_groups() -> DataFrame:
        duplicates, profiles, links = _run_similarity_join(
            docs, shingle_words, threshold, task_shingles, every_link=False
        )
        shingle_counts = LookupTable(profiles.select("digest", "n_shingles").distinct())
        with_counts = shingle_counts.join_to(
            duplicates.digests, ["digest"], salt_by=["doc_id"]
        )
        with_roots = _find_component_roots(links).join_to(
            with_counts, ["doc_id"], "left", salt_by=["digest"]
        )
        return with_roots.selectExpr(
            "doc_id", "n_shingles", "coalesce(root, doc_id) AS component_id"
        )

    return run_in_steps(docs.sparkSession, build_groups)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    task_shingles: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return the links behind `find_near_duplicate_groups`: `doc_id`, a smaller `other_id` and their `similarity`.

    An exact duplicate is paired only with the first document with the same text, which represents it in all other
    pairs. Unlike the groups, the result lists every link between distinct texts, so it grows with the link count.
    """

    def build_pairs() -> DataFrame:
        links = _run_similarity_join(
            docs, shingle_words, threshold, task_shingles, every_link=True
        ).links
        return aggregate(links, ["doc_id", "other_id"], similarity="max(similarity)")

    return run_in_steps(docs.sparkSession, build_pairs)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each group from `find_near_duplicate_groups`, unchanged.

    If several rows share that id, the one whose JSON sorts first is kept. All rows with a null `doc_id` are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold).where(
        "doc_id IS NOT NULL"
    )
    doc_stats = aggregate(
        groups,
        ["doc_id"],
        is_first="bool_and(doc_id = component_id)",
        n_rows="count(*)",
    )
    duplicate_ids = LookupTable(
        doc_stats.where("NOT is_first OR n_rows > 1").drop("n_rows")
    )
    rows = duplicate_ids.join_to(
        docs.selectExpr("doc_id", "struct(*) AS doc"),
        ["doc_id"],
        "left",
        salt_by=["doc.text"],
    )
    unique_docs = rows.where("is_first IS NULL").select("doc.*")
    if duplicate_ids.rows.where("is_first").isEmpty():
        return unique_docs
    return unique_docs.union(
        aggregate(
            rows.where("is_first"), ["doc_id"], doc="min_by(doc, to_json(doc))"
        ).select("doc.*")
    )


def _run_similarity_join(
    docs: DataFrame,
    shingle_words: int,
    threshold: float,
    task_shingles: int,
    every_link: bool,
) -> _JoinResult:
    similarity = JaccardSimilarity(
        shingle_words, Fraction(threshold).limit_denominator(10**6)
    )
    duplicates = find_exact_duplicates(docs)
    profiles = materialize(
        map_with_key_counts(
            duplicates.first.selectExpr("doc_id", "text", f"{DIGEST_SQL} AS digest"),
            ["doc_id", "digest"],
            duplicates.total_bytes,
            lambda block: _Signatures(similarity, block).keys,
            lambda block, lookup_counts: _Signatures(similarity, block).profiles(
                lookup_counts
            ),
            _PROFILE_SCHEMA,
        )
    )
    task_shingles = min(task_shingles, _compute_task_shingle_limit(profiles))
    links = _join_regions(
        _assign_initial_regions(profiles),
        VoronoiSimilarityJoin(similarity, every_link),
        task_shingles,
    )

    empty_texts = LookupTable(
        profiles.where("n_shingles = 0").select("digest", "n_shingles").distinct()
    )
    exact_matches = empty_texts.join_to(
        duplicates.later, ["digest"], "left", salt_by=["doc_id"]
    ).where("n_shingles IS NULL")
    links = links.union(exact_matches.selectExpr("doc_id", "first_id", "1D")).where(
        "doc_id != other_id"
    )
    ordered_ids = (
        "greatest(doc_id, other_id) AS doc_id",
        "least(doc_id, other_id) AS other_id",
    )
    return _JoinResult(
        duplicates, profiles, links.selectExpr(*ordered_ids, "similarity")
    )


def _find_component_roots(links: DataFrame) -> LookupTable:
    """Map each non-root `doc_id` to `root`, the smallest id in its component. Links must have `other_id < doc_id`."""
    edges = links.selectExpr("0 AS graph", "doc_id AS node", "other_id AS parent")
    return LookupTable(
        find_connected_components(edges, ["graph"]).selectExpr("node AS doc_id", "root")
    )


def _compute_task_shingle_limit(profiles: DataFrame) -> int:
    """Return twice the mean shingles per partition, subject to a minimum. Larger regions would be stragglers."""
    total_shingles = (
        profiles.where("size(signatures) > 0").selectExpr("sum(n_shingles)").first()[0]
        or 0
    )
    return max(
        2 * total_shingles // compute_partition_count(profiles.sparkSession, 0),
        MIN_SHINGLES_PER_TASK,
    )


def _assign_initial_regions(profiles: DataFrame) -> DataFrame:
    """Assign candidate shingle sets to regions so that no similar pair spans two regions."""
    candidates = profiles.where("doc_id IS NOT NULL AND size(signatures) > 0")
    postings = candidates.selectExpr("doc_id", "explode(signatures) AS signature")
    id_ranges = aggregate(
        postings, ["signature"], other_id="min(doc_id)", last_id="max(doc_id)"
    )
    min_ids = LookupTable(id_ranges.where("other_id < last_id").drop("last_id"))
    roots = _find_component_roots(
        min_ids.join_to(postings, ["signature"], salt_by=["doc_id"]).where(
            "doc_id > other_id"
        )
    )
    passthrough_columns = "doc_id", "shingles", "centrality"
    return roots.join_to(candidates, ["doc_id"], "left", salt_by=["digest"]).selectExpr(
        "array(coalesce(root, doc_id)) AS region",
        "bigint(NULL) AS parent_load",
        "0 AS side",
        *passthrough_columns,
    )


def _join_regions(
    members: DataFrame, join: VoronoiSimilarityJoin, task_shingles: int
) -> DataFrame:
    """Return the links from all regions. Each iteration joins the leaf regions and splits the rest."""
    links = []
    while True:
        plans = LookupTable(_plan_region_splits(members, task_shingles))
        with_plans = plans.join_to(members, ["region"], salt_by=["doc_id"])
        tiles = _assign_tiles(with_plans.where("NOT is_split")).groupBy(
            "region", "tile"
        )
        links.append(tiles.applyInArrow(lambda tile: join.join(tile), LINK_SCHEMA))
        if plans.rows.where("is_split").isEmpty():
            return reduce(DataFrame.union, links)
        routed = materialize(_split(with_plans.where("is_split"), join, task_shingles))
        links.append(
            routed.where("child IS NULL").select("doc_id", "other_id", "similarity")
        )
        members = routed.where("child IS NOT NULL").selectExpr(
            "array_append(region, bigint(child)) AS region",
            "load AS parent_load",
            *SET_COLUMNS,
        )


def _plan_region_splits(members: DataFrame, task_shingles: int) -> DataFrame:
    """Plan each region with candidate pairs: split at pivots (`is_split`), or choose a chunk count for each side.

    Splitting continues while both sides exceed the task limit and the region is substantially smaller than its parent.
    """
    side_predicates = {"left": "side != 2", "right": "side != 1"}
    region_stats = aggregate(
        members,
        ["region"],
        n_sets="count(*)",
        load=f"sum({_ROW_WEIGHT_SQL})",
        parent_load="max(parent_load)",
        **{
            f"{side}_pieces": f"least(count_if({predicate}), ceil(2 * sum(if({predicate}, {_ROW_WEIGHT_SQL}, 0)) / {task_shingles}))"
            for side, predicate in side_predicates.items()
        },
    )
    fits_in_task = f"load <= {task_shingles}"
    has_shrunk = "coalesce(load < 0.75 * parent_load, true)"
    return region_stats.where(
        "n_sets > 1 AND least(left_pieces, right_pieces) > 0"
    ).selectExpr(
        "region",
        "load",
        *(
            f"if({fits_in_task}, 1, {side}_pieces) AS {side}_pieces"
            for side in side_predicates
        ),
        f"NOT {fits_in_task} AND least(left_pieces, right_pieces) > 2 AND {has_shrunk} AS is_split",
    )


def _split(
    members: DataFrame, join: VoronoiSimilarityJoin, task_shingles: int
) -> DataFrame:
    """Select each region's pivots, replicate them to each of its partitions, and route members to child regions.

    The first pivot is the most central set, so its core absorbs its many near duplicates. The others are random.
    """
    n_partitions = f"ceil(4 * load / {task_shingles})"
    hashed = members.selectExpr("*", f"{_SAMPLING_HASH_SQL} AS draw")
    pivots = aggregate(
        hashed.selectExpr(
            "*", f"explode(array(0, 1 + pmod(draw, {N_PIVOTS - 1}))) AS slot"
        ),
        ["region", "load", "slot"],
        pivot=f"max_by(struct({', '.join(SET_COLUMNS)}), struct(if(slot = 0, centrality, 0), draw))",
    ).selectExpr(
        "region",
        "load",
        "slot",
        "pivot.*",
        f"explode(sequence(0L, {n_partitions} - 1)) AS part",
    )
    partitioned = hashed.selectExpr(
        "region", "load", f"pmod(xxhash64(draw), {n_partitions}) AS part", *SET_COLUMNS
    )

    def route_partition(
        key: tuple[pa.Scalar, ...], partition: pa.Table, region_pivots: pa.Table
    ) -> pa.Table:
        routed = join.split(partition, region_pivots)
        region, load = (pa.repeat(value, routed.num_rows) for value in key[:2])
        return routed.append_column("region", region).append_column("load", load)

    group_keys = ["region", "load", "part"]
    cogroups = partitioned.groupBy(*group_keys).cogroup(
        materialize(pivots).groupBy(*group_keys)
    )
    return cogroups.applyInArrow(
        route_partition, f"{ROUTED_SCHEMA}, region ARRAY<BIGINT>, load BIGINT"
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign a tile to each left/right chunk pair, for regions that pivots cannot shrink. Most need only one tile."""
    chunk_pairs = members.selectExpr(
        "*",
        f"pmod({_SAMPLING_HASH_SQL}, if(side = 2, right_pieces, left_pieces)) AS own",
        "explode(sequence(0L, if(side = 2, left_pieces, right_pieces) - 1)) AS other",
    )
    with_sides = chunk_pairs.withColumn(
        "side", expr("if(side = 0, int(own < other) + 2 * int(own > other), side)")
    )
    tile_expr = "if(side = 2, array(other, own), array(own, other)) AS tile"
    return with_sides.selectExpr("region", tile_expr, "doc_id", "side", "shingles")


class _Signatures:
    """Shingle sets for a block of texts, with the `keys` of all their signature families."""

    def __init__(self, similarity: JaccardSimilarity, block: pa.Table) -> None:
        self._similarity = similarity
        self._block = block
        self._sets = similarity.sets(block["text"])
        families = [
            (row, keys)
            for row, shingles in enumerate(self._sets)
            for keys in similarity.signatures(shingles)
        ]
        self._rows = np.array([row for row, _ in families], np.int64)
        self._offsets = lengths_to_offsets([len(keys) for _, keys in families])
        self.keys = np.concatenate(
            [np.zeros(0, np.int64), *(keys for _, keys in families)]
        )

    def profiles(self, lookup_counts: KeyCountLookup) -> pa.Table:
        """Return each text's shingle count, the shared signatures among its rarest and, if any, its shingle set."""
        sizes = np.array([len(shingles) for shingles in self._sets], np.int64)
        counts, centrality = lookup_counts(self.keys), np.zeros_like(sizes)
        np.maximum.at(
            centrality, self._rows, np.minimum.reduceat(counts, self._offsets[:-1])
        )
        keys, family_ids, counts = (
            column[counts > 1]
            for column in (self.keys, offsets_to_row_indices(self._offsets), counts)
        )
        order = np.lexsort((keys, counts, family_ids))
        keys, family_ids = keys[order], family_ids[order]

        n_unique = np.diff(self._offsets) - np.bincount(
            family_ids, minlength=len(self._rows)
        )
        rarity_ranks = n_unique[family_ids] + positions_within_rows(
            run_offsets(family_ids)
        )
        is_rare = rarity_ranks <= self._similarity.leeway(sizes[self._rows[family_ids]])
        n_rare = np.bincount(self._rows[family_ids[is_rare]], minlength=len(sizes))
        shingles = np.concatenate(
            [
                np.zeros(0, np.int64),
                *(self._sets[row] for row in np.flatnonzero(n_rare)),
            ]
        )
        return pa.table(
            {
                "doc_id": self._block["doc_id"],
                "digest": self._block["digest"],
                "n_shingles": sizes,
                "signatures": list_column(keys[is_rare], lengths_to_offsets(n_rare)),
                "shingles": list_column(
                    shingles, lengths_to_offsets(sizes * (n_rare > 0))
                ),
                "centrality": centrality,
            }
        )
