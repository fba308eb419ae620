"""Find chain roots and connected components in a number of iterations that is logarithmic in the path length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.functions.workers import register_module_by_value
from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import materialize
from wakeline.plans.timeline import Timeline

register_module_by_value(__name__)


def find_chain_roots(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Follow `parent` links to find each `node`'s root (`start`) and its `distance` from that root.

    A root has a null parent. Uses pointer jumping: each iteration doubles the distance covered by unresolved nodes.
    """
    paths = materialize(
        edges.selectExpr(
            *group_keys,
            "node",
            "coalesce(parent, node) AS start",
            "if(parent IS NULL, 0L, 1L) AS distance",
            "parent IS NULL AS arrived",
        )
    )
    while not (unresolved := paths.where("NOT arrived")).isEmpty():
        next_hops = paths.selectExpr(
            *group_keys, "node AS start", "struct(start, distance, arrived) AS onward"
        )
        extended = unresolved.join(next_hops, [*group_keys, "start"]).selectExpr(
            *group_keys,
            "node",
            "onward.start",
            "distance + onward.distance AS distance",
            "onward.arrived",
        )
        paths = materialize(paths.where("arrived").unionByName(extended))
    return paths.drop("arrived")


def find_connected_components(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Map every `node` to its `root`, the smallest node in its component. Roots themselves are omitted.

    `edges` link an integer `node` to a smaller `parent`. They are rewritten until every component is
    a star, using the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Before those steps, each slice of edges is solved exactly in one task,
    so a group that fits in a slice converges in one iteration. No step increases the edge count.
    """
    while True:
        edges = materialize(edges.select(*group_keys, "node", "parent").distinct())
        slices = Timeline(edges, group_keys, ["node", "parent"], fineness=1).by_slice(
            edges
        )
        stars = materialize(
            slices.applyInArrow(
                lambda table: _contract_local_components(table, group_keys),
                edges.schema,
            )
        )
        if _is_star_forest(stars, group_keys):
            return stars.withColumnRenamed("parent", "root")
        edges = _run_star_contraction(stars, group_keys)


def _run_star_contraction(edges: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node's other parents to its minimum parent, then redirect every edge to its parent's minimum parent."""
    min_parents = LookupTable(
        aggregate(edges, [*group_keys, "node"], lowest="min(parent)")
    )
    relinked = min_parents.join_to(
        edges, [*group_keys, "node"], salt_by=["parent"]
    ).selectExpr(
        *group_keys, "if(parent = lowest, node, parent) AS child", "lowest AS node"
    )
    with_grandparent = min_parents.join_to(
        relinked, [*group_keys, "node"], "left", salt_by=["child"]
    )
    return with_grandparent.selectExpr(
        *group_keys, "child AS node", "coalesce(lowest, node) AS parent"
    )


def _is_star_forest(edges: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr(
        *group_keys, "stack(2, node, true, parent, false) AS (vertex, as_child)"
    )
    degrees = aggregate(
        endpoints,
        [*group_keys, "vertex"],
        parents="count_if(as_child)",
        edges="count(*)",
    )
    return degrees.where("parents > 0 AND edges > 1").isEmpty()


def _contract_local_components(edges: pa.Table, group_keys: Sequence[str]) -> pa.Table:
    """Rewrite one slice's edges so that each non-root node links to the smallest node in its local component."""
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    stars = edges.select(group_keys).slice(0, len(children))
    return stars.append_column("node", [nodes[children]]).append_column(
        "parent", [nodes[root[children]]]
    )
