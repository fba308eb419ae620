"""Approximate nearest-neighbour graph by inner product, built with NN-descent.

See Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity
Measures" (2011). A neighbour of a neighbour is likely to be a neighbour. Each pass gathers the vectors
in every node's *neighbourhood*: its neighbours and reverse neighbours. A local join proposes the members
of a neighbourhood to each other, and every node keeps its highest-scoring candidates.

A node belongs to a bounded number of neighbourhoods, each of bounded size, so a pass is linear in the
node count and has no hot keys. Identical vectors are deduplicated into one node.

Nodes are partitioned into shards of bounded size. All data from one shard to another is shuffled as one row,
a *message* of packed records. A vector is sent to a shard once, however many neighbourhoods there contain it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    binary_column,
    flatten_binary,
    flatten_lists,
    list_column,
    to_numpy,
    lengths_to_offsets,
    positions_within_rows,
    run_offsets,
    mix_hash64,
)
from wakeline.llm.graph_shards import group_by_shard, shard_column, get_shard_ids
from wakeline.llm.resources import run_in_steps
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import UNENCODED_OPTIONS, materialize, release

register_module_by_value(__name__)

_NEIGHBOUR_LIST_SCHEMA = (
    "shard INT, node BIGINT, record BINARY, edges BINARY, n_fresh BIGINT"
)
"""One row per node: its packed record with a half-precision vector, and its `_EDGE_DTYPE` edges by descending score."""
_MESSAGE_SCHEMA = "shard INT, sender INT, records BINARY, nodes BINARY"
_MESSAGE_FIELDS = {
    "shard": pa.int32(),
    "sender": pa.int32(),
    "records": pa.binary(),
    "nodes": pa.binary(),
}

_EDGE_DTYPE = np.dtype(
    [("node", "<i8"), ("other", "<i8"), ("score", "<f4"), ("is_fresh", "?")]
)
"""A directed edge from `node` to `other`. `is_fresh` marks edges added in the latest pass."""
_MEMBERSHIP_DTYPE = np.dtype([("node", "<i8"), ("circle", "<i8"), ("is_fresh", "?")])
_LOCAL_MEMBERSHIP_DTYPE = np.dtype(
    [("member", "<i4"), ("circle", "<i8"), ("is_fresh", "?")]
)
"""A membership whose `member` is an index into the `nodes` of its message. `circle` is the neighbourhood ID."""
_PROPOSAL_DTYPE = np.dtype([("place", "<i4"), ("other", "<i8"), ("score", "<f4")])
"""A candidate neighbour for the node at index `place` in the destination shard."""

_SHARD_NODES = 8192
_SHARD_VECTOR_ELEMENTS = 1 << 19
"""Shards get fewer nodes if their total number of vector elements would exceed this."""
_MIN_SHARD_NODES = 512
_NEIGHBOURHOODS_PER_BATCH = 64


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour index backed by materialized DataFrames."""

    vectors: DataFrame
    """The `vec_id` and double-precision `vector` of every indexed row."""
    nodes: DataFrame
    """One row per distinct `vector`, with its smallest ID as `node` and its adjacency list as `links`."""
    n_nodes: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    *,
    min_change: float = 0.1,
    max_passes: int = 20,
) -> NeighbourGraph:
    """Index `embeddings` (`vec_id`, `embedding`), linking each row both ways to about `degree` nearest neighbours.

    Iteration stops when a pass replaces at most a `min_change` fraction of all neighbours, or after `max_passes`.

    Rows are dropped if the ID is null, or if the vector is null, all zeros or contains a null or non-finite
    value. Duplicate IDs keep the vector that sorts first. Shorter vectors are zero-padded. Other columns
    are ignored, and empty input produces an empty graph.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_prepare_vectors(embeddings))
    distinct_vectors = materialize(aggregate(vectors, ["vector"], node="min(vec_id)"))
    n_nodes, dimensions, max_abs_value = distinct_vectors.selectExpr(
        "count(*)",
        "coalesce(max(size(vector)), 1)",
        "max(greatest(array_max(vector), -array_min(vector)))",
    ).first()
    min_shards = (
        max(n_nodes // _SHARD_NODES, n_nodes * dimensions // _SHARD_VECTOR_ELEMENTS) + 1
    )
    n_shards = max(
        min_shards,
        min(n_nodes // _MIN_SHARD_NODES, spark.sparkContext.defaultParallelism),
    )
    descent = _NNDescent(degree, n_shards, n_nodes, dimensions, max_abs_value or 1.0)

    def run_descent() -> DataFrame:
        empty_lists = materialize(
            descent.empty_lists(distinct_vectors), options=UNENCODED_OPTIONS
        )
        adjacency = materialize(
            descent.first_lists(empty_lists), options=UNENCODED_OPTIONS
        )
        release(empty_lists)
        for _ in range(max_passes):
            previous = adjacency
            adjacency = materialize(
                descent.improve(adjacency), options=UNENCODED_OPTIONS
            )
            release(previous)
            n_updates = adjacency.selectExpr("sum(n_fresh)").first()[0] or 0
            if n_updates <= min_change * n_nodes * degree:
                break
        return distinct_vectors.join(descent.links(adjacency), "node")

    nodes = run_in_steps(spark, run_descent)
    release(distinct_vectors)
    return NeighbourGraph(vectors, nodes, n_nodes)


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
    ).where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    )
    dimensions = valid.selectExpr("coalesce(max(size(vector)), 0)").first()[0]
    padded = valid.selectExpr(
        "vec_id",
        f"concat(vector, array_repeat(0D, {dimensions} - size(vector))) AS vector",
    )
    return aggregate(padded, ["vec_id"], vector="min(vector)")


@dataclass(frozen=True)
class _NNDescent:
    """Runs NN-descent passes over lists of `degree` neighbours. `largest` is the maximum absolute vector element."""

    degree: int
    n_shards: int
    n_nodes: int
    dimensions: int
    largest: float

    def empty_lists(self, distinct_vectors: DataFrame) -> DataFrame:
        """Partition the nodes into shards, with empty neighbour lists."""
        return self._each(
            distinct_vectors.withColumn("shard", shard_column("node", self.n_shards)),
            self._encode,
            _NEIGHBOUR_LIST_SCHEMA,
        )

    def first_lists(self, adjacency: DataFrame) -> DataFrame:
        """Initialize the lists from random neighbourhoods. Each node joins two, to keep the graph connected."""
        return self._pass(
            adjacency,
            self._each(adjacency, self._random_circles),
            n_proposals=self.degree,
        )

    def improve(self, adjacency: DataFrame) -> DataFrame:
        """Run one refinement pass, comparing each node's neighbours with each other."""
        return self._pass(
            adjacency, self._circles(adjacency), n_proposals=max(self.degree // 3, 2)
        )

    def links(self, adjacency: DataFrame) -> DataFrame:
        """Return each `node` with its `links`: its neighbours and its highest-scoring reverse neighbours."""
        return self._meet(
            adjacency,
            self._circles(adjacency),
            self._linked,
            "node BIGINT, links ARRAY<BIGINT>",
        )

    def _circles(self, adjacency: DataFrame) -> DataFrame:
        return self._each(
            self._each(adjacency, self._edges_to_listed), self._nearest_circles
        )

    def _pass(
        self, adjacency: DataFrame, memberships: DataFrame, n_proposals: int
    ) -> DataFrame:
        member_vectors = self._meet(
            adjacency, memberships, self._take_seats, _MESSAGE_SCHEMA
        )
        proposals = self._each(
            member_vectors, lambda messages: self._propose(messages, n_proposals)
        )
        return self._meet(adjacency, proposals, self._merge, _NEIGHBOUR_LIST_SCHEMA)

    def _grouped(self, df: DataFrame) -> GroupedData:
        # Re-alias the columns so that two DataFrames with shared lineage can be cogrouped.
        return (
            df.toDF(*df.columns)
            .repartitionById(self.n_shards, "shard")
            .groupBy("shard")
        )

    def _each(
        self,
        df: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        return self._grouped(df).applyInArrow(lambda shard: func(shard), schema)

    def _meet(
        self,
        adjacency: DataFrame,
        messages: DataFrame,
        func: Callable[..., pa.Table],
        schema: str,
    ) -> DataFrame:
        return (
            self._grouped(adjacency)
            .cogroup(self._grouped(messages))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    @property
    def _node(self) -> np.dtype:
        """The dtype of a packed node record.

        `place` is the node's index in its shard, its vector is `code * scale`, and `floor` is the score
        a candidate neighbour must exceed.
        """
        header_fields = [
            ("node", "<i8"),
            ("place", "<i4"),
            ("floor", "<f4"),
            ("scale", "<f4"),
        ]
        return np.dtype([*header_fields, ("code", "<f2", (self.dimensions,))])

    def _own(self, adjacency: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        adjacency = adjacency.sort_by("node")
        return _unpack_records(adjacency["record"], self._node), _unpack_records(
            adjacency["edges"], _EDGE_DTYPE
        )

    def _parcels(
        self, source: pa.Table, records: np.ndarray, target_nodes: np.ndarray
    ) -> pa.Table:
        return _build_messages(
            source,
            [
                (shard, records.take(rows), b"")
                for shard, rows in group_by_shard(target_nodes, self.n_shards)
            ],
        )

    def _encode(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        vectors = flatten_lists(shard["vector"])[0].reshape(shard.num_rows, -1)
        scales = np.abs(vectors).max(axis=1)
        nodes = np.empty(shard.num_rows, self._node)
        nodes["node"], nodes["place"], nodes["floor"] = (
            to_numpy(shard["node"]),
            np.arange(len(nodes)),
            -np.inf,
        )
        # A shared divisor keeps all inner products within single-precision range and preserves their order.
        nodes["scale"], nodes["code"] = scales / self.largest, vectors / scales[:, None]
        return _build_neighbour_lists(
            shard, nodes, np.empty(0, _EDGE_DTYPE), np.zeros(len(nodes) + 1, np.int64)
        )

    def _random_circles(self, adjacency: pa.Table) -> pa.Table:
        nodes = np.sort(to_numpy(adjacency["node"]))
        n_neighbourhoods = max(self.n_nodes // (2 * self.degree), 1)
        neighbourhoods = [
            2 * get_shard_ids(mix_hash64(nodes) ^ i, n_neighbourhoods).astype(np.int64)
            + i
            for i in (0, 1)
        ]
        members = np.tile(nodes, 2)
        return self._parcels(
            adjacency,
            _pack_records(
                _MEMBERSHIP_DTYPE, members, np.concatenate(neighbourhoods), True
            ),
            members,
        )

    def _edges_to_listed(self, adjacency: pa.Table) -> pa.Table:
        edges = self._own(adjacency)[1]
        return self._parcels(adjacency, edges, edges["other"])

    def _nearest_circles(self, messages: pa.Table) -> pa.Table:
        """Add each edge's endpoints to each other's neighbourhood, using only each node's best incoming edges."""
        edges = _read_message_records(messages, _EDGE_DTYPE)
        edges = edges.take(
            _top_k_per_group(
                _factorize(edges["other"]), edges["score"], 2 * self.degree
            )
        )
        members, neighbourhoods = (
            np.concatenate([edges[a], edges[b]])
            for a, b in (("node", "other"), ("other", "node"))
        )
        return self._parcels(
            messages,
            _pack_records(
                _MEMBERSHIP_DTYPE,
                members,
                neighbourhoods,
                np.tile(edges["is_fresh"], 2),
            ),
            members,
        )

    def _take_seats(self, adjacency: pa.Table, messages: pa.Table) -> pa.Table:
        """Deduplicate memberships, preferring fresh ones, and send each node to the shards of its neighbourhoods."""
        nodes = self._own(adjacency)[0]
        memberships = _read_message_records(messages, _MEMBERSHIP_DTYPE)
        memberships = memberships.take(
            np.argsort(~memberships["is_fresh"], kind="stable")
        )
        node_idx = np.searchsorted(nodes["node"].copy(), memberships["node"])
        unique_idx = _first_occurrence_indices(
            _factorize(memberships["circle"]) * len(nodes) + node_idx
        )
        node_idx = node_idx[unique_idx]
        neighbourhoods = memberships["circle"][unique_idx]
        is_fresh = memberships["is_fresh"][unique_idx]
        outgoing = []
        for shard, rows in group_by_shard(neighbourhoods, self.n_shards):
            send_idx, members = np.unique(node_idx[rows], return_inverse=True)
            outgoing.append(
                (
                    shard,
                    _pack_records(
                        _LOCAL_MEMBERSHIP_DTYPE,
                        members,
                        neighbourhoods[rows],
                        is_fresh[rows],
                    ),
                    nodes.take(send_idx).tobytes(),
                )
            )
        return _build_messages(adjacency, outgoing)

    def _propose(self, messages: pa.Table, n_proposals: int) -> pa.Table:
        """Run the local join in each neighbourhood and send every member its best new candidates."""
        messages = messages.sort_by("sender")
        nodes = _unpack_records(messages["nodes"], self._node)
        memberships = _unpack_records(messages["records"], _LOCAL_MEMBERSHIP_DTYPE)
        n_memberships = (
            np.diff(flatten_binary(messages["records"])[1])
            // _LOCAL_MEMBERSHIP_DTYPE.itemsize
        )
        members = memberships["member"] + np.repeat(
            flatten_binary(messages["nodes"])[1][:-1] // nodes.itemsize, n_memberships
        )
        candidates = _find_candidate_pairs(
            nodes,
            members,
            memberships["circle"].copy(),
            memberships["is_fresh"].copy(),
            n_proposals,
        )
        rows, candidate_rows, scores = map(np.concatenate, zip(*candidates))
        ids = nodes["node"].copy()
        local_idx = nodes["place"].copy()
        return self._parcels(
            messages,
            _pack_records(
                _PROPOSAL_DTYPE, local_idx[rows], ids[candidate_rows], scores
            ),
            ids[rows],
        )

    def _merge(self, adjacency: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge each node's current and proposed neighbours, keeping the top `degree` by score."""
        (nodes, edges), proposals = self._own(adjacency), _read_message_records(
            messages, _PROPOSAL_DTYPE
        )
        nodes, ids = nodes.copy(), nodes["node"].copy()
        rows = np.concatenate([np.searchsorted(ids, edges["node"]), proposals["place"]])
        neighbour_ids, scores = (
            np.concatenate([edges[name], proposals[name]])
            for name in ("other", "score")
        )

        # Existing edges come first, so a proposal that duplicates one is not marked as fresh.
        best_idx = _first_occurrence_indices(
            _factorize(neighbour_ids) * len(nodes) + rows
        )
        best_idx = best_idx[
            _top_k_per_group(rows[best_idx], scores[best_idx], self.degree)
        ]
        offsets = lengths_to_offsets(np.bincount(rows[best_idx], minlength=len(nodes)))
        is_full = np.diff(offsets) == self.degree
        nodes["floor"][is_full] = scores[best_idx[offsets[1:][is_full] - 1]]
        merged = _pack_records(
            _EDGE_DTYPE,
            ids[rows[best_idx]],
            neighbour_ids[best_idx],
            scores[best_idx],
            best_idx >= len(edges),
        )
        return _build_neighbour_lists(adjacency, nodes, merged, offsets)

    def _linked(self, adjacency: pa.Table, messages: pa.Table) -> pa.Table:
        (nodes, edges), memberships = self._own(adjacency), _read_message_records(
            messages, _MEMBERSHIP_DTYPE
        )
        ids = nodes["node"].copy()
        links = np.concatenate([edges["other"], memberships["circle"]])
        rows = np.searchsorted(
            ids, np.concatenate([edges["node"], memberships["node"]])
        )
        unique_idx = _first_occurrence_indices(rows * len(links) + _factorize(links))
        offsets = lengths_to_offsets(np.bincount(rows[unique_idx], minlength=len(ids)))
        return pa.table({"node": ids, "links": list_column(links[unique_idx], offsets)})


def _pack_records(dtype: np.dtype, *columns: np.ndarray | bool) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, values in zip(dtype.names, columns, strict=True):
        records[name] = values
    return records


def _unpack_records(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return flatten_binary(column)[0].view(dtype) if len(column) else np.empty(0, dtype)


def _build_messages(
    source: pa.Table, messages: list[tuple[int, np.ndarray, bytes]]
) -> pa.Table:
    """Build the outgoing message table of the `source` shard from (destination shard, records, nodes) tuples."""
    sender = source["shard"][0].as_py()
    rows = [
        dict(zip(_MESSAGE_FIELDS, (shard, sender, records.tobytes(), nodes)))
        for shard, records, nodes in messages
    ]
    return pa.Table.from_pylist(rows, pa.schema(_MESSAGE_FIELDS))


def _read_message_records(messages: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Unpack the records in `messages`, sorted by sender so the result does not depend on shuffle order."""
    return (
        _unpack_records(messages.sort_by("sender")["records"], dtype)
        if messages.num_rows
        else np.empty(0, dtype)
    )


def _build_neighbour_lists(
    source: pa.Table, nodes: np.ndarray, edges: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": source["shard"],
            "node": nodes["node"].copy(),
            "record": binary_column(
                nodes.view(np.uint8), np.arange(len(nodes) + 1) * nodes.itemsize
            ),
            "edges": binary_column(edges.view(np.uint8), offsets * edges.itemsize),
            "n_fresh": np.diff(lengths_to_offsets(edges["is_fresh"])[offsets]),
        }
    )


def _factorize(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode `values` as dense integer codes starting at 0."""
    return to_numpy(
        pa.array(np.ascontiguousarray(values)).dictionary_encode().indices
    ).astype(np.int64)


def _first_occurrence_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each distinct key, in ascending key order."""
    order = np.argsort(keys)
    return np.minimum.reduceat(order, run_offsets(keys[order])[:-1])


def _top_k_per_group(groups: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest `scores` per group, ordered by group and then by descending score."""
    # Float bit patterns sort like the floats themselves once the non-sign bits of negative values are flipped.
    bits = (-scores).view(np.int32)
    order = np.argsort((groups << 32) + (bits ^ ((bits >> 31) & 0x7FFFFFFF)))
    return order[positions_within_rows(run_offsets(groups[order])) < k]


def _find_candidate_pairs(
    nodes: np.ndarray,
    members: np.ndarray,
    neighbourhoods: np.ndarray,
    is_fresh: np.ndarray,
    n_proposals: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (node indices, candidate indices, scores), with indices into `nodes`.

    A pair qualifies if at least one member is fresh and its score exceeds the first node's `floor`.
    """
    all_vectors = nodes["code"].astype(np.float32)
    thresholds = nodes["floor"].copy()
    all_vectors *= nodes["scale"][:, None]
    rows = np.argsort(neighbourhoods, kind="stable")
    offsets = run_offsets(neighbourhoods[rows])
    all_sizes = np.diff(offsets)
    size_order = np.argsort(all_sizes, kind="stable")

    for start in range(0, len(size_order), _NEIGHBOURHOODS_PER_BATCH):
        batch = size_order[start : start + _NEIGHBOURHOODS_PER_BATCH]
        sizes = all_sizes[batch]
        slots = np.arange(sizes.max())
        is_occupied = slots < sizes[:, None]
        membership_idx = rows[offsets[batch][:, None] + slots * is_occupied]
        node_idx = members[membership_idx]
        fresh_mask = is_fresh[membership_idx]

        vectors = all_vectors.take(node_idx, axis=0)
        scores = vectors @ vectors.transpose(0, 2, 1)
        is_candidate = (fresh_mask[:, :, None] | fresh_mask[:, None]) & (
            scores > thresholds[node_idx][:, :, None]
        )
        is_candidate &= (
            is_occupied[:, :, None] & is_occupied[:, None] & (slots[:, None] != slots)
        )
        neighbourhood, slot = np.nonzero(
            is_candidate.sum(axis=2, dtype=np.int32) > n_proposals
        )
        excess_slots = np.argsort(
            np.where(
                is_candidate[neighbourhood, slot], -scores[neighbourhood, slot], np.inf
            )
        )[:, n_proposals:]
        is_candidate[neighbourhood[:, None], slot[:, None], excess_slots] = False
        neighbourhood, slot, candidate_slot = np.unravel_index(
            np.flatnonzero(is_candidate), is_candidate.shape
        )
        yield node_idx[neighbourhood, slot], node_idx[
            neighbourhood, candidate_slot
        ], scores[neighbourhood, slot, candidate_slot]
