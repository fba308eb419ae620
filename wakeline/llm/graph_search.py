"""Batched greedy beam search over a nearest-neighbour graph.

Each query keeps a *beam* of the best nodes visited so far. Each hop expands the *frontier*, the nodes newly added
to the beam, and the query finishes when a hop adds none. The graph is stored once and not shuffled between hops:
a query fetches links from the shards holding its frontier, sends its vector to the shards of the linked nodes, and
receives the candidates that beat its worst beam entry. Beams and node sets are serialized as packed bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, groupby
from operator import attrgetter
from sys import getsizeof
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, length, lit, xxhash64

from wakeline.functions.workers import register_module_by_value
from wakeline.llm.arrays import (
    find,
    flatten_binary,
    flatten_lists,
    to_numpy,
    concat_ranges,
)
from wakeline.llm.graph_shards import (
    ShardStore,
    group_by_shard,
    get_shard_ids,
    stored_shards,
)
from wakeline.llm.nn_descent import NeighbourGraph
from wakeline.llm.resources import BATCH_BYTES, run_in_steps
from wakeline.plans.grouping import aggregate
from wakeline.plans.scratch import materialize, release

register_module_by_value(__name__)

SHARD_BYTES = 32 << 20


class _Message(NamedTuple):
    """A query's state, a request to a `shard`, or a shard's response."""

    query_id: int
    shard: int = 0
    vector: bytes = b""
    """The query vector. Empty in responses."""
    limit: float = np.inf
    """The maximum distance at which a candidate can enter the beam."""
    nodes: bytes = b""
    """The nodes to process next, encoded with `_delta_encode`."""
    beam: bytes = b""


_MESSAGE_SCHEMA = "query_id BIGINT, shard BIGINT, vector BINARY, limit DOUBLE, nodes BINARY, beam BINARY"
_RequestHandler = Callable[[pa.Table, Iterator[_Message]], Iterator[_Message]]
_CANDIDATE_DTYPE = np.dtype([("distance", "<f8"), ("node", "<i8")])
"""A beam entry. Distance is the negated inner product, so ascending order is best first, with ties broken by id."""
_BEAM_NODES_PER_TASK = 1 << 14
"""Number of beam entries, summed over queries, that justifies the overhead of a task."""
_N_ENTRY_POINTS = 32
_N_SAMPLE_QUERIES = 200
_SMALL_QUERY_SET_SIZE = 16 * _N_SAMPLE_QUERIES
_MAX_BEAM_WIDTH = 1 << 13
"""Upper bound on beam widening, since each beam is stored in a single row."""


def find_nearest_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 200,
    *,
    min_recall: float = 0.9,
    scan_if_poor: bool = True,
    shard_nodes: int | None = None,
) -> DataFrame:
    """Return each query's approximate `k` nearest rows as `query_id`, 1-based `rank`, `vec_id`, `score` and `path`.

    `queries` has the same schema as `graph.vectors`, and a query never matches the row with its own id. The score is
    the exact inner product in double precision, with ties broken by the smaller id.

    Mean recall on a sample of the queries must be three standard errors above `min_recall`. If `beam_width` falls
    short, the width is doubled on the sample alone until the target is met, and all queries then run at that width
    with `path` set to `graph`. If widening stops improving recall, as in a graph with many disconnected components,
    the last result is returned with `path` set to `poor_graph`. With `scan_if_poor`, the search instead falls back
    to a brute-force scan, which is exact but quadratic, and `path` is `scan`.

    Each task loads one graph shard at a time, of `shard_nodes` nodes if given, or else about `SHARD_BYTES`.
    """
    spark = queries.sparkSession
    all_queries = queries.selectExpr("vec_id AS query_id", "vector")
    ground_truth = _find_exact_neighbours(graph, queries, k, _N_SAMPLE_QUERIES)
    sample = all_queries.where(col("query_id").isin(list(ground_truth)))

    def run_search(
        search_fn: Callable[[DataFrame], DataFrame], query_df: DataFrame
    ) -> DataFrame:
        return run_in_steps(
            spark, lambda: _rank_beam_results(node_rows, search_fn(query_df), k)
        )

    def meets_min_recall(recalls: np.ndarray) -> bool:
        return (
            max(recalls.mean() - 3 * recalls.std() / np.sqrt(len(recalls)), 0)
            >= min_recall
        )

    # Searching a large query set is too expensive to repeat, so tune the beam width on the sample first.
    is_large_query_set = all_queries.count() > _SMALL_QUERY_SET_SIZE
    with stored_shards(
        graph.nodes, _compute_shard_count(graph, shard_nodes)
    ) as shards, _first_rows_per_node(graph, k + 1) as node_rows:
        width = initial_width = max(beam_width, k + 1)
        results = run_search(
            _BeamSearch(shards, width).beams,
            sample if is_large_query_set else all_queries,
        )
        recalls, prev_recall = _recall_per_query(ground_truth, results), -1.0
        while (
            not meets_min_recall(recalls)
            and recalls.mean() > prev_recall
            and width <= min(graph.n_nodes - 1, _MAX_BEAM_WIDTH // 2)
        ):
            release(results)
            width, prev_recall = 2 * width, recalls.mean()
            results = run_search(_BeamSearch(shards, width).beams, sample)
            recalls = _recall_per_query(ground_truth, results)
        if scan_if_poor and not meets_min_recall(recalls):
            release(results)
            scan = _BeamSearch(shards, k + 1, n_entries=graph.n_nodes)
            return run_search(scan.enter_everywhere, all_queries).withColumn(
                "path", lit("scan")
            )
        if is_large_query_set or width > initial_width:
            release(results)
            results = run_search(_BeamSearch(shards, width).beams, all_queries)
        return results.withColumn(
            "path", lit("graph" if meets_min_recall(recalls) else "poor_graph")
        )


def measure_recall(
    graph: NeighbourGraph,
    found: DataFrame,
    k: int = 20,
    n_queries: int = _N_SAMPLE_QUERIES,
) -> float:
    """Return the mean recall@k of `found` over up to `n_queries` sampled queries, or 1 if there are no true neighbours.

    The ground truth is computed by comparing the sample with every row.
    """
    queries = graph.vectors.join(
        found.selectExpr("query_id AS vec_id"), "vec_id", "left_semi"
    )
    return float(
        _recall_per_query(
            _find_exact_neighbours(graph, queries, k, n_queries), found
        ).mean()
    )


def _compute_shard_count(graph: NeighbourGraph, shard_nodes: int | None) -> int:
    if shard_nodes is not None:
        return max(graph.n_nodes // shard_nodes, 1)
    n_elements = (
        graph.nodes.selectExpr("sum(greatest(size(vector), size(links)))").first()[0]
        or 0
    )
    return 8 * n_elements // SHARD_BYTES + 1


def _find_exact_neighbours(
    graph: NeighbourGraph, queries: DataFrame, k: int, n_queries: int
) -> dict[int, set[int]]:
    """Return the ids of the exact `k` nearest rows for each of up to `n_queries` sampled queries."""
    sample = (
        queries.select("vec_id", "vector")
        .orderBy(xxhash64("vec_id"))
        .limit(n_queries)
        .toArrow()
    )
    if not sample.num_rows:
        return {}
    scored = graph.vectors.sortWithinPartitions("vec_id").mapInArrow(
        lambda batches: (_brute_force_top_k(sample, batch, k + 1) for batch in batches),
        "query_id BIGINT, vec_id BIGINT, distance DOUBLE",
    )
    return _collect_ids_by_query(_top_k_per_query(scored, k))


def _recall_per_query(
    ground_truth: dict[int, set[int]], found: DataFrame
) -> np.ndarray:
    """Return the recall of `found` for each query in `ground_truth`, or a single 1 if `ground_truth` is empty."""
    retrieved = _collect_ids_by_query(
        found.where(col("query_id").isin(list(ground_truth)))
    )
    return np.array(
        [
            len(ids & retrieved.get(query_id, set())) / len(ids)
            for query_id, ids in ground_truth.items()
        ]
        or [1.0]
    )


def _collect_ids_by_query(found: DataFrame) -> dict[int, set[int]]:
    ids: dict[int, set[int]] = {}
    for query_id, vec_id in found.select("query_id", "vec_id").collect():
        ids.setdefault(query_id, set()).add(vec_id)
    return ids


def _brute_force_top_k(
    queries: pa.Table, batch: pa.RecordBatch, count: int
) -> pa.RecordBatch:
    # Unlike matmul, einsum rounds identically for equal vectors regardless of position, so ties are broken by id.
    distances = -np.einsum(
        "ij,kj->ik", _to_vector_matrix(queries), _to_vector_matrix(batch)
    )
    top_indices = np.argsort(distances, axis=1, kind="stable")[:, :count]
    return pa.record_batch(
        {
            "query_id": np.repeat(to_numpy(queries["vec_id"]), top_indices.shape[1]),
            "vec_id": to_numpy(batch["vec_id"])[top_indices].ravel(),
            "distance": np.take_along_axis(distances, top_indices, axis=1).ravel(),
        }
    )


def _to_vector_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return flatten_lists(rows["vector"])[0].reshape(rows.num_rows, -1)


@contextmanager
def _first_rows_per_node(graph: NeighbourGraph, count: int) -> Iterator[DataFrame]:
    """Materialize the first `count` rows of each `node`, ordered by `vec_id`, and release them on exit."""
    # Leading with a hash lets the sort skip nearly all full-vector comparisons.
    window_sql = "OVER (PARTITION BY xxhash64(vector), vector ORDER BY vec_id)"
    ranked = graph.vectors.selectExpr(
        "vec_id",
        f"first(vec_id) {window_sql} AS node",
        f"row_number() {window_sql} AS place",
    )
    materialized = materialize(ranked.where(f"place <= {count}").drop("place"))
    try:
        yield materialized
    finally:
        release(materialized)


def _rank_beam_results(node_rows: DataFrame, beams: DataFrame, k: int) -> DataFrame:
    """Join the top nodes back to `node_rows` and rank them. Uses `k + 1` nodes in case one is the query itself."""
    truncated_beams = beams.selectExpr(
        "query_id", f"substr(beam, 1, {(k + 1) * _CANDIDATE_DTYPE.itemsize}) AS beam"
    )
    top_nodes = truncated_beams.mapInArrow(
        _explode_beams, "query_id BIGINT, distance DOUBLE, node BIGINT"
    )
    return _top_k_per_query(top_nodes.join(node_rows, "node"), k)


def _explode_beams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_binary(batch["beam"])
        query_ids = np.repeat(
            to_numpy(batch["query_id"]), np.diff(offsets) // _CANDIDATE_DTYPE.itemsize
        )
        yield pa.record_batch(
            {
                "query_id": query_ids,
                **{
                    name: data.view(_CANDIDATE_DTYPE)[name]
                    for name in _CANDIDATE_DTYPE.names
                },
            }
        )


def _top_k_per_query(found: DataFrame, k: int) -> DataFrame:
    return (
        found.where("vec_id != query_id")
        .selectExpr(
            "query_id",
            "row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id) AS rank",
            "vec_id",
            "0 - distance AS score",
        )
        .where(f"rank <= {k}")
    )


@dataclass(frozen=True)
class _BeamSearch:
    shards: ShardStore
    width: int
    n_entries: int = _N_ENTRY_POINTS

    def beams(self, queries: DataFrame) -> DataFrame:
        """Run the search to convergence and return each query's final `beam`."""
        active = requests = self._entering(queries)
        finished = []
        n_active = queries.count()
        n_shards = self.shards.count
        while True:
            state = materialize(self._ask(active, requests, n_active))
            finished.append(state.where("length(nodes) = 0").select("query_id", "beam"))
            active = state.where("length(nodes) > 0")
            if not (n_active := active.count()):
                return reduce(DataFrame.union, finished)
            link_requests = _map_partitions_to_messages(
                active.withColumn("beam", lit(b"")), partial(_steps, n_shards=n_shards)
            )
            neighbours = self._at_shards(link_requests, "links", _links, n_active)
            requests = self._at_queries(
                active,
                neighbours,
                partial(_build_shard_requests, n_shards=n_shards),
                n_active,
            )

    def enter_everywhere(self, queries: DataFrame) -> DataFrame:
        """Build each query's `beam` from the entry points of all shards, without traversing links."""
        active = self._entering(queries)
        requests = active.withColumn(
            "shard", expr(f"explode(sequence(0L, {self.shards.count - 1}L))")
        )
        return self._ask(active, requests, queries.count() * self.shards.count)

    def _entering(self, queries: DataFrame) -> DataFrame:
        typed_queries = queries.selectExpr(
            "bigint(query_id) AS query_id", "CAST(vector AS ARRAY<DOUBLE>) AS vector"
        )
        return _map_partitions_to_messages(
            typed_queries, partial(_build_entry_requests, n_shards=self.shards.count)
        )

    def _ask(self, active: DataFrame, requests: DataFrame, n_beams: int) -> DataFrame:
        """Score the candidates in `requests` and return the next state of each `active` query."""
        score_fn = partial(
            _score_candidates, width=self.width, n_entries=self.n_entries
        )
        responses = self._at_shards(requests, "vector", score_fn, n_beams)
        return self._at_queries(
            active, responses, partial(_advance_beam, width=self.width), n_beams
        )

    def _tasks(self, spark: SparkSession, n_beams: int) -> int:
        """Return the task count: one per core, fewer when few queries remain, and more if tasks would be too large."""
        target_tasks = n_beams * self.width // _BEAM_NODES_PER_TASK + 1
        return max(
            min(target_tasks, spark.sparkContext.defaultParallelism), target_tasks // 64
        )

    def _at_shards(
        self, requests: DataFrame, column: str, handler: _RequestHandler, n_beams: int
    ) -> DataFrame:
        """Apply `handler` to each shard's `column` and requests. Salting spreads a shard's requests across tasks."""
        shards = self.shards
        target_tasks = self._tasks(requests.sparkSession, n_beams)
        n_salts = -(-target_tasks // shards.count)
        n_partitions = min(
            shards.count * n_salts,
            max(
                2 * target_tasks, requests.sparkSession.sparkContext.defaultParallelism
            ),
        )
        partition_id = expr(f"int(shard * {n_salts} + pmod(hash(query_id), {n_salts}))")

        def handle_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[_Message]:
            for shard_table, request_batch in shards.meet(batches, column):
                yield from handler(shard_table, _iter_messages([request_batch]))

        return _map_partitions_to_messages(
            requests.repartitionById(n_partitions, partition_id).sortWithinPartitions(
                "shard"
            ),
            handle_requests,
        )

    def _at_queries(
        self,
        active: DataFrame,
        answers: DataFrame,
        digest: Callable[..., Iterator[_Message]],
        n_beams: int,
    ) -> DataFrame:
        """Group by `query_id` and apply `digest` to each active query's state and responses."""
        partitioned = active.union(answers).repartition(
            self._tasks(active.sparkSession, n_beams), "query_id"
        )

        def process_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[_Message]:
            for _, messages in groupby(_iter_messages(batches), attrgetter("query_id")):
                yield from digest(next(messages), messages)

        return _map_partitions_to_messages(
            partitioned.sortWithinPartitions("query_id", length("vector").desc()),
            process_responses,
        )


def _build_entry_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[_Message]:
    """Assign each query an entry shard by hashing its id, so that no shard becomes a hotspot."""
    for batch in batches:
        ids = to_numpy(batch["query_id"])
        yield from map(
            _Message,
            ids.tolist(),
            get_shard_ids(ids, n_shards).tolist(),
            map(np.ndarray.tobytes, _to_vector_matrix(batch)),
        )


def _steps(batches: Iterator[pa.RecordBatch], n_shards: int) -> Iterator[_Message]:
    """For each query, yield one link request per shard that holds any of its frontier nodes."""
    for state in _iter_messages(batches):
        frontier = _delta_decode(state.nodes)
        for shard, indices in group_by_shard(frontier, n_shards):
            yield _Message(
                state.query_id, shard, nodes=_delta_encode(frontier[indices])
            )


def _build_shard_requests(
    state: _Message, answers: Iterator[_Message], n_shards: int
) -> Iterator[_Message]:
    """Yield one scoring request per shard for the frontier's neighbours that are not already in the beam."""
    neighbours = _deduplicate_nodes(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(_delta_decode(response.nodes) for response in answers),
            ]
        )
    )
    positions, is_match = find(
        np.sort(np.frombuffer(state.beam, _CANDIDATE_DTYPE)["node"]), neighbours
    )
    candidates = np.delete(neighbours, positions[is_match])
    for shard, indices in group_by_shard(candidates, n_shards):
        yield _Message(
            state.query_id,
            shard,
            state.vector,
            state.limit,
            _delta_encode(candidates[indices]),
        )


def _advance_beam(
    state: _Message, answers: Iterator[_Message], width: int
) -> Iterator[_Message]:
    """Merge scored candidates into the beam and yield the query's next state, with the new frontier in `nodes`."""
    candidates = np.frombuffer(
        b"".join(message.beam for message in chain([state], answers)), _CANDIDATE_DTYPE
    )
    top_indices = _top_k_indices(candidates["distance"], candidates["node"], width)
    beam = candidates.take(top_indices)
    frontier = candidates["node"][
        top_indices[top_indices >= len(state.beam) // _CANDIDATE_DTYPE.itemsize]
    ]
    limit = float(beam["distance"][-1]) if len(beam) == width else np.inf
    yield state._replace(
        limit=limit, nodes=_delta_encode(np.sort(frontier)), beam=beam.tobytes()
    )


def _links(held: pa.Table, steps: Iterator[_Message]) -> Iterator[_Message]:
    nodes, (links, offsets) = to_numpy(held["node"]), flatten_lists(
        held["links"].chunk(0)
    )
    degrees = np.diff(offsets)
    for request in steps:
        indices = nodes.searchsorted(_delta_decode(request.nodes))
        yield _Message(
            request.query_id,
            nodes=_delta_encode(
                _deduplicate_nodes(
                    links[concat_ranges(offsets[indices], degrees[indices])]
                )
            ),
        )


def _score_candidates(
    held: pa.Table, requests: Iterator[_Message], width: int, n_entries: int
) -> Iterator[_Message]:
    """Yield the top `width` candidates within each request's distance limit, using entry points if it has no nodes."""
    nodes = to_numpy(held["node"])
    vectors = _to_vector_matrix(held.to_batches()[0])
    for request in requests:
        if request.nodes:
            indices = nodes.searchsorted(_delta_decode(request.nodes))
        else:
            indices = (
                request.query_id % len(nodes) + np.arange(min(n_entries, len(nodes)))
            ) % len(nodes)
        distances = -np.einsum(
            "ij,j->i", vectors.take(indices, axis=0), np.frombuffer(request.vector)
        )
        selected = np.flatnonzero(distances <= request.limit)
        if len(selected) > width:
            selected = selected[
                _top_k_indices(distances[selected], indices[selected], width)
            ]
        if len(selected):
            candidates = np.empty(len(selected), _CANDIDATE_DTYPE)
            candidates["distance"], candidates["node"] = (
                distances[selected],
                nodes[indices[selected]],
            )
            yield _Message(request.query_id, beam=candidates.tobytes())


def _top_k_indices(distances: np.ndarray, nodes: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the `count` nearest nodes, nearest first. The slow sort by node runs only to break ties."""
    order = np.argsort(distances)[: count + 1]
    top_distances = distances[order]
    return (
        np.lexsort((nodes, distances))
        if (top_distances[1:] == top_distances[:-1]).any()
        else order
    )[:count]


def _deduplicate_nodes(nodes: np.ndarray) -> np.ndarray:
    nodes = np.sort(nodes)
    return np.concatenate([nodes[:1], nodes[1:][nodes[1:] != nodes[:-1]]])


def _delta_encode(sorted_nodes: np.ndarray) -> bytes:
    """Encode ascending node ids as the first id, the byte width of the largest delta, and the deltas."""
    if not len(sorted_nodes):
        return b""
    deltas = (sorted_nodes[1:] - sorted_nodes[:-1]).view(np.uint64)
    deltas = deltas.astype(np.min_scalar_type(deltas.max(initial=0)))
    return sorted_nodes[:1].tobytes() + bytes([deltas.itemsize]) + deltas.tobytes()


def _delta_decode(encoded: bytes) -> np.ndarray:
    if not encoded:
        return np.empty(0, np.int64)
    first = np.frombuffer(encoded, np.uint64, 1)
    deltas = np.frombuffer(encoded, f"u{encoded[8]}", offset=9)
    return np.concatenate([first, deltas]).cumsum().view(np.int64)


def _iter_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[_Message]:
    for batch in batches:
        yield from map(
            _Message, *(to_numpy(column).tolist() for column in batch.columns)
        )


def _map_partitions_to_messages(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[_Message]],
) -> DataFrame:
    """Apply `partition_fn` to each partition and emit its messages in Arrow batches of bounded size."""

    def to_record_batch(messages: list[_Message]) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(column) for column in zip(*messages)], names=_Message._fields
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        messages, n_bytes = [], 0
        for message in partition_fn(batches):
            messages.append(message)
            n_bytes += (
                getsizeof(message)
                + len(message.vector)
                + len(message.nodes)
                + len(message.beam)
            )
            if n_bytes >= BATCH_BYTES:
                yield to_record_batch(messages)
                messages, n_bytes = [], 0
        if messages:
            yield to_record_batch(messages)

    return df.mapInArrow(process_partition, _MESSAGE_SCHEMA)
