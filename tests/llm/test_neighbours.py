"""Test NN-descent and graph search against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from tests.llm.corpora import (
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from wakeline.llm import graph_search, queries
from wakeline.llm.graph_search import measure_recall, find_nearest_neighbours
from wakeline.llm.nn_descent import NeighbourGraph, build_graph

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in sorted(query_ids):
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        yield from (
            (query_id, rank, int(ids[row]), float(scores[row]))
            for rank, row in enumerate(top_k, 1)
        )


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


def test_recall_with_clusters_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    points = (
        rng.normal(size=(12, 24))[rng.integers(12, size=4000)]
        + rng.normal(size=(4000, 24))
    ) / 5
    points *= rng.uniform(0.7, 1.3, size=(4000, 1))
    points[::3] = points[1]
    vectors = dict(enumerate(points.tolist()))
    graph = build_graph(
        spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA), degree=16
    )
    assert graph.nodes.count() == graph.n_nodes == len(np.unique(points, axis=0))
    assert graph.nodes.selectExpr("max(size(links))").first()[0] <= 3 * 16

    result = find_nearest_neighbours(
        graph, graph.vectors.where("vec_id % 20 = 0"), 10, 40, shard_nodes=30
    )
    assert result.first().path == "graph"
    actual = result.collect()
    expected = list(brute_force_knn(vectors, range(0, 4000, 20), 10))
    assert recall(actual, expected) >= 0.95
    nearest_seven = result.where("rank <= 7")
    assert measure_recall(graph, nearest_seven, 10) == pytest.approx(
        recall(nearest_seven.collect(), expected), abs=0.01
    )
    assert all(
        row.score == pytest.approx(points[row.query_id] @ points[row.vec_id], abs=1e-12)
        for row in actual
    )


def build_random_knn_graph(spark, n_nodes, degree):
    """Return random unit vectors and their exact k-NN graph, with `degree` neighbours per node."""
    points = np.random.default_rng(1).normal(size=(n_nodes, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links = np.argsort(-points @ points.T, axis=1)[:, 1 : degree + 1]
    rows = zip(range(n_nodes), points.tolist(), links.tolist())
    nodes = spark.createDataFrame(
        rows, "node BIGINT, vector ARRAY<DOUBLE>, links ARRAY<BIGINT>"
    )
    graph = NeighbourGraph(nodes.selectExpr("node AS vec_id", "vector"), nodes, n_nodes)
    return dict(enumerate(points.tolist())), graph


def test_widens_beam_when_recall_is_low(spark, monkeypatch):
    query_counts = []
    original_beams = graph_search._BeamSearch.beams
    monkeypatch.setattr(
        graph_search._BeamSearch,
        "beams",
        lambda *args: query_counts.append(args[1].count()) or original_beams(*args),
    )
    vectors, graph = build_random_knn_graph(spark, 2000, degree=8)
    result = find_nearest_neighbours(
        graph, graph.vectors.where("vec_id % 5 = 0"), 30, 31, shard_nodes=200
    )
    # A recall of 1 would mean that the search fell back to a full scan.
    assert (
        0.9
        <= recall(result.collect(), brute_force_knn(vectors, range(0, 2000, 5), 30))
        < 1
    )
    assert (query_counts[0], set(query_counts[1:-1]), query_counts[-1]) == (
        400,
        {200},
        400,
    )


def test_search_hops_avoid_index_scans_and_handle_empty_shards(
    spark, monkeypatch, tmp_path
):
    plans = []
    original_materialize = graph_search.materialize
    monkeypatch.setattr(
        graph_search,
        "materialize",
        lambda state: plans.append(get_physical_plan(state))
        or original_materialize(state),
    )
    vectors, source_graph = build_random_knn_graph(spark, 12, degree=11)
    source_graph.vectors.write.parquet(str(tmp_path / "vectors"))
    graph = NeighbourGraph(
        spark.read.parquet(str(tmp_path / "vectors")), source_graph.nodes, 12
    )
    actual = find_nearest_neighbours(graph, graph.vectors, 3, shard_nodes=1).collect()
    assert sorted(row[:3] for row in actual) == [
        row[:3] for row in brute_force_knn(vectors, vectors, 3)
    ]
    assert (
        "ExistingRDD" in get_physical_plan(graph.nodes)
        and len(plans) > 1
        and not any("ExistingRDD" in plan for plan in plans)
    )


def test_external_query_falls_back_to_scan_for_unreachable_neighbours(spark):
    vectors, graph = build_random_knn_graph(spark, 2000, degree=0)
    query = [-x for x in vectors[0]]
    query_df = spark.createDataFrame([(-1, query)], graph.vectors.schema)
    actual = find_nearest_neighbours(graph, query_df, shard_nodes=1000).collect()
    assert sorted(row[:3] for row in actual) == [
        row[:3] for row in brute_force_knn(vectors | {-1: query}, [-1], 20)
    ]
    assert (
        actual[0].path,
        find_nearest_neighbours(graph, query_df, scan_if_poor=False).first().path,
    ) == ("scan", "poor_graph")


def test_nn_descent_improves_recall_over_initial_graph(spark):
    vectors, exact_graph = build_random_knn_graph(spark, 2000, degree=10)
    expected_edges = {
        (row.node, neighbour)
        for row in exact_graph.nodes.collect()
        for neighbour in row.links
    }

    def compute_edge_recall(**options):
        nodes = build_graph(
            spark.createDataFrame(vectors.items(), EMBEDDINGS_SCHEMA), **options
        ).nodes.collect()
        return len(
            expected_edges
            & {(row.node, neighbour) for row in nodes for neighbour in row.links}
        ) / len(expected_edges)

    assert compute_edge_recall(max_passes=0) < 0.6 and compute_edge_recall() > 0.95


def test_handles_edge_case_rows_and_conflicting_columns(strained_spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [1.0, 0.0],
        4: [-2.0, 1.0],
        -20: [0.0, 1e30],
        6: [3.0, 0.0],
    }
    invalid_rows = [
        (7, None),
        (8, [0.0, 0.0]),
        (9, [1.0, None]),
        (10, [float("nan"), 1.0]),
        (11, [float("inf"), 1.0]),
    ]
    rows = [
        *(valid_vectors | {6: [3.0]}).items(),
        *invalid_rows,
        (12, []),
        (None, [9.0, 9.0]),
        (2, [1.0, 5.0]),
        (4, [7.0, 7.0]),
    ]
    graph = build_graph(
        with_conflicting_columns(
            strained_spark.createDataFrame(rows, EMBEDDINGS_SCHEMA), "node", "vector"
        )
    )
    for k in (3, 20):
        actual = find_nearest_neighbours(graph, graph.vectors, k).collect()
        assert sorted(row[:4] for row in actual) == list(
            brute_force_knn(valid_vectors, valid_vectors, k)
        )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]], ids=["empty", "single"])
def test_returns_no_rows_without_candidates(spark, rows):
    graph = build_graph(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
    assert find_nearest_neighbours(graph, graph.vectors).collect() == []


def test_recall_on_stored_embeddings(spark, stored_dir):
    vectors = dict(read_parquet_rows(stored_dir, "embeddings", "vec_id", "embedding"))
    result = queries.graph_neighbours(spark, stored_dir)
    assert result.dtypes[:4] == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result.first().path == "graph"
    assert (
        recall(
            result.collect(),
            brute_force_knn(vectors, [i for i in vectors if i % 20 == 0], 20),
        )
        >= 0.95
    )


def test_tunes_beam_width_on_sample_before_searching_large_query_set(
    spark, monkeypatch
):
    query_counts = []
    original_beams = graph_search._BeamSearch.beams
    monkeypatch.setattr(
        graph_search._BeamSearch,
        "beams",
        lambda *args: query_counts.append(args[1].count()) or original_beams(*args),
    )
    vectors, graph = build_random_knn_graph(spark, 12, degree=11)
    query_df = graph.vectors.selectExpr(
        "explode(sequence(vec_id + 12, vec_id + 3600, 12)) AS vec_id", "vector"
    )
    actual = find_nearest_neighbours(graph, query_df, 1).collect()
    assert query_counts == [200, 3600]
    assert sorted((row.query_id, row.vec_id) for row in actual) == [
        (i, i % len(vectors)) for i in range(12, 3612)
    ]


@pytest.mark.parametrize(
    "nodes", [[], [-5], [0, 255, 256, 70_000], [-(2**63), 2**63 - 1]]
)
def test_delta_encoding_round_trips_node_ids(nodes):
    assert (
        graph_search._delta_decode(
            graph_search._delta_encode(np.array(nodes, np.int64))
        ).tolist()
        == nodes
    )
