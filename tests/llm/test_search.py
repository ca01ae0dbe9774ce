"""Tests for exact and graph-based vector search against a brute-force reference."""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows, explain_plan, rows
from tests.llm.corpus import embeddings
from tillroll.llm.exact_search import VerticalShard, exact_top_k, quantize_vectors
from tillroll.llm.graph_search import (
    ShardSearcher,
    estimate_rows_to_probe,
    search_graph,
)
from tillroll.llm.neighbour_graph import build_graph
from tillroll.llm.vectors import recall

VALID_VECTORS = {
    1: [1.0, 2.0],
    2: [1.0, 2.0],
    3: [-1.0, 0.5],
    4: [3.0],
    5: [1.0, 2.0],
    -6: [0.1, 0.1, 9.0],
}
ZERO_VECTORS = {7: [0.0, -0.0], 8: []}
INVALID_VECTORS = [
    (9, None),
    (10, [1.0, None]),
    (11, [math.nan, 1.0]),
    (12, [-math.inf]),
    (None, [9.0]),
]
EDGE_CASE_VECTORS = [
    *VALID_VECTORS.items(),
    *ZERO_VECTORS.items(),
    *INVALID_VECTORS,
    (1, VALID_VECTORS[1]),
]


def brute_force_top_k(vectors: dict[int, list], query_ids, k: int) -> list[tuple]:
    matches = []
    for query_id in query_ids:
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], v))
            for n, v in vectors.items()
        }
        top_ids = sorted(set(vectors) - {query_id}, key=lambda n: (-scores[n], n))[:k]
        matches += [(query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)]
    return matches


def generate_clustered_vectors(n_vectors: int) -> np.ndarray:
    """Generate 32-dimensional unit vectors with low intrinsic dimension, like real embeddings."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(n_vectors, 5)) @ rng.normal(size=(5, 32))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


@pytest.mark.parametrize("largest, width", [(1, 5), (1000, 37), (2**29, 9)])
def test_exact_search_matches_brute_force_across_tiles(spark, largest, width):
    values = np.random.default_rng(width).integers(
        -largest, largest, (500, width), endpoint=True
    )
    vectors = dict(enumerate(values.tolist()))
    df = embeddings(spark, vectors.items(), pa.int64())
    result_df = exact_top_k(
        df.filter("vec_id % 10 = 0"), df, 7, rows_per_shard=150, queries_per_block=20
    )
    assert_rows(result_df, brute_force_top_k(vectors, range(0, 500, 10), 7))


def test_score_bounds_prune_most_reads():
    points = generate_clustered_vectors(4000)
    candidates, n_read = VerticalShard(points).survivors(points[0], 10)
    assert set(np.argsort(-points @ points[0])[:10]) <= set(candidates)
    assert len(candidates) < 20 and n_read < 0.3 * points.size


def test_exact_search_handles_edge_case_vectors(spark):
    df = embeddings(spark, EDGE_CASE_VECTORS)
    searchable = VALID_VECTORS | ZERO_VECTORS
    for k in (2, 50):
        assert_rows(
            exact_top_k(df, df, k),
            brute_force_top_k(searchable, searchable, k),
            tolerance=1e-12,
        )


def test_quantization_rounds_down_and_search_rejects_possible_overflow(spark):
    df = quantize_vectors(
        embeddings(spark, [(1, [-0.0001, 0.5, math.nan]), (2, [1e15]), (3, [1e15])]),
        1024,
    )
    assert rows(df.filter("vec_id = 1")) == [(1, [-1, 512, None])]
    with pytest.raises(Exception, match="64 bits"):
        exact_top_k(df, df, 1).collect()


def test_nn_descent_has_high_recall_and_beam_search_scores_few_rows(spark):
    points = generate_clustered_vectors(3000)
    graph = build_graph(embeddings(spark, enumerate(points.tolist())))
    nodes = graph.nodes.orderBy("node").collect()
    vectors = np.array([node.embedding for node in nodes])
    neighbours = np.array([node.neighbours for node in nodes])
    true_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    assert (true_neighbours[:, :, None] == neighbours[:, None, :]).any(
        axis=2
    ).mean() > 0.95

    searcher = ShardSearcher(
        vectors, np.repeat(np.arange(3000), neighbours.shape[1]), neighbours.ravel()
    )
    beam, _, n_scored = searcher.walk(vectors[-100:], 20)
    assert (true_neighbours[-100:, :, None] == beam[:, None, :]).any(
        axis=2
    ).mean() > 0.95
    assert n_scored < 0.15 * 100 * 3000


def test_graph_search_probes_few_rows_for_clustered_vectors(spark):
    df = embeddings(spark, enumerate(generate_clustered_vectors(8000).tolist()))
    queries = df.filter("vec_id % 10 = 0")
    graph = build_graph(df, rows_per_shard=200)
    assert (
        graph.sizes.sum() == 8000
        and estimate_rows_to_probe(queries, graph, 10, 0.99) < 8000 / 8
    )
    assert graph.nodes.groupBy("shard").count().filter("count > 250").isEmpty()
    assert recall(search_graph(queries, graph, 10), exact_top_k(queries, df, 10)) > 0.93


def test_graph_search_recall_on_random_vectors_with_varied_norms_and_duplicates(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3000, 48)) * rng.lognormal(0, 0.3, (3000, 1))
    points[::3] = points[0]
    df = embeddings(spark, enumerate(points.tolist()))
    queries = df.filter("vec_id % 10 = 0")
    result_df = search_graph(
        queries, build_graph(df, rows_per_shard=1600), 20, queries_per_block=200
    )
    assert recall(result_df, exact_top_k(queries, df, 20)) > 0.93
    matches = rows(result_df)
    assert len(matches) == 300 * 20
    assert all(
        math.isclose(score, points[q] @ points[n]) and q != n
        for q, _, n, score in matches
    )


def test_duplicate_vectors_share_one_node_and_search_returns_lowest_ids(spark):
    vectors = {n: [3.0, 4.0] if n % 10 else [1.0, n / 1000] for n in range(300)}
    df = embeddings(spark, vectors.items())
    graph = build_graph(df, rows_per_shard=50)
    assert graph.sizes.tolist() == [31] and graph.copies.count() == 269
    result_df = search_graph(df.filter("vec_id IN (0, 1, 3, 299)"), graph, 5)
    assert re.search("WindowGroupLimit.*Partial", explain_plan(result_df), re.DOTALL)
    assert_rows(
        result_df, brute_force_top_k(vectors, [0, 1, 3, 299], 5), tolerance=1e-12
    )


def test_graph_search_handles_edge_case_vectors(spark):
    df = embeddings(spark, EDGE_CASE_VECTORS)
    graph = build_graph(df, rows_per_shard=3)
    for k in (1, 50):
        assert_rows(
            search_graph(df, graph, k),
            brute_force_top_k(VALID_VECTORS, VALID_VECTORS, k),
            tolerance=1e-12,
        )


@pytest.mark.parametrize("vectors", [[], [(1, [1.0])]])
def test_search_returns_no_rows_without_candidates(spark, vectors):
    df = embeddings(spark, vectors)
    assert (
        rows(exact_top_k(df, df, 3)) == rows(search_graph(df, build_graph(df), 3)) == []
    )
