"""Approximate top-k inner product search using beam search over a neighbour graph.

The search keeps a beam of the best nodes visited so far and repeatedly expands the highest-scoring
unexpanded ones. Each query searches the shards of its nearest regions.

The required number of regions and beam width depend on the data, so both are calibrated against
brute-force search: the regions once with `REGION_PROBES` queries, and the beam width per tile with
about `BEAM_PROBES` of that tile's queries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import sizes_to_offsets, positions_within_runs
from tillroll.llm.exact_search import exact_top_k
from tillroll.llm.inputs import sample_by_key_hash
from tillroll.llm.neighbour_graph import (
    NeighbourGraph,
    filter_searchable_vectors,
    region_shard_range,
)
from tillroll.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_matches,
    inner_products,
    to_padded_matrices,
    rank_matches,
    search_in_tiles,
)
from tillroll.operators.joins import lookup_join

TARGET_RECALL = 0.95
REGION_PROBES = 256
BEAM_PROBES = 64
SEARCH_BATCH_SIZE = 128
NODES_PER_STEP = 4


def search_graph(
    queries: DataFrame,
    graph: NeighbourGraph,
    k: int,
    target_recall: float = TARGET_RECALL,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's approximate top k by inner product, as `query_id, rank, vec_id, score`.

    If there are fewer than k rows, all are returned. Scores are computed in double precision on
    the original vectors. Ties are broken by ascending id, and the row with the query's own id is
    excluded. Queries are cleaned the same way as the vectors in `build_graph`.
    Empty input returns no rows. Extra columns are ignored regardless of their names.
    """
    # Allocate a quarter of the allowed recall loss to region selection and the rest to beam search.
    queries = filter_searchable_vectors(queries)
    miss_rate = 1 - target_recall
    n_rows = estimate_rows_to_probe(queries, graph, k, 1 - miss_rate / 4)
    regions = F.explode(graph.regions.nearest("embedding", graph.sizes, n_rows))
    first_shard, n_shards = region_shard_range(graph.first_shards)
    routed_queries = (
        queries.withColumn("region", regions)
        .filter(n_shards > 0)
        .withColumn(
            "shard", F.explode(F.sequence(first_shard, first_shard + n_shards - 1))
        )
    )
    # Fetch k + 1 matches because the query may match itself.
    search = partial(_search_tile, k=k + 1, target_recall=1 - 3 * miss_rate / 4)
    nodes = search_in_tiles(
        routed_queries, graph.nodes, search, "float64", queries_per_block
    )
    matches = _expand_duplicates(rank_matches(nodes, k + 1), graph.copies, k)
    return rank_matches(matches.filter("vec_id != query_id"), k)


def estimate_rows_to_probe(
    queries: DataFrame, graph: NeighbourGraph, k: int, recall: float
) -> int:
    """Estimate how many rows the nearest regions must contain to reach the given recall@k."""
    sample = sample_by_key_hash(
        queries.select("vec_id", "embedding"), "vec_id", REGION_PROBES
    ).toArrow()
    nodes = graph.nodes.select("vec_id", "embedding", "shard")
    ground_truth = exact_top_k(queries.sparkSession.createDataFrame(sample), nodes, k)
    matches = (
        nodes.join(F.broadcast(ground_truth), "vec_id")
        .select("query_id", "shard")
        .toArrow()
    )
    if not len(matches):
        return k + 1
    query_idx = pc.index_in(matches["query_id"], sample["vec_id"]).to_numpy()
    region = graph.first_shards.searchsorted(matches["shard"].to_numpy(), "right") - 1
    rows_before = graph.regions.rows_before(
        to_padded_matrices(sample["embedding"])[0], graph.sizes
    )
    return (
        max(
            int(np.quantile(rows_before[query_idx, region], recall, method="higher")), k
        )
        + 1
    )


class ShardSearcher:
    """Beam search over one shard, treating its edges as undirected.

    A ring through all nodes is added so that every node is reachable. Nodes are numbered randomly,
    so the ring edges act as long-range links.
    """

    def __init__(self, vectors: np.ndarray, sources: np.ndarray, targets: np.ndarray):
        n = len(vectors)
        ring = np.arange(n)
        starts = np.concatenate([sources, targets, ring]).astype(np.int64)
        ends = np.concatenate([targets, sources, (ring + 1) % n])
        starts, self._links = np.divmod(np.unique(starts * n + ends), n)
        self._degrees = np.bincount(starts, minlength=n)
        self._offsets = sizes_to_offsets(self._degrees)
        self._vectors = vectors

    def walk(
        self, queries: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the final beams and their scores (best first), and the number of scores computed."""
        n = len(self._vectors)
        query_rows = np.arange(len(queries))[:, None]
        width = min(width, n)
        beam = np.tile(np.arange(width), (len(queries), 1))
        scores = queries @ self._vectors[:width].T
        visited, expanded = np.zeros((2, len(queries), n), bool)
        visited[:, :width] = True

        while (frontier := ~expanded[query_rows, beam]).any():
            query_idx, beam_idx = np.nonzero(
                frontier & (frontier.cumsum(axis=1) <= NODES_PER_STEP)
            )
            node = beam[query_idx, beam_idx]
            expanded[query_idx, node] = True
            degrees = self._degrees[node]
            node = self._links[
                np.repeat(self._offsets[node], degrees) + positions_within_runs(degrees)
            ]
            flat_idx = np.repeat(query_idx, degrees) * n + node
            flat_idx = np.sort(flat_idx[~visited.ravel()[flat_idx]])
            query_idx, node = np.divmod(flat_idx[np.diff(flat_idx, prepend=-1) > 0], n)
            visited[query_idx, node] = True

            counts = np.bincount(query_idx, minlength=len(queries))
            new_nodes = np.zeros((len(queries), counts.max()), np.int64)
            new_nodes[query_idx, positions_within_runs(counts)] = node
            new_scores = np.full(new_nodes.shape, -np.inf)
            for row, count in zip(
                np.flatnonzero(counts).tolist(), counts[counts > 0].tolist()
            ):
                new_scores[row, :count] = (
                    self._vectors.take(new_nodes[row, :count], 0) @ queries[row]
                )

            beam = np.hstack([beam, new_nodes])
            scores = np.hstack([scores, new_scores])
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :width]
            beam = beam[query_rows, top_idx]
            scores = scores[query_rows, top_idx]
        return beam, scores, np.count_nonzero(visited)

    def sufficient_width(
        self, sample_queries: np.ndarray, k: int, target_recall: float
    ) -> int:
        """Widen the beam until the sample queries reach the target recall@k, and return the width."""
        n = len(self._vectors)
        ground_truth = np.argsort(-(sample_queries @ self._vectors.T), axis=1)[:, :k]
        width = 2 * k
        while width < n:
            beam = self.walk(sample_queries, width)[0]
            if (ground_truth[:, :, None] == beam[:, None, :]).any(
                axis=2
            ).mean() >= target_recall:
                break
            width += width // 2
        return width


def _expand_duplicates(matches: DataFrame, duplicates: DataFrame, k: int) -> DataFrame:
    """Add the k lowest-id duplicates of each matched node. Higher ids always lose the tie-break.

    Each task emits only its local top k, so a heavily duplicated vector does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy("original").orderBy("vec_id"))
    duplicate_ids = (
        duplicates.withColumn("place", row_number)
        .filter(F.col("place") <= k)
        .groupBy("original")
        .agg(F.collect_list("vec_id"))
    )
    return lookup_join(
        matches, duplicate_ids.toDF("vec_id", "copies"), ["vec_id"], "left"
    ).selectExpr(
        "query_id",
        "explode(array_prepend(coalesce(copies, array()), vec_id)) AS vec_id",
        "score",
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, target_recall: float
) -> pa.Table:
    block = block.sort_by("query_id")
    shard = shard.sort_by("node")
    queries, vectors = to_padded_matrices(block["query"], shard["embedding"])
    neighbours = shard["neighbours"].combine_chunks()
    sources = pc.list_parent_indices(neighbours)
    targets = neighbours.flatten()
    searcher = ShardSearcher(vectors, sources.to_numpy(), targets.to_numpy())

    sample_queries = queries[:: max(len(queries) // BEAM_PROBES, 1)]
    width = searcher.sufficient_width(sample_queries, k, target_recall)
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    matches = []
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        batch = slice(start, start + SEARCH_BATCH_SIZE)
        beam, approx_scores, _ = searcher.walk(queries[batch], width)
        threshold = approx_scores[:, :k].min(axis=1) - 1e-9 * np.abs(approx_scores).max(
            axis=1
        )
        query_idx, beam_idx = np.nonzero(approx_scores >= threshold[:, None])
        candidates = beam[query_idx, beam_idx]
        scores = inner_products(vectors[candidates], queries[batch][query_idx])
        matches.append(
            top_k_matches(query_ids[batch][query_idx], vec_ids[candidates], scores, k)
        )
    return pa.concat_tables(matches)
