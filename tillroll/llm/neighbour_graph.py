"""A nearest-neighbour graph built by NN-descent (Dong, Charikar and Li, WWW 2011).

The graph is initialized randomly and refined by repeated self-joins. A hub's *neighbourhood* is
the set of nodes that it points to or that point to it. These are neighbours of neighbours, so each
pass compares them, and each node keeps its top candidates. Iteration stops when few edges change.

Identical vectors collapse into one node, so duplicates add no shards for queries to search. Nodes
are partitioned into regions of similar direction (see `regions`), and large regions are split into
several shards. Edges never cross shards, so a single task can traverse a shard in memory. Vectors
are quantized to 8-bit codes for the shuffles in each pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    matrix_to_list_array,
    sizes_to_offsets,
    positions_within_runs,
)
from tillroll.llm.regions import Regions
from tillroll.llm.vectors import hash_bucket, to_padded_matrices, filter_valid_vectors
from tillroll.operators.duplicates import find_duplicate_rows
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage_as_parquet, temporary_stages

DEGREE = 16
ROWS_PER_SHARD = 16_384
MAX_PASSES = 6
# Stop iterating once at most this fraction of the edges is new.
CONVERGENCE_THRESHOLD = 0.1
# Hubs whose neighbourhoods are scored per call. A node's code is sent once to each of its cells.
HUBS_PER_CELL = 4096
NEIGHBOURHOOD_BATCH_SIZE = 256
# Number of top candidates that each member keeps from a neighbourhood.
CANDIDATES_PER_NEIGHBOURHOOD = 3


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour graph.

    `nodes` has `shard, node, vec_id, embedding, neighbours`; nodes are numbered from 0 per shard.
    Each node uses its vector's smallest id. `copies` lists the duplicates as `original, vec_id`.
    Region i holds `sizes[i]` nodes in the shard range `[first_shards[i], first_shards[i + 1])`.
    """

    nodes: DataFrame
    copies: DataFrame
    regions: Regions
    sizes: np.ndarray
    first_shards: np.ndarray


def filter_searchable_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid, non-zero vectors."""
    return filter_valid_vectors(vectors).filter(F.exists("embedding", lambda x: x != 0))


def build_graph(
    vectors: DataFrame,
    degree: int = DEGREE,
    rows_per_shard: int = ROWS_PER_SHARD,
    max_passes: int = MAX_PASSES,
) -> NeighbourGraph:
    """Link each vector to its approximate top `degree` neighbours in its shard by inner product.

    Null vectors, zero vectors, vectors with a null or non-finite component and rows with a null id
    are excluded. Rows are deduplicated by id. Shorter vectors are zero-padded.
    """
    rows = filter_searchable_vectors(vectors)
    with temporary_stages(vectors.sparkSession) as persist_result:
        duplicates = find_duplicate_rows(rows, "vec_id").selectExpr(
            "first_key AS original", "vec_id"
        )
        duplicates = persist_result(duplicates, "copies")
        rows = rows.join(
            broadcast_if_small(duplicates, duplicates.count()), "vec_id", "left_anti"
        )
        regions = Regions.fitted(rows, rows_per_shard)
        rows = stage_as_parquet(
            rows.withColumn("region", regions.home("embedding")), "regions"
        )
        region_counts = dict(rows.groupBy("region").count().collect())
        sizes = np.array(
            [region_counts.get(region, 0) for region in range(len(regions.centres))],
            int,
        )
        first_shards = sizes_to_offsets(-(-sizes // rows_per_shard))
        first_shard, n_shards = region_shard_range(first_shards)
        nodes = _run_nn_descent(
            rows.withColumn("shard", first_shard + hash_bucket(n_shards)),
            degree,
            max_passes,
        )
        return NeighbourGraph(
            persist_result(nodes, "graph"), duplicates, regions, sizes, first_shards
        )


def region_shard_range(first_shards: np.ndarray) -> tuple[Column, Column]:
    """Return the first shard and the shard count for each row's `region`."""
    offsets = F.lit(first_shards.astype(np.int32))
    region = F.col("region")
    return offsets[region], offsets[region + 1] - offsets[region]


def _run_nn_descent(
    sharded_vectors: DataFrame, degree: int, max_passes: int
) -> DataFrame:
    schema = (
        "shard int, node int, vec_id long, embedding array<double>, code binary,"
        " scale double, best array<struct<score: double, neighbour: int>>"
    )
    initial_graph = sharded_vectors.groupBy("shard").applyInArrow(
        lambda rows: _init_random_graph(rows, degree), schema
    )
    nodes = stage_as_parquet(initial_graph, "nodes")
    codes = nodes.select("shard", "node", "code", "scale")
    graph = nodes.selectExpr("shard", "node", "best", "best.neighbour AS fresh")

    for iteration in range(max_passes):
        graph = stage_as_parquet(
            _refine_graph(graph, codes, degree, iteration), "descent"
        )
        n_new_edges, n_edges = graph.agg(
            F.sum(F.size("fresh")), F.sum(F.size("best"))
        ).first()
        if not n_new_edges or n_new_edges <= CONVERGENCE_THRESHOLD * n_edges:
            break
    edges = graph.selectExpr("shard", "node", "best.neighbour AS neighbours")
    return nodes.select("shard", "node", "vec_id", "embedding").join(
        edges, ["shard", "node"]
    )


def _refine_graph(
    graph: DataFrame, codes: DataFrame, degree: int, seed: int
) -> DataFrame:
    """Run one pass. `best` holds a node's neighbours, and `fresh` those added by the last pass."""
    edges = graph.selectExpr(
        "shard", "node", "fresh", "explode(best.neighbour) AS neighbour"
    )
    edges = edges.withColumn("new", F.array_contains("fresh", F.col("neighbour")))
    incoming = edges.groupBy("shard", F.col("neighbour").alias("node")).agg(
        F.expr("collect_list(named_struct('hub', node, 'new', new)) AS incoming")
    )
    outgoing_expr = """transform(best.neighbour,
        hub -> named_struct('hub', hub, 'new', array_contains(fresh, hub)))"""
    members = (
        graph.join(codes, ["shard", "node"])
        .join(incoming, ["shard", "node"], "left")
        .withColumn("worst", F.get("best", degree - 1)["score"])
        .withColumn(
            "seats", F.expr(f"concat({outgoing_expr}, coalesce(incoming, array()))")
        )
    )
    cell_expr = f"seat.hub DIV {HUBS_PER_CELL}"
    cells = F.expr(f"array_distinct(transform(seats, seat -> {cell_expr}))")
    candidates = (
        members.select(*codes.columns, "worst", "seats", F.explode(cells).alias("cell"))
        .withColumn("seats", F.expr(f"filter(seats, seat -> {cell_expr} = cell)"))
        .groupBy("shard", "cell")
        .applyInArrow(
            lambda cell: _score_neighbourhoods(cell, degree, seed),
            "shard int, node int, offered array<struct<score: double, neighbour: int>>",
        )
        .groupBy("shard", "node")
        .agg(F.flatten(F.collect_list("offered")).alias("offered"))
    )
    merge_expr = "sort_array(concat(best, coalesce(offered, array())), false)"
    deduplicate_expr = (
        "filter(met, (x, i) -> i = 0 OR x.neighbour != met[i - 1].neighbour)"
    )
    return (
        graph.join(candidates, ["shard", "node"], "left")
        .withColumn("met", F.expr(merge_expr))
        .withColumn("met", F.slice(F.expr(deduplicate_expr), 1, degree))
        .selectExpr(
            "shard",
            "node",
            "met AS best",
            "array_except(met.neighbour, best.neighbour) AS fresh",
        )
    )


def _init_random_graph(rows: pa.Table, degree: int) -> pa.Table:
    """Number a shard's vectors in random order and assign each one random neighbours."""
    n = len(rows)
    rng = np.random.default_rng(len(rows))
    rows = rows.sort_by("vec_id").take(rng.permutation(n))
    (vectors,) = to_padded_matrices(rows["embedding"])

    scales = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / scales[:, None])
    # Strictly increasing offsets below n give distinct neighbours modulo n.
    n_neighbours = min(degree, n - 1)
    offsets = rng.integers(
        1, (n - 1) // max(n_neighbours, 1), (n, n_neighbours), endpoint=True
    ).cumsum(axis=1)
    neighbours = (np.arange(n)[:, None] + offsets) % n
    inner_products = np.ravel(
        [(codes * codes[targets]).sum(axis=1) for targets in neighbours.T], "F"
    )
    scores = inner_products * (scales[:, None] * scales[neighbours]).ravel()
    sources = np.repeat(np.arange(n), n_neighbours)
    return pa.table(
        {
            "shard": rows["shard"][:n],
            "node": np.arange(n, dtype=np.int32),
            "vec_id": rows["vec_id"],
            "embedding": matrix_to_list_array(vectors),
            "code": to_binary_array(
                codes.astype(np.int8).ravel(), np.arange(n + 1) * codes.shape[1]
            ),
            "scale": scales,
            "best": _top_neighbour_lists(
                np.arange(n), sources, neighbours.ravel(), scores, degree
            ),
        }
    )


def _score_neighbourhoods(cell: pa.Table, degree: int, seed: int) -> pa.Table:
    """Score pairs in each neighbourhood and return candidates that beat a node's worst neighbour.

    Neighbourhoods of high-degree hubs are split randomly into chunks of bounded size to keep the
    work linear. Pairs in which neither member is new are skipped, as they were already compared.
    """
    memberships = cell["seats"].combine_chunks()
    hub, new_flags = (
        field.to_numpy(zero_copy_only=False)
        for field in memberships.flatten().flatten()
    )
    row_indices = pc.list_parent_indices(memberships).to_numpy()
    member = cell["node"].to_numpy()[row_indices]
    scale = cell["scale"].to_numpy()
    worst_scores = pc.fill_null(cell["worst"], -np.inf).to_numpy()
    codes = (
        flatten_bytes(cell["code"].combine_chunks())[0]
        .view(np.int8)
        .reshape(len(cell), -1)
    )

    order = np.lexsort([~new_flags, member, hub])
    order = order[np.diff([hub[order], member[order]], prepend=-1).any(axis=0)]
    order = order[
        np.lexsort([np.random.default_rng(seed).random(len(order)), hub[order]])
    ]
    positions = positions_within_runs(np.unique(hub[order], return_counts=True)[1]) % (
        3 * degree
    )
    neighbourhood_ids = np.cumsum(positions == 0) - 1
    neighbourhoods = np.full((neighbourhood_ids[-1] + 1, positions.max() + 1), -1)
    neighbourhoods[neighbourhood_ids, positions] = order

    def score_batch(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = row_indices[batch]
        is_valid = batch >= 0
        is_new = new_flags[batch]
        # Inner products of codes are integers, so a pair scores identically in every neighbourhood.
        vectors = codes[rows].astype(np.float64)
        scales = scale[rows]
        scores = (
            vectors
            @ vectors.transpose(0, 2, 1)
            * (scales[:, :, None] * scales[:, None, :])
        )
        eligible = (
            is_valid[:, :, None]
            & is_valid[:, None, :]
            & (is_new[:, :, None] | is_new[:, None, :])
        )
        eligible &= ~np.eye(batch.shape[1], dtype=bool) & (
            scores > worst_scores[rows][:, :, None]
        )
        scores[~eligible] = -np.inf
        n_candidates = min(CANDIDATES_PER_NEIGHBOURHOOD, batch.shape[1])
        eligible &= (
            scores
            >= np.partition(scores, -n_candidates, axis=2)[:, :, -n_candidates, None]
        )
        neighbourhood_idx, source_idx, candidate_idx = np.nonzero(eligible)
        return (
            member[batch[neighbourhood_idx, source_idx]],
            member[batch[neighbourhood_idx, candidate_idx]],
            scores[eligible],
        )

    batches = np.split(
        neighbourhoods,
        range(NEIGHBOURHOOD_BATCH_SIZE, len(neighbourhoods), NEIGHBOURHOOD_BATCH_SIZE),
    )
    sources, candidates, scores = map(np.concatenate, zip(*map(score_batch, batches)))
    nodes = np.unique(sources)
    return pa.table(
        {
            "shard": cell["shard"][: len(nodes)],
            "node": nodes,
            "offered": _top_neighbour_lists(nodes, sources, candidates, scores, degree),
        }
    )


def _top_neighbour_lists(
    nodes: np.ndarray,
    sources: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    degree: int,
) -> pa.Array:
    """Return each node's top distinct `score, neighbour` entries by descending score.

    `nodes` must be sorted in ascending order.
    """
    _, distinct_indices = np.unique(
        sources.astype(np.int64) << 32 | neighbours, return_index=True
    )
    order = distinct_indices[
        np.lexsort([-scores[distinct_indices], sources[distinct_indices]])
    ]
    sizes = np.bincount(np.searchsorted(nodes, sources[order]), minlength=len(nodes))
    top_indices = order[positions_within_runs(sizes) < degree]
    fields = [
        pa.array(scores[top_indices]),
        pa.array(neighbours[top_indices], pa.int32()),
    ]
    entries = pa.StructArray.from_arrays(fields, ["score", "neighbour"])
    return to_list_array(entries, np.minimum(sizes, degree))
