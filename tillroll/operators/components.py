"""Connected components by randomised local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the smallest hash within two hops. A star or
clique contracts in one iteration, and any other graph loses a constant fraction of its nodes, so
a path of length n needs about log n iterations. The algorithm stops when no edges remain.

Each iteration is staged as Parquet. A checkpoint would retain Spark's size estimate, which the
joins multiply on every iteration until query planning stalls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import summarize
from tillroll.operators.joins import lookup_join
from tillroll.sources.scratch import stage_as_parquet, temporary_stages


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` labels for an undirected graph given as a two-column edge list.

    Each component is labeled with its smallest node. Nodes without an edge to another node are
    omitted.
    """
    with temporary_stages(edges.sparkSession) as stage_result:
        return stage_result(
            _label_components(_normalize_edges(edges.toDF("a", "b"))), "components"
        )


def _label_components(edges: DataFrame) -> DataFrame:
    mappings = []
    while not edges.isEmpty():
        mapping = stage_as_parquet(
            _min_hash_within_two_hops(edges, len(mappings)), "merges"
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            joined = lookup_join(edges, mapping.toDF(endpoint, "target"), [endpoint])
            edges = joined.withColumn(endpoint, F.col("target")).drop("target")
        edges = _normalize_edges(edges)
    if not mappings:
        return edges.toDF("node", "component")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup_join(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    with_min_node = lookup_join(
        labels, summarize(labels, ["component"], smallest=F.min("node")), ["component"]
    )
    return with_min_node.selectExpr("node", "smallest AS component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    without_loops = edges.filter(F.col("a") != F.col("b"))
    ordered = without_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return stage_as_parquet(ordered.distinct(), "edges")


def _min_hash_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("hash"), F.col(endpoint).alias("id")
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("via"), F.least(*endpoints).alias("best")
    )
    one_hop_min = summarize(candidates, ["via"], best=F.min("best"))
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, via)")
    return summarize(
        lookup_join(adjacency, one_hop_min, ["via"]),
        ["node"],
        component=F.min("best")["id"],
    )
