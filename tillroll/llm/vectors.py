"""Shared vector search utilities: input validation and tiled search.

Neither the queries nor the vectors need to fit in memory. Vectors are hash-partitioned by id into
shards, and queries into blocks, so even a vector repeated in a third of the rows causes no skew.
A *tile* pairs one block with one shard. It returns its top matches per query, to be merged later.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.inputs import deduplicate_by_id
from tillroll.operators.joins import broadcast_if_small
from tillroll.sources.scratch import stage_as_parquet

QUERIES_PER_BLOCK = 16_384


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id and return `vec_id, embedding` for vectors with only finite components."""
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_id(rows, "vec_id", "embedding").where(is_finite)


def hash_bucket(n_buckets: Column) -> Column:
    """Assign each row to one of `n_buckets` buckets by hashing `vec_id`."""
    return F.pmod(F.xxhash64("vec_id"), n_buckets).cast("int")


def search_in_tiles(
    queries: DataFrame,
    vectors: DataFrame,
    search: Callable[[pa.Table, pa.Table], pa.Table],
    score_type: str,
    queries_per_block: int,
) -> DataFrame:
    """Run `search(block, shard)` on every tile and return the matches `query_id, vec_id, score`.

    Both inputs need a `shard` column; a query has one row for each shard it probes.
    """
    schema = pa.schema({"query_id": "int64", "vec_id": "int64", "score": score_type})

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if len(block) and len(shard):
            return search(block, shard).cast(schema)
        return schema.empty_table()

    n_blocks = F.ceil(F.count("*") / queries_per_block).cast("int").alias("n_blocks")
    block_counts = stage_as_parquet(queries.groupBy("shard").agg(n_blocks), "loads")
    block_counts = broadcast_if_small(block_counts, block_counts.count())
    blocks = queries.join(block_counts, "shard").withColumn(
        "block", hash_bucket(F.col("n_blocks"))
    )
    blocks = blocks.selectExpr(
        "shard AS visited", "block", "vec_id AS query_id", "embedding AS query"
    )
    replicated = vectors.join(block_counts, "shard").selectExpr(
        "*", "explode(sequence(0, n_blocks - 1)) AS block"
    )
    tiles = blocks.groupBy("visited", "block").cogroup(
        replicated.groupBy("shard", "block")
    )
    return tiles.applyInArrow(search_tile, from_arrow_schema(schema))


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top k per query as `query_id, rank, vec_id, score`, breaking ties by lowest id."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k)


def to_padded_matrices(*columns: pa.ChunkedArray, dtype=np.float64) -> list[np.ndarray]:
    """Convert list columns to matrices of equal width, right-padding shorter vectors with zeros."""
    lengths_by_column = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(lengths.max(initial=1) for lengths in lengths_by_column)
    matrices = [np.zeros((len(lengths), width), dtype) for lengths in lengths_by_column]
    for matrix, column, lengths in zip(matrices, columns, lengths_by_column):
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(column).to_numpy()
    return matrices


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing sequentially so that equal vectors always score the same."""
    return np.cumsum(vectors * query, axis=-1)[..., -1]


def top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top k matches per query within a tile, breaking ties by lowest id."""
    order = np.lexsort([vec_ids, -scores, query_ids])
    sorted_query_ids = query_ids[order]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(sorted_query_ids, sorted_query_ids) < k
    ]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact matches that were retrieved, or 1.0 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    joined = exact.join(hits, ["query_id", "vec_id"], "left")
    n_hits, n_exact = joined.agg(F.count("hit"), F.count("*")).first()
    return n_hits / n_exact if n_exact else 1.0
