"""Exact top-k inner product search by columnar branch and bound (de Vries et al., SIGMOD 2002).

Each shard uses a columnar layout with one array per dimension. Scores are accumulated one block of
dimensions at a time, in descending order of the query's squared norm per block. The contribution of
the remaining blocks is bounded by the square root of the product of the two remaining squared norms
(Cauchy-Schwarz). Rows whose upper bound is below the k-th best score are pruned, so later blocks
read only the remaining candidates.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.llm.vectors import (
    QUERIES_PER_BLOCK,
    top_k_matches,
    hash_bucket,
    inner_products,
    to_padded_matrices,
    rank_matches,
    search_in_tiles,
    filter_valid_vectors,
)

ROWS_PER_SHARD = 16_384
N_BLOCKS = 8
# Bounds are widened by this fraction of the maximum possible score. This far exceeds their
# floating-point rounding error, so no true match or tie is pruned.
BOUND_TOLERANCE = 1e-6


def quantize_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Return `vec_id, embedding` with each component x as floor(scale * x), or null if non-finite."""

    def quantize(x):
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < math.inf, F.floor(scaled))

    return vectors.select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to k top matches per query by inner product, as `query_id, rank, vec_id, score`.

    Ties are broken by ascending id, and the row with the query's own id is excluded. Scores are
    exact integers if both inputs are integral, and doubles otherwise. Integer inputs are rejected
    if a score could overflow 64 bits. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Rows are deduplicated by id, and shorter vectors are zero-padded.
    Empty input returns no rows. Extra columns are ignored regardless of their names.
    """
    dtypes = [df.schema["embedding"].dataType.elementType for df in (queries, vectors)]
    score_type = (
        "int64"
        if all(isinstance(dtype, IntegralType) for dtype in dtypes)
        else "float64"
    )
    valid_vectors = filter_valid_vectors(vectors)
    n_shards = F.lit(max(math.ceil(valid_vectors.count() / rows_per_shard), 1))
    # Fetch k + 1 matches because the query may match itself.
    matches = search_in_tiles(
        filter_valid_vectors(queries).withColumn(
            "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
        ),
        valid_vectors.withColumn("shard", hash_bucket(n_shards)),
        partial(_search_tile, k=k + 1, dtype=score_type),
        score_type,
        queries_per_block,
    )
    return rank_matches(matches.filter("vec_id != query_id"), k)


class VerticalShard:
    """Vectors stored in columnar blocks of dimensions, with each row's squared norm per block."""

    def __init__(self, vectors: np.ndarray):
        columns = np.ascontiguousarray(vectors.T, np.float64)
        self._columns = columns
        self._starts = np.unique(np.arange(N_BLOCKS) * len(columns) // N_BLOCKS)
        self._blocks = np.split(columns, self._starts[1:])
        self._masses = np.add.reduceat(columns**2, self._starts)
        self._total = self._masses.sum(axis=0)
        self.largest_norm = float(np.sqrt(self._total.max()))

    def survivors(self, query: np.ndarray, k: int) -> tuple[np.ndarray, int]:
        """Return candidate row indices covering the top k with ties, and the count of values read."""
        parts = np.split(query, self._starts[1:])
        sq_norms = np.add.reduceat(query**2, self._starts)
        query_remaining_sq = sq_norms.sum()
        tolerance = BOUND_TOLERANCE * np.sqrt(query_remaining_sq) * self.largest_norm
        rows = np.arange(len(self._total))
        active = slice(None)
        partial_scores = np.zeros(len(rows))
        remaining_sq = self._total.copy()
        threshold, n_read = -np.inf, 0

        for block in np.argsort(-sq_norms):
            if len(rows) <= k:
                break
            partial_scores += parts[block] @ self._blocks[block][:, active]
            remaining_sq -= self._masses[block, active]
            query_remaining_sq -= sq_norms[block]
            n_read += len(parts[block]) * len(rows)

            # Fully score the current top k; their minimum is a lower bound on the k-th best score.
            top_rows = rows[np.argpartition(partial_scores, -k)[-k:]]
            threshold = max(
                threshold, (query @ self._columns[:, top_rows]).min() - tolerance
            )
            keep_mask = (
                partial_scores + np.sqrt(np.abs(remaining_sq * query_remaining_sq))
                >= threshold
            )
            # Gathering candidates costs more than a full scan until half the rows can be pruned.
            if 2 * np.count_nonzero(keep_mask) <= len(self._total):
                active = rows = rows[keep_mask]
                partial_scores = partial_scores[keep_mask]
                remaining_sq = remaining_sq[keep_mask]
        return rows, n_read


def _search_tile(block: pa.Table, shard: pa.Table, k: int, dtype: str) -> pa.Table:
    queries, vectors = to_padded_matrices(
        block["query"], shard["embedding"], dtype=dtype
    )
    vertical_shard = VerticalShard(vectors)
    ids = shard["vec_id"].to_numpy()
    max_score = vertical_shard.largest_norm * np.linalg.norm(queries, axis=1).max()
    if dtype == "int64" and max_score >= 2**63 * (1 - BOUND_TOLERANCE):
        raise OverflowError(
            "Inner products may not fit into 64 bits; quantize more coarsely"
        )

    matches = []
    for query_id, query in zip(block["query_id"].to_numpy(), queries):
        rows, _ = vertical_shard.survivors(query.astype(np.float64), k)
        scores = inner_products(vectors[rows], query)
        matches.append(
            top_k_matches(np.full(len(rows), query_id), ids[rows], scores, k)
        )
    return pa.concat_tables(matches).combine_chunks()
