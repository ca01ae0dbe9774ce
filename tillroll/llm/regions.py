"""Cluster vectors into regions by cosine similarity, so queries need not search every shard.

Centroids are fitted with spherical k-means on a sample of at most
`MAX_REGIONS * SAMPLES_PER_REGION` vectors. Each vector is assigned to its nearest centroid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import to_list_array
from tillroll.llm.inputs import sample_by_key_hash
from tillroll.llm.vectors import to_padded_matrices

MAX_REGIONS = 2048
SAMPLES_PER_REGION = 32
KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class Regions:
    centres: np.ndarray

    @classmethod
    def fitted(cls, vectors: DataFrame, rows_per_region: int) -> Regions:
        n_regions = min(math.ceil(vectors.count() / rows_per_region), MAX_REGIONS)
        sample = sample_by_key_hash(
            vectors, "vec_id", n_regions * SAMPLES_PER_REGION
        ).toArrow()
        points = _l2_normalize(to_padded_matrices(sample["embedding"])[0])
        regions = cls(points[:n_regions])
        for _ in range(KMEANS_ITERATIONS if n_regions else 0):
            sums = regions.centres.copy()
            np.add.at(sums, regions._homes(points), points)
            regions = cls(_l2_normalize(sums))
        return regions

    def home(self, vector_col: str) -> Column:
        """Return the id of the region that each vector is assigned to."""

        @F.arrow_udf("int")
        def assign_region(vectors: pa.Array) -> pa.Array:
            return pa.array(self._homes(to_padded_matrices(vectors)[0]), pa.int32())

        return assign_region(vector_col)

    def nearest(
        self, vector_col: str, region_sizes: np.ndarray, min_rows: int
    ) -> Column:
        """Return the fewest nearest regions whose combined size reaches `min_rows`."""

        @F.arrow_udf("array<int>")
        def find_nearest_regions(vectors: pa.Array) -> pa.Array:
            batches = _split_into_batches(to_padded_matrices(vectors)[0])
            is_selected = np.vstack(
                [self.rows_before(batch, region_sizes) < min_rows for batch in batches]
            )
            return to_list_array(
                is_selected.nonzero()[1].astype(np.int32), is_selected.sum(axis=1)
            )

        return find_nearest_regions(vector_col)

    def rows_before(self, points: np.ndarray, region_sizes: np.ndarray) -> np.ndarray:
        """For each point and region, return the total row count of all nearer regions."""
        order = np.argsort(-self._closeness(points), axis=1, kind="stable")
        preceding_rows = np.empty_like(order)
        np.put_along_axis(
            preceding_rows,
            order,
            region_sizes[order].cumsum(axis=1) - region_sizes[order],
            axis=1,
        )
        return preceding_rows

    def _homes(self, points: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._closeness(batch).argmax(axis=1)
                for batch in _split_into_batches(points)
            ]
        )

    def _closeness(self, points: np.ndarray) -> np.ndarray:
        n_dims = min(points.shape[1], self.centres.shape[1])
        return points[:, :n_dims] @ self.centres[:, :n_dims].T


def _split_into_batches(points: np.ndarray) -> list[np.ndarray]:
    return np.array_split(points, len(points) // _ROWS_PER_BATCH + 1)


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(points, axis=1, keepdims=True)
    return points / np.where(norms > 0, norms, 1)
