"""Partition unit vectors into cells of similar vectors using a quantizer fit on a bounded sample."""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.common.arrays import ranges, segment_offsets

_MAX_CENTROIDS = 1024
_MAX_SCORES_PER_BATCH = 1 << 21


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int | None = None
) -> np.ndarray:
    """L2-normalize vectors into a float64 matrix, zero-padded or truncated to `dim` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    starts = segment_offsets(lengths)
    # Rescale first so that squaring very large or small components cannot overflow or underflow.
    values = values / np.repeat(np.maximum.reduceat(np.abs(values), starts), lengths)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths)
    dim = dim or int(lengths.max(initial=1))
    matrix = np.zeros((len(lengths), dim))
    clipped_lengths = np.minimum(lengths, dim)
    matrix.ravel()[ranges(np.arange(len(lengths)) * dim, clipped_lengths)] = values[
        ranges(starts, clipped_lengths)
    ]
    return matrix


def get_median_dimension(vectors: pa.Array | pa.ChunkedArray) -> int:
    """Return the median dimension, so that one oversized vector does not widen every row."""
    return int(np.median(pc.list_value_length(vectors).to_numpy()))


@dataclass(frozen=True)
class ResidualQuantizer:
    """Two-level quantizer in which two small codebooks define a large number of cells.

    Each cell's centroid is a coarse centroid plus a fine residual centroid.
    """

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int) -> ResidualQuantizer:
        coarse = _fit_kmeans(sample, min(n_cells, _MAX_CENTROIDS))
        residuals = sample - coarse[_find_nearest_centroids(sample, coarse, 1)[:, 0]]
        return cls(coarse, _fit_kmeans(residuals, ceil(n_cells / len(coarse))))

    def nearest(self, vectors: pa.Array, k: int) -> np.ndarray:
        """Return each vector's `k` nearest cells (or all, if there are fewer), sorted by id."""
        points = normalize_vectors(vectors, self.coarse.shape[1])
        cells, distances = [], []
        for coarse_ids in _find_nearest_centroids(points, self.coarse, k).T:
            residuals = points - self.coarse[coarse_ids]
            for fine_ids in _find_nearest_centroids(residuals, self.fine, k).T:
                cells.append(coarse_ids * len(self.fine) + fine_ids)
                distances.append(
                    np.linalg.norm(residuals - self.fine[fine_ids], axis=1)
                )
        top_k = np.argsort(np.transpose(distances), axis=1)[:, :k]
        return np.sort(np.take_along_axis(np.transpose(cells), top_k, axis=1), axis=1)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        points, 1 + len(points) * len(centroids) // _MAX_SCORES_PER_BATCH
    )
    ranked = (
        np.argpartition(half_sq_norms - batch @ centroids.T, k - 1) for batch in batches
    )
    return np.vstack([order[:, :k].copy() for order in ranked])


def _fit_kmeans(points: np.ndarray, k: int, n_iterations: int = 6) -> np.ndarray:
    centroids = points[:k].copy()
    for _ in range(n_iterations):
        labels = _find_nearest_centroids(points, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
