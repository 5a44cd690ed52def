"""Task-local vector quantization and nearest-centroid search using distance bounds.

Implements the vector approximation file (VA-file) of Weber, Schek and Blott (VLDB 1998).
"""

from statistics import NormalDist
from typing import NamedTuple

import numpy as np

# Sentinel centroid index: the distance bounds overlap, so the full vector is needed to decide.
UNDECIDED = -1


class Grid(NamedTuple):
    """Quantization grid. Cell ``c`` of dimension ``d`` covers ``[marks[d, c], marks[d, c + 1])``."""

    marks: np.ndarray

    @classmethod
    def around(
        cls,
        low: np.ndarray,
        high: np.ndarray,
        mean: np.ndarray,
        std: np.ndarray,
        bits: int,
    ) -> "Grid":
        """Build a grid from ``low`` to ``high`` with narrower cells where Gaussian data is dense.

        Evenly spaced quantiles of a normal with three times the variance minimize squared error.
        """
        normal = NormalDist(sigma=3**0.5)
        n_cells = 1 << bits
        quantiles = np.array([normal.inv_cdf(n / n_cells) for n in range(1, n_cells)])
        inner_edges = (
            np.clip(mean + quantiles[:, None] * std, low, high).round().astype(np.int64)
        )
        return cls(np.vstack([low, inner_edges, high + 1]).T.copy())

    @property
    def corner(self) -> np.ndarray:
        """The minimum value of each dimension."""
        return self.marks[:, 0]

    @property
    def bits(self) -> int:
        return (self.marks.shape[1] - 2).bit_length()

    def compress(self, vectors: np.ndarray) -> np.ndarray:
        """Quantize each vector into a row of packed bytes, using ``bits`` bits per dimension."""
        cells = np.empty(vectors.shape, np.uint8)
        for dimension, edges in enumerate(self.marks):
            cells[:, dimension] = (
                np.searchsorted(edges, vectors[:, dimension], side="right") - 1
            )
        bit_planes = [
            np.packbits(cells & (1 << bit), axis=1) for bit in range(self.bits)
        ]
        return np.hstack(bit_planes)

    def cells(self, compressed: np.ndarray) -> np.ndarray:
        """Decode the output of :meth:`compress` into a cell index per dimension."""
        bit_planes = enumerate(np.hsplit(compressed, self.bits))
        return sum(
            np.unpackbits(x, axis=1, count=len(self.marks)) << bit
            for bit, x in bit_planes
        )

    def lookup_table(self, centroids: np.ndarray) -> np.ndarray:
        """Return partial distance bounds, indexed by dimension, cell, lower/upper and centroid.

        The vector's squared distance to the mean centroid is subtracted from each squared distance.
        This preserves the centroid ranking but cancels the quadratic term, which widens the bounds
        the most. The remainder is linear, so its extremes lie at the cell edges.
        """
        coords = centroids.T[:, None, :]
        mean_centroid = coords.mean(axis=2, keepdims=True).astype(np.int64)
        edge_distances = [
            (edge[:, :, None] - coords) ** 2 - (edge[:, :, None] - mean_centroid) ** 2
            for edge in (self.marks[:, :-1], self.marks[:, 1:] - 1)
        ]
        return np.stack(
            [np.minimum(*edge_distances), np.maximum(*edge_distances)], axis=2
        )


def compute_distance_bounds(
    table: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper distance bounds, each indexed by vector and centroid."""
    bounds = np.zeros((len(cells), *table.shape[2:]), np.int64)
    for dim_bounds, dim_cells in zip(table, cells.T):
        bounds += dim_bounds[dim_cells]
    return bounds[:, 0], bounds[:, 1]


def nearest_by_cells(table: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid, or UNDECIDED if the bounds leave several candidates."""
    lower, upper = compute_distance_bounds(table, cells)
    n_candidates = (lower <= upper.min(axis=1, keepdims=True)).sum(axis=1)
    return np.where(n_candidates == 1, upper.argmin(axis=1), UNDECIDED).astype(np.int32)


def resolve_undecided(
    assignments: np.ndarray, vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Resolve UNDECIDED assignments using the full vectors. Ties go to the lowest centroid index."""
    is_undecided = assignments == UNDECIDED
    resolved = assignments.copy()
    shifted_vectors = vectors[is_undecided] - centroids[0]
    shifted_centroids = centroids - centroids[0]
    resolved[is_undecided] = (
        (shifted_centroids**2).sum(axis=1) - 2 * (shifted_vectors @ shifted_centroids.T)
    ).argmin(axis=1)
    return resolved
