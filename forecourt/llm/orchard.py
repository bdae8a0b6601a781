"""Exact nearest-neighbour search in a codebook using Orchard's algorithm (Orchard, 1991).

Each entry has a list of all entries sorted by distance from it. The search scans the list of the current best entry and
switches lists whenever it finds an entry closer to the query point. Visited entries are tracked so that no distance is
computed twice. By the triangle inequality, an entry more than twice as far from the current best as the query point is
cannot match or improve on it, so the scan stops there.
"""

from typing import NamedTuple

import numpy as np

# The search is vectorised over a batch of points. Each scans this many neighbours before updating its best entry.
_STRIDE = 16
_POINT_BATCH_SIZE = 1024


class NearestNeighbours(NamedTuple):
    """Per-point search results: the nearest entry, its squared distance and the number of distances computed."""

    entries: np.ndarray
    distances: np.ndarray
    measured: np.ndarray


class OrchardIndex:
    """Sorted neighbour lists for an integer codebook. All arithmetic is exact."""

    def __init__(self, codebook: np.ndarray):
        self.codebook = codebook
        entries = codebook.astype(_select_exact_dtype(codebook))
        pairwise_distances = np.stack(
            [_squared_norms(entries - entry) for entry in entries]
        )
        # Pad each list to a multiple of the stride with its own entry, which is always already visited.
        padding = np.arange(len(codebook))[:, None].repeat(
            -len(codebook) % _STRIDE, axis=1
        )
        neighbours = np.hstack(
            [np.argsort(pairwise_distances, axis=1, kind="stable"), padding]
        )
        self.neighbours = neighbours.reshape(len(codebook), -1, _STRIDE)
        self.gaps = np.take_along_axis(pairwise_distances, neighbours, axis=1).reshape(
            self.neighbours.shape
        )

    def nearest(self, points: np.ndarray) -> NearestNeighbours:
        """Find each integer point's nearest entry by squared Euclidean distance. Ties go to the lowest index."""
        batches = np.array_split(points, 1 + len(points) // _POINT_BATCH_SIZE)
        return NearestNeighbours(*map(np.concatenate, zip(*map(self._search, batches))))

    def _search(self, points: np.ndarray) -> NearestNeighbours:
        dtype = _select_exact_dtype(self.codebook, points)
        codebook = self.codebook.astype(dtype)
        points = points.astype(dtype)
        best, stride_idx = np.zeros((2, len(points)), np.intp)
        distances = _squared_norms(points - codebook[0])
        visited = np.zeros((len(points), len(codebook)), bool)
        visited[:, 0] = True

        active = np.arange(len(points))
        while len(active):
            cursor = best[active], stride_idx[active]
            neighbours = self.neighbours[cursor]
            # Doubling a distance quadruples its square. The bound is inclusive because entries exactly on it may tie.
            in_range = self.gaps[cursor] <= 4 * distances[active, None]
            flat_idx = active[:, None] * len(codebook) + neighbours
            pending = np.flatnonzero(in_range & ~visited.take(flat_idx))
            visited.put(flat_idx.take(pending), True)
            point_idx = active.take(pending // _STRIDE)
            entries = neighbours.take(pending)
            new_dists = _squared_norms(
                points.take(point_idx, axis=0) - codebook.take(entries, axis=0)
            )
            stride_idx[active] = np.where(
                in_range[:, -1], stride_idx[active] + 1, self.neighbours.shape[1]
            )

            best_dists = distances.take(point_idx)
            better = np.flatnonzero(
                (new_dists < best_dists)
                | ((new_dists == best_dists) & (entries < best.take(point_idx)))
            )
            ranked = better[np.lexsort((entries[better], new_dists[better]))]
            improved, first = np.unique(point_idx[ranked], return_index=True)
            best[improved], distances[improved], stride_idx[improved] = (
                entries[ranked[first]],
                new_dists[ranked[first]],
                0,
            )
            active = active[stride_idx[active] < self.neighbours.shape[1]]
        return NearestNeighbours(best, distances, visited.sum(axis=1))


def _select_exact_dtype(*matrices: np.ndarray) -> np.dtype:
    """Return the narrowest dtype that holds four times any squared distance, falling back to Python integers."""
    span = 2 * max(int(np.abs(matrix).max(initial=0)) for matrix in matrices)
    return np.promote_types(
        np.min_scalar_type(-4 * matrices[0].shape[1] * span**2 - 1), np.int32
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
