"""The inverted multi-index (Babenko and Lempitsky 2012).

Each half of a vector is quantized with its own codebook. A cell pairs one centroid from each, so two small codebooks
define a fine grid, and the squared distance to a cell is the sum of the squared distances in the two halves.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_STEPS = 12


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks for unit vectors. Cell ``i * len(second) + j`` pairs ``first[i]`` with ``second[j]``."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_centroids: int,
        min_distance: float,
        rng: np.random.Generator,
    ) -> "MultiIndex":
        """Fit a k-means codebook to each half of the sample vectors.

        Centroids closer than ``min_distance`` are merged. They would only split a cluster of near-duplicates across
        several cells, forcing each of its vectors to probe all of them.
        """
        return cls(
            *(
                _fit_codebook(half, n_centroids, min_distance, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def n_dimensions(self) -> int:
        """The dimensionality of the vectors."""
        return self.first.shape[1] + self.second.shape[1]

    def excess_distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return, for each half, the squared distance to every centroid minus that to the nearest centroid."""
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _relative_squared_distances(half, codebook)
            for half, codebook in zip(halves, (self.first, self.second))
        ]
        return [values - values.min(axis=1, keepdims=True) for values in distances]

    def reach_needed(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Return, per (query, candidate) index pair, the minimum ``reach`` at which either probes the other's cell."""
        halves = list(
            zip(self.excess_distances(queries), self.excess_distances(candidates))
        )
        forward_reach = sum(
            query_excess[pairs[0], candidate_excess.argmin(axis=1)[pairs[1]]]
            for query_excess, candidate_excess in halves
        )
        reverse_reach = sum(
            candidate_excess[pairs[1], query_excess.argmin(axis=1)[pairs[0]]]
            for query_excess, candidate_excess in halves
        )
        return np.minimum(forward_reach, reverse_reach)

    def traverse(
        self, vectors: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cells with an excess distance of at most ``reach``, nearest first, and their count.

        This is the multi-sequence algorithm, vectorized over all inputs. With both halves' centroids sorted by
        distance, the next cell is always the first unvisited one in some row of the grid.
        """
        distances = self.excess_distances(vectors)
        first_order, second_order = (
            np.argsort(values, axis=1, kind="stable") for values in distances
        )
        first_distances, second_distances = (
            np.sort(values, axis=1) for values in distances
        )
        second_distances = np.pad(
            second_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )
        n_visited = np.zeros(first_distances.shape, np.int64)
        active = np.arange(len(vectors))
        vector_indices = []
        cells = []
        while len(active):
            # After n steps, only the first n + 1 rows can contain the next cell.
            rows = slice(len(vector_indices) + 1)
            frontier = (
                first_distances[active, rows]
                + second_distances[active[:, None], n_visited[active, rows]]
            )
            is_within_reach = frontier.min(axis=1) <= reach
            active = active[is_within_reach]
            row = frontier.argmin(axis=1)[is_within_reach]
            vector_indices.append(active)
            cells.append(
                first_order[active, row] * len(self.second)
                + second_order[active, n_visited[active, row]]
            )
            n_visited[active, row] += 1
        vector_order = np.argsort(np.concatenate(vector_indices), kind="stable")
        return np.concatenate(cells)[vector_order], n_visited.sum(axis=1)


def _relative_squared_distances(
    points: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Compute squared point-to-centroid distances, omitting the term that depends only on the point."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_codebook(
    points: np.ndarray, n_centroids: int, min_distance: float, rng: np.random.Generator
) -> np.ndarray:
    centroids = _select_separated_points(
        rng.permutation(points), min_distance, n_centroids
    )
    for _ in range(_KMEANS_STEPS):
        blocks = np.array_split(points, len(points) // 1024 + 1)
        assignments = np.concatenate(
            [
                _relative_squared_distances(block, centroids).argmin(axis=1)
                for block in blocks
            ]
        )
        sums = np.zeros_like(centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        np.add.at(sums, assignments, points)
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return _select_separated_points(centroids, min_distance, n_centroids)


def _select_separated_points(
    points: np.ndarray, min_distance: float, limit: int
) -> np.ndarray:
    """Greedily select up to ``limit`` points, in input order, that are at least ``min_distance`` apart."""
    selected = points[:1]
    for point in points[1:]:
        if len(selected) == limit:
            break
        if np.linalg.norm(selected - point, axis=1).min() >= min_distance:
            selected = np.vstack([selected, point])
    return selected
