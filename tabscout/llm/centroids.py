"""The in-memory part of a vector index, held by every task: a proximity graph over balanced centroids."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

BRANCHES = 16
CLUSTERING_STEPS = 10
GRAPH_DEGREE = 16
# Graph search expands centroids within this multiple of the nearest distance, even if a lower ratio is requested.
WALK_RATIO = 1.1

_PAIRS_PER_BATCH = 1 << 17
# Points are unit vectors. Distances are clamped to this minimum to keep distance ratios finite.
_MIN_DISTANCE = 1e-3


@dataclass(frozen=True)
class CentroidGraph:
    """Posting list ``centroids``, ordered so that neighbours are mostly adjacent, and their outgoing ``edges``."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> Self:
        """Fit centroids and link each to its nearest neighbours and, for connectivity, to offsets 1, 2, 4, etc."""
        centroids = np.array(
            _balanced_centroids(sample, n_lists, np.random.default_rng(seed)),
            np.float32,
        )
        nearest = [
            _distances(batch, centroids).argsort()[:, 1 : GRAPH_DEGREE + 1]
            for batch in _batch_points(centroids, n_lists)
        ]
        skip_links = (
            np.arange(len(centroids))[:, None] + 2 ** np.arange(n_lists.bit_length())
        ) % len(centroids)
        return cls(centroids, np.hstack([np.vstack(nearest), skip_links]))

    def assign(
        self, points: np.ndarray, max_replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign points to posting lists and return parallel arrays of point indices and list ids, ordered by point.

        Each point goes to its nearest list, and boundary points are replicated to lists within ``ratio`` times that
        distance. A centroid is skipped if its distance to an already selected centroid is less than half its distance
        to the point, because queries tend to probe both.
        """
        assignments = []
        for batch in _batch_points(points, len(self.centroids)):
            distances = _distances(batch, self.centroids)
            rows = np.arange(len(batch))
            distances[distances > ratio * distances.min(axis=1, keepdims=True)] = np.inf
            list_ids = np.full((len(batch), max_replicas), -1)
            for replica in range(max_replicas):
                nearest = distances.argmin(axis=1)
                list_ids[:, replica] = np.where(
                    np.isfinite(distances[rows, nearest]), nearest, -1
                )
                distances[
                    _distances(self.centroids[nearest], self.centroids) < distances / 2
                ] = np.inf
                distances[rows, nearest] = np.inf
            assignments.append(list_ids)
        list_ids = np.vstack(assignments)
        return np.nonzero(list_ids >= 0)[0], list_ids[list_ids >= 0]

    def search(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices and list ids for centroids within ``ratio`` times the nearest distance found."""
        rows, list_ids, offset = [], [], 0
        for batch in _batch_points(points, len(self.centroids)):
            batch_rows, batch_list_ids = self._walk(batch, ratio)
            rows.append(batch_rows + offset)
            list_ids.append(batch_list_ids)
            offset += len(batch)
        return np.concatenate(rows), np.concatenate(list_ids)

    def in_order(self, point: np.ndarray) -> np.ndarray:
        """Return all list ids, sorted by ascending centroid distance from ``point``."""
        return _distances(point[None], self.centroids)[0].argsort(kind="stable")

    def _walk(self, points: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Search greedily while the best distance improves, then expand all candidates within the search radius."""
        n_lists = len(self.centroids)
        visited = np.zeros(len(points) * n_lists, bool)
        best_distance = np.full(len(points), np.inf, np.float32)
        entry_nodes = np.arange(0, n_lists, math.isqrt(n_lists))
        frontier = (np.arange(len(points))[:, None] * n_lists + entry_nodes).ravel()
        candidates = frontier[:0]
        distance = best_distance[:0]
        expanded = []
        while len(frontier) or len(candidates):
            visited[frontier] = True
            row, node = np.divmod(frontier, n_lists)
            deltas = points[row] - self.centroids[node]
            frontier_distance = np.sqrt(np.einsum("pd,pd->p", deltas, deltas)).clip(
                min=_MIN_DISTANCE
            )
            previous_best = best_distance.copy()
            np.minimum.at(best_distance, row, frontier_distance)

            candidates = np.append(candidates, frontier)
            distance = np.append(distance, frontier_distance)
            row, node = np.divmod(candidates, n_lists)
            in_radius = distance <= max(ratio, WALK_RATIO) * best_distance[row]
            should_expand = in_radius & (
                (best_distance == previous_best)[row] | (distance == best_distance[row])
            )
            expanded.append(
                (row[should_expand], node[should_expand], distance[should_expand])
            )
            frontier = (
                row[should_expand, None] * n_lists + self.edges[node[should_expand]]
            ).ravel()
            frontier = np.unique(frontier[~visited[frontier]])
            candidates = candidates[in_radius & ~should_expand]
            distance = distance[in_radius & ~should_expand]
        row, node, distance = map(np.concatenate, zip(*expanded))
        within_ratio = distance <= ratio * best_distance[row]
        return row[within_ratio], node[within_ratio]


def _balanced_centroids(
    points: np.ndarray, n_lists: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Cluster the points recursively, allocating lists to each cluster in proportion to its size."""
    labels = _balanced_clusters(points, min(n_lists, len(points), BRANCHES), rng)
    sizes = np.bincount(labels)
    if sizes.max() == len(points):
        return [points.mean(axis=0)]
    list_counts = (
        np.diff(np.rint(sizes.cumsum() * n_lists / len(points)), prepend=0)
        .astype(int)
        .clip(min=1)
    )
    branches = (
        _balanced_centroids(points[labels == i], list_counts[i], rng)
        for i in np.flatnonzero(sizes)
    )
    return [centroid for branch in branches for centroid in branch]


def _balanced_clusters(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Run k-means with a per-cluster distance penalty that grows while the cluster is larger than average."""
    centroids = points[rng.choice(len(points), n_clusters, replace=False)]
    penalties = np.zeros(n_clusters)
    labels = np.zeros(len(points), int)
    for _ in range(CLUSTERING_STEPS * (n_clusters > 1)):
        distances = _distances(points, centroids)
        labels = (distances + penalties).argmin(axis=1)
        membership = (labels == np.arange(n_clusters)[:, None]).astype(np.float32)
        sizes = membership.sum(axis=1, keepdims=True)
        centroids = np.where(
            sizes > 0, membership @ points / sizes.clip(min=1), centroids
        )
        penalties += (
            distances.std(axis=1).mean()
            / 4
            * (sizes[:, 0] * n_clusters / len(points) - 1).clip(max=1)
        )
    return labels


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.sqrt(squared_distances.clip(min=_MIN_DISTANCE**2))


def _batch_points(points: np.ndarray, n_lists: int) -> list[np.ndarray]:
    batch_size = math.ceil(_PAIRS_PER_BATCH / n_lists)
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]
