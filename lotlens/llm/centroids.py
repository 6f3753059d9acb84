"""In-memory part of the vector index: balanced centroids and a proximity graph for approximate centroid search."""

from dataclasses import dataclass

import numpy as np

from lotlens.llm.arrays import iter_batch_slices

GRAPH_DEGREE = 16

_MAX_MATRIX_CELLS = 1 << 20
_SPLIT_ROUNDS = 4
_REFINE_ROUNDS = 2
_EXPANSIONS_PER_STEP = 16


def split_row_blocks(n_rows: int, n_columns: int) -> list[slice]:
    """Split a matrix into row slices with a bounded number of cells to limit memory use."""
    return list(iter_batch_slices(np.full(n_rows, n_columns), _MAX_MATRIX_CELLS))


def top_k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the ``k`` smallest entries per row, in ascending order."""
    k = min(k, values.shape[1])
    indices = np.argpartition(values, k - 1, axis=1)[:, :k]
    indices = np.take_along_axis(
        indices, np.argsort(np.take_along_axis(values, indices, 1), kind="stable"), 1
    )
    return indices, np.take_along_axis(values, indices, 1)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's ``k`` nearest centroids, using exact search."""
    sq_norms = (centroids * centroids).sum(1)
    results = [
        top_k_smallest(sq_norms - 2 * points[rows] @ centroids.T, k)
        for rows in split_row_blocks(len(points), len(centroids))
    ]
    indices, distances = map(np.vstack, zip(*results))
    return indices, np.maximum(distances + (points * points).sum(1, keepdims=True), 0)


def _bisect_balanced(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return the centroids of equal-sized clusters, using size-constrained bisecting k-means."""
    if n_clusters == 1:
        return [points.mean(0)]
    n_left = n_clusters // 2
    split_index = len(points) * n_left // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_index)], [split_index]
        )
        direction = right.mean(0) - left.mean(0)
    return _bisect_balanced(left, n_left, rng) + _bisect_balanced(
        right, n_clusters - n_left, rng
    )


def fit_balanced_centroids(
    points: np.ndarray, n_clusters: int, seed: int = 0
) -> np.ndarray:
    """Fit up to ``n_clusters`` non-empty, roughly balanced clusters. Nearby centroids are adjacent in the result."""
    centroids = np.array(
        _bisect_balanced(
            points, min(n_clusters, len(points)), np.random.default_rng(seed)
        )
    )
    for _ in range(_REFINE_ROUNDS):
        labels = np.unique(
            find_nearest_centroids(points, centroids, 1)[0][:, 0], return_inverse=True
        )[1]
        centroids = (
            np.array([np.bincount(labels, values) for values in points.T])
            / np.bincount(labels)
        ).T
    return centroids[np.unique(find_nearest_centroids(points, centroids, 1)[0])]


@dataclass(frozen=True)
class CentroidGraph:
    """k-NN graph over centroids, with added reverse edges, edges to the next centroid and random shortcuts."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray, degree: int = GRAPH_DEGREE) -> "CentroidGraph":
        """Build the graph. A ring through all centroids guarantees that it is connected."""
        n_nodes = len(centroids)
        shortcuts = np.random.default_rng(0).integers(
            n_nodes, size=(n_nodes, degree // 4)
        )
        neighbors = find_nearest_centroids(centroids, centroids, degree + 1)[0][:, 1:]
        successors = np.roll(np.arange(n_nodes), -1)
        # An outlier, such as a tight cluster's centroid, is in no other node's k-NN list and needs reverse edges.
        reverse_edges = shortcuts.repeat(2, axis=1)
        n_reverse = np.zeros(n_nodes, np.int64)
        for source in np.argsort(
            np.bincount(neighbors.ravel(), minlength=n_nodes), kind="stable"
        ):
            with_capacity = neighbors[source][
                n_reverse[neighbors[source]] < reverse_edges.shape[1]
            ]
            reverse_edges[with_capacity, n_reverse[with_capacity]] = source
            n_reverse[with_capacity] += 1
        return cls(
            centroids,
            np.column_stack([neighbors, reverse_edges, successors, shortcuts]),
        )

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of each point's ``beam`` approximate nearest centroids."""
        n_columns = max(
            len(self.centroids),
            _EXPANSIONS_PER_STEP * self.links.shape[1] * points.shape[1],
        )
        results = [
            self._walk(points[rows], beam)
            for rows in split_row_blocks(len(points), n_columns)
        ]
        return tuple(map(np.vstack, zip(*results)))

    def _walk(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized beam search. Each step expands the nearest unexpanded nodes in every point's beam."""
        n_points = len(points)
        beam = min(beam, len(self.centroids))
        is_visited = np.zeros((n_points, len(self.centroids)), bool)
        rows = np.arange(n_points)[:, None]
        nodes = np.zeros((n_points, beam), np.int64)
        distances = np.full((n_points, beam), np.inf)
        in_frontier = np.zeros((n_points, beam), bool)
        candidates = np.tile(
            np.linspace(
                0, len(self.centroids) - 1, _EXPANSIONS_PER_STEP, dtype=np.int64
            ),
            (n_points, 1),
        )
        while True:
            is_new = ~is_visited[rows, candidates] & (
                np.diff(candidates, prepend=-1) > 0
            )
            is_visited[rows, candidates] = True
            deltas = self.centroids[candidates[is_new]] - points[is_new.nonzero()[0]]
            candidate_distances = np.full(candidates.shape, np.inf)
            candidate_distances[is_new] = np.einsum("ij,ij->i", deltas, deltas)
            top_k, distances = top_k_smallest(
                np.hstack([distances, candidate_distances]), beam
            )
            nodes = np.hstack([nodes, candidates])[rows, top_k]
            in_frontier = np.hstack([in_frontier, is_new])[rows, top_k]
            if not in_frontier.any():
                return nodes, distances
            to_expand = np.argsort(~in_frontier, kind="stable")[
                :, :_EXPANSIONS_PER_STEP
            ]
            in_frontier[rows, to_expand] = False
            candidates = np.sort(
                self.links[nodes[rows, to_expand]].reshape(n_points, -1)
            )
