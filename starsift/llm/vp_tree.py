"""Vantage-point tree (Yianilos, 1993) for batched k-NN search over the vectors of one shard."""

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128

# Relative tolerance for floating-point error, so that pruning never discards a tie.
_ROUNDING_TOLERANCE = 1e-12
_QUERIES_PER_BATCH = 2048


def _euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(left - right).sum(axis=-1))


@dataclass(frozen=True)
class _Node:
    """A slice of the points. An internal node's first child lies within `radius` of `vantage`."""

    points: slice
    vantage: np.ndarray | None = None
    radius: float = 0.0
    halves: tuple["_Node", ...] = ()


class _KnnSearch:
    """Search state: the queries and the `k` nearest neighbours found so far for each."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.nearest = np.zeros((len(ids), k), np.int64)
        self.distances = np.full((len(ids), k), np.inf)
        self.homes = np.full(len(ids), -1)

    def meet(self, queries: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Update the top `k`: prefilter with a matrix product, then rank by exact distance."""
        centred_queries = self.vectors[queries] - points[0]
        centred_points = points - points[0]
        sq_norms = np.square(centred_queries).sum(axis=1)[:, None] + np.square(
            centred_points
        ).sum(axis=1)
        sq_distances = sq_norms - 2 * centred_queries @ centred_points.T
        is_other = self.ids[queries, None] != ids
        thresholds = np.square(self.distances[queries, -1])
        if len(ids) >= self.k and np.isinf(thresholds).any():
            upper_bounds = np.where(
                is_other, sq_distances + _ROUNDING_TOLERANCE * sq_norms, np.inf
            )
            thresholds = np.minimum(
                thresholds, np.partition(upper_bounds, self.k - 1)[:, self.k - 1]
            )
        rows, columns = np.nonzero(
            is_other
            & (sq_distances - _ROUNDING_TOLERANCE * sq_norms <= thresholds[:, None])
        )

        changed = queries[np.unique(rows)]
        query_indices = np.concatenate([np.repeat(changed, self.k), queries[rows]])
        candidate_ids = np.concatenate([self.nearest[changed].ravel(), ids[columns]])
        exact_distances = _euclidean_distances(
            self.vectors[queries[rows]], points[columns]
        )
        distances = np.concatenate([self.distances[changed].ravel(), exact_distances])
        order = np.lexsort((candidate_ids, distances, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], changed)[:, None] + np.arange(self.k)
        ]
        self.nearest[changed], self.distances[changed] = (
            candidate_ids[top_k],
            distances[top_k],
        )


class VantagePointTree:
    """Index of vectors with unique ids, split recursively by median distance to a vantage point."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ):
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._leaf_size = leaf_size
        self._root = self._build(0, len(ids))
        self.n_compared = 0

    def _build(self, start: int, end: int) -> _Node:
        points = slice(start, end)
        if end - start <= self._leaf_size:
            return _Node(points)
        # The last point is the furthest from the parent's vantage point; extreme points split best.
        vantage = self._vectors[end - 1].copy()
        distances = _euclidean_distances(self._vectors[points], vantage)
        order = np.argsort(distances, kind="stable")
        self._ids[points] = self._ids[points][order]
        self._vectors[points] = self._vectors[points][order]
        middle = (start + end) // 2
        children = (self._build(start, middle), self._build(middle, end))
        return _Node(points, vantage, distances[order[middle - start]], children)

    def nearest(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, relaxation: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `(query id, neighbour id, distance)` for each query's `k` nearest neighbours.

        Points with the query's own id are excluded, and ties are broken by id.

        A branch is pruned if `relaxation` times its triangle-inequality lower bound exceeds the
        current k-th nearest distance. A value of 1 gives an exact search; otherwise each returned
        distance is at most `relaxation` times the true distance at that rank.
        """
        search = _KnnSearch(ids, vectors, k)
        for start in range(0, len(ids), _QUERIES_PER_BATCH):
            queries = np.arange(start, min(len(ids), start + _QUERIES_PER_BATCH))
            # Search each query's own leaf first to get an initial pruning radius.
            self._visit(self._root, search, queries, np.zeros(len(queries)), None)
            self._visit(self._root, search, queries, np.zeros(len(queries)), relaxation)
        is_found = np.isfinite(search.distances)
        query_ids = np.repeat(ids, is_found.sum(axis=1))
        return query_ids, search.nearest[is_found], search.distances[is_found]

    def _visit(
        self,
        node: _Node,
        search: _KnnSearch,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        relaxation: float | None,
    ) -> None:
        """Search the subtree at `node`, or only each query's own leaf if `relaxation` is None."""
        if not node.halves:
            queries = queries[search.homes[queries] != node.points.start]
            if relaxation is None:
                search.homes[queries] = node.points.start
            self.n_compared += len(queries) * len(self._ids[node.points])
            search.meet(queries, self._ids[node.points], self._vectors[node.points])
            return
        distances = _euclidean_distances(search.vectors[queries], node.vantage)
        margins = np.abs(distances - node.radius) - _ROUNDING_TOLERANCE * (
            distances + node.radius
        )
        for child, is_inside in zip(
            node.halves, (distances < node.radius, distances >= node.radius)
        ):
            child_bounds = np.where(
                is_inside, lower_bounds, np.maximum(lower_bounds, margins)
            )
            radii = search.distances[queries, -1]
            should_visit = (
                is_inside if relaxation is None else relaxation * child_bounds <= radii
            )
            if should_visit.any():
                self._visit(
                    child,
                    search,
                    queries[should_visit],
                    child_bounds[should_visit],
                    relaxation,
                )
