"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

By the triangle inequality, two fingerprints at most `d` apart differ by at most `d` in their
distance to any vantage point. A node's inner branch holds the points within its radius and its
outer branch those beyond `radius - d`, so every close pair shares at least one branch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_N_BITS = 64
_N_VANTAGE_CANDIDATES = 4
_LEAF_SIZE = 256
_COMPARISONS_PER_BATCH = 2**20
# Maximum fraction of points in the larger branch. Above it, a split saves no comparisons (search)
# or hardly any memory (sharding).
_MAX_SEARCH_SPLIT_FRACTION = 0.7
_MAX_SHARD_SPLIT_FRACTION = 0.85


def _find_balanced_split(
    points: np.ndarray, max_distance: int, max_fraction: float
) -> tuple[int, int, np.ndarray, np.ndarray] | None:
    """Return a balanced split as `(vantage, radius, inner, outer)`, or None for a dense cluster."""
    for vantage in points[:: -(-len(points) // _N_VANTAGE_CANDIDATES)]:
        distances = np.bitwise_count(points ^ vantage)
        n_within = np.cumsum(np.bincount(distances, minlength=_N_BITS + 1))
        larger_branch_sizes = np.maximum(
            n_within[max_distance:],
            len(points) - n_within[: len(n_within) - max_distance],
        )
        if larger_branch_sizes.min() <= max_fraction * len(points):
            radius = int(larger_branch_sizes.argmin()) + max_distance
            inner = points[distances <= radius]
            outer = points[distances > radius - max_distance]
            return int(vantage), radius, inner, outer
    return None


@dataclass(frozen=True)
class ShardTree:
    """The top levels of a vantage-point tree, with one shard per leaf.

    A node's outer child is stored directly after its inner child.
    """

    max_distance: int
    vantages: np.ndarray
    radii: np.ndarray
    inner_children: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: int, max_distance: int) -> "ShardTree":
        """Split the sample down to `leaf_size` points per leaf. Any sample gives a correct tree."""
        nodes, stack = [(0, 0, 0)], [(0, sample)]
        while stack:
            node, points = stack.pop()
            split = len(points) > leaf_size and _find_balanced_split(
                points, max_distance, _MAX_SHARD_SPLIT_FRACTION
            )
            if split:
                vantage, radius, inner, outer = split
                nodes[node] = (vantage, radius, len(nodes))
                stack += [(len(nodes), inner), (len(nodes) + 1, outer)]
                nodes += [(0, 0, 0), (0, 0, 0)]
        vantages, radii, children = zip(*nodes)
        return cls(
            max_distance,
            np.array(vantages, np.uint64),
            np.array(radii),
            np.array(children),
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield `(shards, points)`, emitting each point once per shard it lies in or borders."""
        nodes = np.zeros(len(points), np.int64)
        while len(points):
            at_leaf = self.inner_children[nodes] == 0
            yield nodes[at_leaf], points[at_leaf]
            nodes, points = nodes[~at_leaf], points[~at_leaf]
            margins = (
                np.bitwise_count(points ^ self.vantages[nodes]) - self.radii[nodes]
            )
            is_inner = margins <= 0
            is_outer = margins > -self.max_distance
            children = self.inner_children[nodes]
            nodes = np.concatenate([children[is_inner], children[is_outer] + 1])
            points = np.concatenate([points[is_inner], points[is_outer]])


def find_pairs_within_distance(
    points: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of distinct points within `max_distance`, in batches of bounded size.

    The output may contain duplicate pairs.
    """
    stack = [points]
    while stack:
        points = stack.pop()
        split = len(points) > _LEAF_SIZE and _find_balanced_split(
            points, max_distance, _MAX_SEARCH_SPLIT_FRACTION
        )
        if split:
            stack += split[2:]
            continue
        batch_size = max(1, _COMPARISONS_PER_BATCH // max(1, len(points)))
        for start in range(0, len(points), batch_size):
            remaining = points[start:]
            is_close = (
                np.bitwise_count(remaining[:batch_size, None] ^ remaining)
                <= max_distance
            )
            left, right = np.divmod(np.flatnonzero(is_close), len(remaining))
            if (is_pair := left < right).any():
                yield remaining[left[is_pair]], remaining[right[is_pair]]


def build_spanning_forest(
    points: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per point, preserving the connected components of the close pairs."""
    points = np.sort(points)
    parents = np.arange(len(points))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while ((ancestors := parents[roots]) != roots).any():
            parents[roots] = parents[ancestors]
            roots = parents[ancestors]
        parents[nodes] = roots
        return roots

    for left, right in find_pairs_within_distance(points, max_distance):
        left = np.searchsorted(points, left)
        right = np.searchsorted(points, right)
        while len(left):
            left, right = find_roots(left), find_roots(right)
            left, right = left[left != right], right[left != right]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
    root_points = points[find_roots(np.arange(len(points)))]
    return points[points != root_points], root_points[points != root_points]
