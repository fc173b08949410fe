"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, 2009)."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin(
        np.square(centroids).sum(axis=1) - 2 * points @ centroids.T, axis=1
    )


def _k_means(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return up to ``num_clusters`` centroids, dropping empty clusters."""
    centroids = rng.choice(points, min(num_clusters, len(points)), replace=False)
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroid(points, centroids)
        centroids = np.array(
            [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
        )
    return centroids[np.unique(_nearest_centroid(points, centroids))]


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a centroid and a range of child IDs, which is empty for a leaf."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_points: int, seed: int
    ) -> KMeansTree:
        """Cluster the deduplicated sample until each leaf has at most ``leaf_points`` points or cannot be split."""
        rng = np.random.default_rng(seed)
        node_points = [np.unique(sample, axis=0)]
        centroids = [sample.mean(axis=0)]
        children = []
        while len(children) < len(node_points):
            points = node_points[len(children)]
            num_clusters = min(branching, -(-2 * len(points) // leaf_points))
            child_centroids = (
                _k_means(points, num_clusters, rng) if len(points) > leaf_points else []
            )
            first_child = len(node_points)
            if len(child_centroids) > 1:
                labels = _nearest_centroid(points, child_centroids)
                node_points.extend(
                    points[labels == child] for child in range(len(child_centroids))
                )
                centroids.extend(child_centroids)
            children.append(range(first_child, len(node_points)))
        return cls(np.array(centroids), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if len(indices) and (children := self.children[node]):
                leaves[indices] = children.start + _nearest_centroid(
                    points[indices], self.centres[children.start : children.stop]
                )
                stack.extend(
                    (child, indices[leaves[indices] == child]) for child in children
                )
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all leaves. Each descent queues unexplored branches, and the next starts from the nearest."""
        branch_heap = [(0.0, 0)]
        while branch_heap:
            _, node = heapq.heappop(branch_heap)
            while children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                (_, node), *siblings = sorted(
                    zip(distances.tolist(), children, strict=True)
                )
                for branch in siblings:
                    heapq.heappush(branch_heap, branch)
            yield node
