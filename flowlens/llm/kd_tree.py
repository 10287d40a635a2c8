"""A kd-tree for incremental nearest-neighbour search over the points in a single task."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

_LEAF_SIZE = 256


class KdTree:
    """A balanced kd-tree in binary heap layout: node n has children 2n + 1 and 2n + 2."""

    def __init__(self, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> None:
        depth = max(0, math.ceil(math.log2(len(points) / leaf_points)))
        self._first_leaf = 2**depth - 1
        nodes = [np.arange(len(points))]
        for node in range(self._first_leaf):
            node_points = points[nodes[node]]
            split_axis = np.ptp(node_points, axis=0).argmax()
            mid = len(node_points) // 2
            partitioned_rows = nodes[node][
                np.argpartition(node_points[:, split_axis], mid)
            ]
            nodes += [partitioned_rows[:mid], partitioned_rows[mid:]]
        self._lows = np.array([points[rows].min(axis=0) for rows in nodes])
        self._highs = np.array([points[rows].max(axis=0) for rows in nodes])
        self._leaves = [(rows, points[rows]) for rows in nodes[self._first_leaf :]]

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row indices and squared distances, nearest first across all batches.

        Points are buffered until no unvisited bounding box could contain a closer one. A batch is
        emitted each time the number of visited leaves doubles, which keeps sorting cheap.
        """
        rows, sq_dists, next_flush = [], [], 1
        for num_visited, (leaf, lower_bound) in enumerate(
            self._nearest_leaves(query), start=1
        ):
            leaf_rows, points = self._leaves[leaf]
            rows.append(leaf_rows)
            sq_dists.append(squared_norms(points - query))
            if num_visited == next_flush or num_visited == len(self._leaves):
                next_flush *= 2
                all_rows = np.concatenate(rows)
                all_sq_dists = np.concatenate(sq_dists)
                ready_mask = all_sq_dists <= lower_bound
                order = np.flatnonzero(ready_mask)[np.argsort(all_sq_dists[ready_mask])]
                yield all_rows[order], all_sq_dists[order]
                rows = [all_rows[~ready_mask]]
                sq_dists = [all_sq_dists[~ready_mask]]

    def _nearest_leaves(self, query: np.ndarray) -> Iterator[tuple[int, float]]:
        """Yield leaves best-first, each with the squared distance to the nearest unvisited box."""
        frontier = [(0.0, 0)]
        while frontier:
            _, node = heapq.heappop(frontier)
            if node >= self._first_leaf:
                yield node - self._first_leaf, frontier[0][0] if frontier else math.inf
                continue
            children = slice(2 * node + 1, 2 * node + 3)
            closest_points = np.minimum(
                np.maximum(query, self._lows[children]), self._highs[children]
            )
            for child, sq_dist in enumerate(
                squared_norms(closest_points - query).tolist(), children.start
            ):
                heapq.heappush(frontier, (sq_dist, child))


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)
