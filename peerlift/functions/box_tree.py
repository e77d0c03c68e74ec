"""A k-d tree over bounding boxes or points, with vectorized batch queries."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 8


class BoxTree:
    """A balanced k-d tree of one or more boxes. Node 1 is the root, and node n has children 2n and 2n + 1.

    All distances are squared. `compared` counts the point-to-box distances computed by `nearest`.
    """

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        size, order = len(lows), np.arange(len(lows))
        self.depth = ((size - 1) // LEAF_SIZE).bit_length()
        node_lows, node_highs = [lows[:1]], [highs[:1]]
        for level in range(self.depth + 1):
            offsets = np.arange(2**level + 1) * size >> level
            node_lows.append(np.minimum.reduceat(lows[order], offsets[:-1]))
            node_highs.append(np.maximum.reduceat(highs[order], offsets[:-1]))
            nodes = np.repeat(np.arange(2**level), np.diff(offsets))
            split_axes = (node_highs[-1] - node_lows[-1]).argmax(axis=1)[nodes]
            order = order[
                np.lexsort((lows[order, split_axes] + highs[order, split_axes], nodes))
            ]
        self.node_lows = np.vstack(node_lows)
        self.node_highs = np.vstack(node_highs)
        # Pad the leaves with index -1, a sentinel box at infinite distance.
        self.leaves = np.full((2**self.depth, LEAF_SIZE), -1)
        self.leaves[nodes, np.arange(size) - offsets[nodes]] = order
        self.lows, self.highs = (
            np.pad(bound, ((0, 1), (0, 0)), constant_values=np.inf)
            for bound in (lows, highs)
        )
        self.compared = 0

    def nearest(
        self,
        points: np.ndarray,
        k: int,
        radius_sq: np.ndarray | float = np.inf,
        tolerance: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and distances of each point's `k` nearest boxes, nearest first.

        Only boxes closer than `radius_sq` qualify, and missing neighbors have index -1.
        A branch is pruned unless it could be nearer by more than a factor of `tolerance`.
        """
        neighbors = np.full((len(points), k), -1)
        best_distances = np.zeros((len(points), k)) + np.reshape(radius_sq, (-1, 1))
        stacks = np.ones((len(points), self.depth + 2), int)
        stack_sizes = np.ones(len(points), int)
        while len(active_queries := np.flatnonzero(stack_sizes)):
            stack_sizes[active_queries] -= 1
            nodes = stacks[active_queries, stack_sizes[active_queries]]
            can_improve = (
                self._to_nodes(points[active_queries], nodes) * tolerance**2
                < best_distances[active_queries, -1]
            )
            at_leaf = can_improve & (nodes >= len(self.leaves))
            at_internal = can_improve & (nodes < len(self.leaves))

            leaf_queries = active_queries[at_leaf]
            boxes = self.leaves[nodes[at_leaf] - len(self.leaves)]
            self.compared += np.count_nonzero(boxes >= 0)
            distances = np.hstack(
                [
                    best_distances[leaf_queries],
                    _squared_box_distances(
                        points[leaf_queries, None], self.lows[boxes], self.highs[boxes]
                    ),
                ]
            )
            top_k = np.argsort(distances, axis=1, kind="stable")[:, :k]
            neighbors[leaf_queries] = np.take_along_axis(
                np.hstack([neighbors[leaf_queries], boxes]), top_k, axis=1
            )
            best_distances[leaf_queries] = np.take_along_axis(distances, top_k, axis=1)

            internal_queries = active_queries[at_internal]
            left = 2 * nodes[at_internal]
            near_child = left + (
                self._to_nodes(points[internal_queries], left + 1)
                < self._to_nodes(points[internal_queries], left)
            )
            for child in (near_child ^ 1, near_child):
                stacks[internal_queries, stack_sizes[internal_queries]] = child
                stack_sizes[internal_queries] += 1
        return neighbors, best_distances

    def within(
        self, points: np.ndarray, radius_sq: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (point, box) index pairs closer than each point's `radius_sq`, ordered by point."""
        query_ids = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            query_ids = np.repeat(query_ids, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_radius = self._to_nodes(points[query_ids], nodes) < radius_sq[query_ids]
            query_ids = query_ids[in_radius]
            nodes = nodes[in_radius]
        query_ids = np.repeat(query_ids, LEAF_SIZE)
        boxes = self.leaves[nodes - len(self.leaves)].ravel()
        in_radius = (
            _squared_box_distances(
                points[query_ids], self.lows[boxes], self.highs[boxes]
            )
            < radius_sq[query_ids]
        )
        return query_ids[in_radius], boxes[in_radius]

    def _to_nodes(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _squared_box_distances(
            points, self.node_lows[nodes], self.node_highs[nodes]
        )


def _squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    return np.square(points - np.clip(points, lows, highs)).sum(axis=-1)
