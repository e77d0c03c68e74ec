"""A BK-tree (Burkhard and Keller, 1973) over 64-bit values, built and searched one level at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from peerlift.llm.batches import expand_ranges, lengths_to_offsets

DISTANCES = 65


@dataclass(frozen=True)
class BkTree:
    """A BK-tree rooted at node 0. `edges[n]` encodes the edge to node n + 1 as parent * DISTANCES + distance."""

    values: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> Self:
        """Build a tree from a non-empty array of values."""
        values = np.unique(values)
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            candidate_edges = parents * DISTANCES + hamming(pending, nodes[parents])
            new_edges, first_indices, edge_indices = np.unique(
                candidate_edges, return_index=True, return_inverse=True
            )
            parents = np.delete(len(nodes) + edge_indices, first_indices)
            nodes = np.concatenate([nodes, pending[first_indices]])
            edges = np.concatenate([edges, new_edges])
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, value) pairs within Hamming distance `radius`, one tree level at a time.

        By the triangle inequality, only edges within `radius` of a query's distance to a node can lead to a match.
        """
        edge_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=len(self.values) * DISTANCES)
        )
        nodes = np.zeros(len(queries), np.int64)
        while len(queries):
            distances = hamming(queries, self.values[nodes])
            in_radius = distances <= radius
            yield queries[in_radius], self.values[nodes[in_radius]]
            starts = edge_offsets[nodes * DISTANCES + np.maximum(distances - radius, 0)]
            ends = edge_offsets[
                nodes * DISTANCES + np.minimum(distances + radius + 1, DISTANCES)
            ]
            query_ids, edge_indices = expand_ranges(starts, ends)
            queries = queries[query_ids]
            nodes = edge_indices + 1


def hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
