"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over integer vectors.

The inner product is not a metric. An extra coordinate maps all stored vectors onto a sphere, where maximizing
the inner product with a query is equivalent to minimizing the Euclidean distance (Bachrach et al., 2014).
"""

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np

LONG = np.iinfo(np.int64)

# Bounds are widened by this fraction of the vector norms, so rounding errors never prune a hit or a tie.
PRUNING_TOLERANCE = 1e-6


@dataclass
class Page:
    """A tree node. Entry n is the stored vector `rows[n]`; in an internal node it also routes to `children[n]`."""

    rows: np.ndarray
    parent_distances: np.ndarray
    covering_radii: np.ndarray
    children: list["Page"] = field(default_factory=list)


class TopKHits:
    """The running top `k` ids for each query, ordered by descending score, then ascending id."""

    def __init__(self, num_queries: int, k: int) -> None:
        self.scores = np.full((num_queries, k), LONG.min)
        self.ids = np.full((num_queries, k), LONG.max)
        self.products_computed = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a matrix of `scores`, one row per query index, into the top k. `LONG.min` marks a missing hit."""
        can_improve = (scores >= self.scores[query_indices, -1:]).any(axis=1)
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        all_ids = np.hstack(
            [self.ids[query_indices], np.broadcast_to(ids, scores.shape)]
        )
        all_scores = np.hstack([self.scores[query_indices], scores])
        top_k = np.lexsort((all_ids, ~all_scores))[:, : self.ids.shape[1]]
        self.ids[query_indices] = np.take_along_axis(all_ids, top_k, axis=1)
        self.scores[query_indices] = np.take_along_axis(all_scores, top_k, axis=1)


class MTree:
    """A bulk-loaded tree of one or more `vectors`, with at most `page_size` entries per page."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 128
    ) -> None:
        if page_size < 2:
            raise ValueError("A page must hold at least two entries")
        self.ids, self.vectors = ids, vectors
        squared_norms = _squared_norms(vectors)
        self.squared_radius = squared_norms.max()
        sphere_points = np.column_stack(
            [vectors, np.sqrt(self.squared_radius - squared_norms)]
        )
        self.root = _bulk_load(
            sphere_points, np.arange(len(ids)), 0, page_size, np.random.default_rng(0)
        )

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> TopKHits:
        """Return the `k` highest inner products for each query, excluding vectors with the query's own id.

        All queries share one best-first traversal. Each page is visited at most once, for the queries that have
        not pruned it.
        """
        hits = TopKHits(len(queries), k)
        squared_norms = _squared_norms(queries)
        squared_norm_sums = squared_norms + self.squared_radius
        tolerance = PRUNING_TOLERANCE * np.sqrt(squared_norm_sums)
        multiply = (
            _exact_product
            if squared_norms.max(initial=0) * self.squared_radius >= 2.0**104
            else _float_product
        )

        def distances(active: np.ndarray, scores: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.maximum(squared_norm_sums[active, None] - 2.0 * scores, 0)
            )

        def search_radii(active: np.ndarray) -> np.ndarray:
            kth_scores = hits.scores[active, -1:]
            return np.where(
                kth_scores <= -LONG.max,
                np.inf,
                distances(active, kth_scores) + tolerance[active, None],
            )

        query_indices = np.arange(len(queries))
        tiebreaker = count()
        root_dists = distances(
            query_indices, multiply(queries, self.vectors[:1]).astype(float)
        )
        queue = [(0.0, next(tiebreaker), self.root, query_indices, root_dists)]
        while queue:
            _, _, page, active, parent_dists = heapq.heappop(queue)
            # Prune by the triangle inequality on the stored parent distances, which needs no inner products.
            is_candidate = np.abs(
                parent_dists - page.parent_distances
            ) - page.covering_radii <= search_radii(active)
            active, entries = active[is_candidate.any(axis=1)], np.flatnonzero(
                is_candidate.any(axis=0)
            )
            rows = page.rows[entries]
            products = multiply(queries[active], self.vectors[rows])
            hits.products_computed += products.size
            if not page.children:
                scores = np.clip(products, -LONG.max, LONG.max).astype(np.int64)
                scores[query_ids[active, None] == self.ids[rows]] = LONG.min
                hits.offer(active, self.ids[rows], scores)
                continue
            entry_dists = distances(active, products.astype(float))
            lower_bounds = entry_dists - page.covering_radii[entries]
            for column, mask in enumerate((lower_bounds <= search_radii(active)).T):
                if mask.any():
                    bound = lower_bounds[mask, column].min()
                    child = page.children[entries[column]]
                    heapq.heappush(
                        queue,
                        (
                            bound,
                            next(tiebreaker),
                            child,
                            active[mask],
                            entry_dists[mask, column, None],
                        ),
                    )
        return hits


def _bulk_load(
    points: np.ndarray,
    rows: np.ndarray,
    parent: int,
    page_size: int,
    rng: np.random.Generator,
) -> Page:
    """Build the subtree for `rows` under the routing entry for the vector at index `parent`."""

    def distances(members: np.ndarray, center: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[members] - center, axis=1)

    if len(rows) <= page_size:
        return Page(rows, distances(rows, points[parent]), np.zeros(len(rows)))
    groups = [rows]
    while 2 * len(groups) <= page_size and len(groups[0]) > page_size:
        groups = [
            half for group in groups for half in _split_balanced(points, group, rng)
        ]
    pivots = np.array(
        [
            group[distances(group, points[group].mean(axis=0)).argmin()]
            for group in groups
        ]
    )
    radii = np.array(
        [distances(group, points[pivot]).max() for group, pivot in zip(groups, pivots)]
    )
    children = [
        _bulk_load(points, group, pivot, page_size, rng)
        for group, pivot in zip(groups, pivots)
    ]
    return Page(pivots, distances(pivots, points[parent]), radii, children)


def _split_balanced(
    points: np.ndarray, rows: np.ndarray, rng: np.random.Generator
) -> list[np.ndarray]:
    """Split `rows` evenly between two distant pivots, which keeps the tree balanced even with duplicate vectors."""
    members = points[rows]
    pivot_a = members[(members @ members[rng.integers(len(rows))]).argmin()]
    pivot_b = members[(members @ pivot_a).argmin()]
    return np.array_split(
        rows[np.argsort(members @ (pivot_a - pivot_b), kind="stable")], 2
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _float_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products in floating point. Exact as long as no sum reaches 2**53."""
    return (left.astype(float) @ right.astype(float).T).astype(np.int64)


def _exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(object) @ right.astype(object).T
