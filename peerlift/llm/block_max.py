"""Exact nearest neighbors of sparse, non-negative vectors in a block-max inverted index (Ding and Suel, 2011).

Rows are split into blocks, and the index stores each term's maximum weight per block. This gives an upper bound
on a query's dot product with any row in a block. Blocks are scored in descending order of upper bound, until no
remaining block can contribute to the top k.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from peerlift.llm.batches import bounded_slices, expand_ranges, lengths_to_offsets

# Round dot products to this many decimals so that floating-point summation order does not affect ties.
DECIMALS = 12
TERMS_PER_BATCH = 4096


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format. Row n spans `offsets[n]:offsets[n + 1]` of `terms` and `weights`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, rows: np.ndarray) -> Self:
        _, entries = expand_ranges(self.offsets[rows], self.offsets[rows + 1])
        return type(self)(
            lengths_to_offsets(np.diff(self.offsets)[rows]),
            self.terms[entries],
            self.weights[entries],
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row index of each distinct vector and the inverse indices mapping rows to those vectors."""
        entries = np.column_stack([self.terms, self.weights])
        seen: dict[bytes, int] = {}
        bounds = zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        inverse = np.array(
            [
                seen.setdefault(entries[start:end].tobytes(), len(seen))
                for start, end in bounds
            ],
            int,
        )
        return np.unique(inverse, return_index=True)[1], inverse


class BlockMaxIndex:
    """An inverted index of postings sorted by term and row, with a start offset and max weight per term and block."""

    def __init__(
        self, rows: SparseRows, term_count: int, block_size: int = 128
    ) -> None:
        self.size = len(rows)
        self.block_size = block_size
        self.blocks = -(-len(rows) // block_size)
        row_ids = rows.owners()
        order = np.lexsort((row_ids, rows.terms))
        block_ids, self.posting_places = np.divmod(row_ids[order], block_size)
        self.posting_weights = rows.weights[order]
        cells = rows.terms[order] * self.blocks + block_ids
        self.cell_starts = lengths_to_offsets(
            np.bincount(cells, minlength=term_count * self.blocks)
        )
        maxima = np.zeros(term_count * self.blocks)
        np.maximum.at(maxima, cells, self.posting_weights)
        self.block_maxima = maxima.reshape(term_count, self.blocks)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each query's top `k` rows by positive dot product, their scores, and the total blocks scored.

        Ties go to the lowest row index. Missing neighbors have row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        scored_blocks = 0
        for batch in bounded_slices(np.diff(queries.offsets) + 1, TERMS_PER_BATCH):
            scored_blocks += self._search(
                queries.take(np.arange(batch.start, batch.stop)),
                rows[batch],
                scores[batch],
            )
        return rows, scores, scored_blocks

    def _search(self, queries: SparseRows, rows: np.ndarray, scores: np.ndarray) -> int:
        upper_bounds = np.zeros((len(queries), self.blocks))
        np.add.at(
            upper_bounds,
            queries.owners(),
            queries.weights[:, None] * self.block_maxima[queries.terms],
        )
        upper_bounds = upper_bounds.round(DECIMALS)
        active_queries = np.arange(len(queries))
        scored_blocks = 0
        for next_blocks in np.argsort(-upper_bounds, axis=1, kind="stable").T:
            upper_bound = upper_bounds[active_queries, next_blocks[active_queries]]
            active_queries = active_queries[
                (upper_bound > 0) & (upper_bound >= scores[active_queries, -1])
            ]
            if not len(active_queries):
                break
            scored_blocks += len(active_queries)
            block_scores = self._score_blocks(
                queries.take(active_queries), next_blocks[active_queries]
            )
            can_improve = (block_scores >= scores[active_queries, -1:]).any(axis=1)
            queries_to_update = active_queries[can_improve]
            block_rows = next_blocks[
                queries_to_update, None
            ] * self.block_size + np.arange(self.block_size)
            candidate_rows = np.hstack([rows[queries_to_update], block_rows])
            candidate_scores = np.hstack(
                [scores[queries_to_update], block_scores[can_improve]]
            )
            top_k = np.lexsort((candidate_rows, -candidate_scores))[:, : rows.shape[1]]
            rows[queries_to_update] = np.take_along_axis(candidate_rows, top_k, axis=1)
            scores[queries_to_update] = np.take_along_axis(
                candidate_scores, top_k, axis=1
            )
        return scored_blocks

    def _score_blocks(self, queries: SparseRows, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot product with every row in its block, using the postings of its terms."""
        query_ids = queries.owners()
        cells = queries.terms * self.blocks + block_ids[query_ids]
        entries, postings = expand_ranges(
            self.cell_starts[cells], self.cell_starts[cells + 1]
        )
        score_indices = (
            query_ids[entries] * self.block_size + self.posting_places[postings]
        )
        products = queries.weights[entries] * self.posting_weights[postings]
        scores = np.bincount(score_indices, products, len(block_ids) * self.block_size)
        return scores.reshape(len(block_ids), self.block_size).round(DECIMALS)
