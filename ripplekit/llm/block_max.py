"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

import numpy as np

from ripplekit.llm.texts import concat_ranges

BLOCK_SIZE = 64

# Floating-point tolerance, needed because upper bounds and scores are summed in different orders.
_ROUNDING = 1e-9


class BlockMaxIndex:
    """Inverted index over sparse vectors with zero-based ids and non-negative weights.

    Vectors are grouped into blocks of consecutive ids. Each posting list is split into one *segment* per block,
    which stores its maximum weight. The segments matching a query give an upper bound on each block's scores.
    Blocks are scored in descending order of upper bound until no remaining block can reach the k-th best score.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        order = np.lexsort([vectors, terms])
        self._vectors = vectors[order]
        self._weights = weights[order]
        terms = terms[order]
        blocks = self._vectors // block_size
        self._starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._lengths = np.diff(self._starts, append=len(terms))
        self._blocks = blocks[self._starts]
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._first_segment = np.searchsorted(
            terms[self._starts], np.arange(n_terms + 1)
        )

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and inner products of the top ``k`` vectors sharing a query term, breaking ties by lowest id."""
        starts = self._first_segment[terms]
        counts = self._first_segment[terms + 1] - starts
        segments = concat_ranges(starts, counts)
        query_weights = np.repeat(weights, counts)
        _, block_indices = np.unique(self._blocks[segments], return_inverse=True)
        upper_bounds = np.bincount(
            block_indices, query_weights * self._maxima[segments]
        )

        top_ids = np.empty(0, np.int64)
        top_scores = np.empty(0)
        pending_blocks = np.argsort(-upper_bounds)
        batch_size = 4
        while len(pending_blocks):
            in_batch = np.isin(block_indices, pending_blocks[:batch_size])
            batch_ids, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            top_ids = np.append(top_ids, batch_ids)
            top_scores = np.append(top_scores, batch_scores)
            top_indices = np.lexsort([top_ids, -top_scores])[:k]
            top_ids = top_ids[top_indices]
            top_scores = top_scores[top_indices]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = batch_size * 4
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1] - _ROUNDING
                ]
        return top_ids, top_scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[segments], self._lengths[segments])
        ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return ids, np.bincount(
            inverse,
            self._weights[postings] * np.repeat(query_weights, self._lengths[segments]),
        )
