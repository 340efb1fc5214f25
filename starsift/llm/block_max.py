"""Exact top-k inner product search on sparse, non-negative vectors (after Ding and Suel, 2011)."""

import numpy as np

from starsift.llm.batches import lengths_to_offsets, concat_ranges

BLOCK_SIZE = 64

_INITIAL_BLOCK_COUNT = 16


class BlockMaxIndex:
    """Inverted index of posting lists split into row-aligned blocks, each with its maximum weight.

    A block's maxima give an upper bound on the score of every row in it. Blocks are scored in
    descending bound order, in growing batches, until no remaining bound reaches the k-th best score.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_size: int = BLOCK_SIZE,
    ):
        order = np.lexsort((rows, terms))
        blocks, self._slots = np.divmod(rows[order], block_size)
        terms = terms[order]
        self._weights = weights[order]
        self._block_size = block_size
        starts = np.flatnonzero(
            np.diff(terms, prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._run_starts = starts
        self._run_lengths = np.diff(starts, append=len(terms))
        self._run_blocks = blocks[starts]
        self._run_maxima = np.maximum.reduceat(self._weights, starts)
        self._n_runs = np.bincount(terms[starts], minlength=n_terms)
        self._first_runs = lengths_to_offsets(self._n_runs)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows that share a term with the query, and their scores.

        Ties are broken by row index.
        """
        runs = concat_ranges(self._first_runs[terms], self._n_runs[terms])
        query_weights = np.repeat(weights, self._n_runs[terms])
        blocks = self._run_blocks[runs]
        # Bounds and scores sum terms in the same order, so rounding cannot invalidate a bound.
        bounds = np.bincount(blocks, query_weights * self._run_maxima[runs])
        block_order = np.argsort(-bounds)
        block_ranks = np.argsort(block_order)[blocks]

        rows, scores = np.empty(0, np.int64), np.empty(0)
        n_scored = 0
        rank_limit = _INITIAL_BLOCK_COUNT
        threshold = np.finfo(float).tiny
        while (
            rank_limit := min(rank_limit, np.count_nonzero(bounds >= threshold))
        ) > n_scored:
            batch = np.flatnonzero(
                (block_ranks >= n_scored) & (block_ranks < rank_limit)
            )
            lengths = self._run_lengths[runs[batch]]
            postings = concat_ranges(self._run_starts[runs[batch]], lengths)
            bins = (
                np.repeat(block_ranks[batch] * self._block_size, lengths)
                + self._slots[postings]
            )
            batch_scores = np.bincount(
                bins, np.repeat(query_weights[batch], lengths) * self._weights[postings]
            )
            candidates = np.flatnonzero(batch_scores >= threshold)
            ranks, row_offsets = np.divmod(candidates, self._block_size)
            rows = np.concatenate(
                [rows, block_order[ranks] * self._block_size + row_offsets]
            )
            scores = np.concatenate([scores, batch_scores[candidates]])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            n_scored = rank_limit
            rank_limit = 4 * rank_limit
            threshold = scores[-1] if len(top_k) == k else threshold
        return rows, scores
