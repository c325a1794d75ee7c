"""Exact top-k search by dot product in a block-max inverted index.

Examples are grouped into blocks by id, and each term's posting list stores its maximum weight per
block (Ding and Suel, SIGIR 2011), giving an upper bound on each block's score for a query. Blocks are
scored in descending bound order until no bound reaches the k-th best score (Mallia et al., SIGIR 2024).
"""

from __future__ import annotations

import numpy as np

from sitelink.llm.batches import concatenate_ranges

EXAMPLES_PER_BLOCK = 32

# Round scores so that ties do not depend on floating-point summation order.
_DECIMALS = 9
_INITIAL_BLOCKS = 4


class BlockMaxIndex:
    def __init__(
        self, example_ids: np.ndarray, term_ids: np.ndarray, weights: np.ndarray
    ):
        """Build the index from one positive weight per (example id, term id) pair."""
        order = np.lexsort((example_ids, term_ids))
        self._examples = example_ids[order]
        self._weights = weights[order]
        self._n_blocks = int(example_ids.max(initial=0)) // EXAMPLES_PER_BLOCK + 1
        # A run is the segment of a term's posting list that falls within one block.
        posting_run_keys = (
            term_ids[order].astype(np.int64) * self._n_blocks
            + self._examples // EXAMPLES_PER_BLOCK
        )
        run_keys, self._starts, self._lengths = np.unique(
            posting_run_keys, return_index=True, return_counts=True
        )
        self._run_terms, self._run_blocks = np.divmod(run_keys, self._n_blocks)
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def nearest(
        self, term_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to k examples with the highest positive scores. Ties go to the lower id."""
        first_runs = np.searchsorted(self._run_terms, term_ids)
        run_counts = (
            np.searchsorted(self._run_terms, term_ids, side="right") - first_runs
        )
        runs = concatenate_ranges(first_runs, run_counts)
        query_weights = np.repeat(weights, run_counts)
        block_ids = self._run_blocks[runs]
        upper_bounds = np.bincount(
            block_ids, query_weights * self._maxima[runs], self._n_blocks
        ).round(_DECIMALS)
        pending_blocks = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = _INITIAL_BLOCKS
        while len(pending_blocks):
            in_batch = np.zeros(self._n_blocks, bool)
            in_batch[pending_blocks[:batch_size]] = True
            batch_ids, batch_scores = self._score(
                runs[in_batch[block_ids]], query_weights[in_batch[block_ids]]
            )
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            if len(top_ids) == k:
                can_win_tie = (upper_bounds[pending_blocks] == scores[-1]) & (
                    pending_blocks * EXAMPLES_PER_BLOCK < top_ids[-1]
                )
                pending_blocks = pending_blocks[
                    (upper_bounds[pending_blocks] > scores[-1]) | can_win_tie
                ]
        return top_ids, scores

    def _score(
        self, runs: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concatenate_ranges(self._starts[runs], self._lengths[runs])
        example_ids, inverse_indices = np.unique(
            self._examples[postings], return_inverse=True
        )
        products = self._weights[postings] * np.repeat(
            query_weights, self._lengths[runs]
        )
        return example_ids, np.bincount(inverse_indices, products).round(_DECIMALS)
