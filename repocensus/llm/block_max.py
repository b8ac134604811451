"""Exact nearest-neighbour search over sparse non-negative vectors using a block-max inverted index.

Examples are numbered and partitioned into blocks. Each term's posting list stores its maximum weight per block,
which gives an upper bound on the score of any example in that block. Blocks are scored in descending order of upper
bound, and the search stops once no remaining block can reach the top k (based on Ding and Suel, "Faster Top-k
Document Retrieval Using Block-Max Indexes", 2011).
"""

from __future__ import annotations

import numpy as np

from repocensus.llm import arrays

# Well above floating-point error, so a block that might tie with the k-th result is never pruned.
_TOLERANCE = 1e-9


class BlockMaxIndex:
    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        num_terms: int,
        block_size: int,
    ):
        """Index examples given as ragged arrays of ``terms`` (ids below ``num_terms``) and their ``weights``."""
        example_ids = arrays.offsets_to_row_indices(bounds)
        num_blocks = (len(bounds) - 1) // block_size + 1
        posting_keys = terms.astype(np.int64) * num_blocks + example_ids // block_size
        order = np.argsort(posting_keys, kind="stable")
        self._block_size = block_size
        self._places = (example_ids[order] % block_size).astype(np.int32)
        self._weights = weights[order]
        sizes = np.bincount(posting_keys, minlength=num_terms * num_blocks)
        maxima = np.zeros(num_terms * num_blocks)
        np.maximum.at(maxima, posting_keys, weights)
        self._starts, self._sizes, self._maxima = (
            values.reshape(num_terms, num_blocks)
            for values in (arrays.sizes_to_offsets(sizes)[:-1], sizes, maxima)
        )

    def _score_block(
        self, block: int, terms: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        sizes = self._sizes[terms, block]
        postings = arrays.concat_ranges(self._starts[terms, block], sizes)
        return np.bincount(
            self._places[postings], self._weights[postings] * np.repeat(weights, sizes)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``count`` examples by positive dot product. Ties go to the lower id."""
        upper_bounds = weights @ self._maxima[terms]
        example_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = np.finfo(float).tiny
        for block in np.argsort(-upper_bounds)[
            : np.count_nonzero(upper_bounds)
        ].tolist():
            if upper_bounds[block] + _TOLERANCE < threshold:
                break
            block_scores = self._score_block(block, terms, weights)
            if len(candidates := np.flatnonzero(block_scores >= threshold)):
                example_ids = np.concatenate(
                    [example_ids, candidates + block * self._block_size]
                )
                scores = np.concatenate([scores, block_scores[candidates]])
                top_indices = np.lexsort([example_ids, -scores])[:count]
                example_ids = example_ids[top_indices]
                scores = scores[top_indices]
                threshold = scores[-1] if len(top_indices) == count else threshold
        return example_ids, scores
