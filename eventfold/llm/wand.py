"""Per-shard inverted index with vectorized block-max WAND search (Ding and Suel, 2011).

Documents are visited in index order against a threshold that tracks the current k-th best score.
As in WAND, the cursors of rare terms advance first, here through their entire posting lists at
once. Common terms are deferred and represented by upper bounds: a document is a *pivot* if it could
reach the threshold given their per-list maxima, and is scored only if it still could given their
per-block maxima. Only then are the long posting lists read, and only for that document.
"""

from typing import NamedTuple

import numpy as np

from eventfold.llm.batches import TokenizedTexts, offsets, concat_ranges

BLOCK_DOCS = 8
# A posting list with at least 1/ratio of the shard's documents is long, and is stored densely.
_LONG_LIST_RATIO = 4
_FIRST_STRIDE = 32


class SearchResult(NamedTuple):
    """A shard's top rows and scores, best first, and the number of documents fully scored."""

    rows: np.ndarray
    scores: np.ndarray
    n_scored: int


class ShardIndex:
    """Posting lists of BM25 impacts, with per-block maxima for the long lists.

    Documents are numbered by descending length, which keeps impacts within a block similar.
    """

    def __init__(
        self,
        words: TokenizedTexts,
        tie_ranks: np.ndarray,
        k1: float,
        b: float,
        avg_doc_len: float,
    ) -> None:
        n_docs = len(words.lengths)
        self._rows = np.argsort(-words.lengths, kind="stable")
        self._tie_ranks = tie_ranks[self._rows]

        term_doc_keys = words.codes.astype(np.int64) * n_docs
        term_doc_keys += np.repeat(np.argsort(self._rows), words.lengths)
        term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
        terms, docs = np.divmod(term_doc_keys, n_docs)
        length_norms = k1 * (1 - b + b * words.lengths[self._rows] / avg_doc_len)
        impacts = term_freqs * (k1 + 1) / (term_freqs + length_norms[docs])

        doc_freqs = np.bincount(terms, minlength=len(words.distinct))
        is_long = doc_freqs * _LONG_LIST_RATIO >= n_docs
        in_long = is_long[terms]
        self._short_lengths = np.where(is_long, 0, doc_freqs)
        self._short_starts = offsets(self._short_lengths)
        self._short_docs = docs[~in_long]
        self._short_impacts = impacts[~in_long]

        self._long_number = np.where(is_long, np.cumsum(is_long) - 1, -1)
        n_blocks = -(-n_docs // BLOCK_DOCS)
        n_long = int(is_long.sum())
        self._long_impacts = np.zeros((n_blocks * BLOCK_DOCS, n_long))
        self._long_impacts[docs[in_long], self._long_number[terms[in_long]]] = impacts[
            in_long
        ]
        block_impacts = self._long_impacts.reshape(n_blocks, BLOCK_DOCS, n_long)
        self._block_maxima = block_impacts.max(axis=1).T.copy()
        self._list_maxima = self._block_maxima.max(axis=1)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> SearchResult:
        """Return the top k documents matching any of the distinct terms, breaking ties by rank.

        A score is the sum of weight times impact, with each product rounded up to an integer. This
        makes it independent of summation order, so duplicate documents tie across shards.
        """
        long_ids = self._long_number[terms]
        long_ids, long_weights = long_ids[long_ids >= 0], weights[long_ids >= 0]
        lengths = self._short_lengths[terms]
        postings = concat_ranges(self._short_starts[terms], lengths)
        term_scores = np.ceil(
            np.repeat(weights, lengths) * self._short_impacts[postings]
        )
        short_scores = np.bincount(
            self._short_docs[postings], term_scores, len(self._rows)
        )

        def score(docs: np.ndarray) -> np.ndarray:
            long_scores = self._long_impacts[docs[:, None], long_ids] * long_weights
            return short_scores[docs] + np.ceil(long_scores).sum(axis=1)

        # Initialize the threshold from the top k documents on the short posting lists.
        top_k = np.argpartition(-short_scores, min(k, len(short_scores) - 1))[:k]
        scores = score(top_k)
        threshold = max(scores.min(), 1)
        rounding_margin = len(long_ids)
        is_pivot = (
            short_scores
            + (long_weights @ self._list_maxima[long_ids] + rounding_margin)
            >= threshold
        )
        is_pivot[top_k] = False
        pivots = np.flatnonzero(is_pivot)
        block_bounds = long_weights @ self._block_maxima[long_ids] + rounding_margin
        upper_bounds = short_scores[pivots] + block_bounds[pivots // BLOCK_DOCS]

        n_scored, stride = len(top_k), _FIRST_STRIDE
        while True:
            candidates = np.flatnonzero(upper_bounds >= threshold)
            docs, remaining = pivots[candidates[:stride]], candidates[stride:]
            top_k = np.concatenate([top_k, docs])
            scores = np.concatenate([scores, score(docs)])
            order = np.lexsort((self._tie_ranks[top_k], -scores))[:k]
            top_k = top_k[order]
            scores = scores[order]
            n_scored = n_scored + len(docs)
            if not len(remaining):
                return SearchResult(
                    self._rows[top_k[scores > 0]], scores[scores > 0], n_scored
                )
            threshold = max(threshold, scores[-1])
            stride = 2 * stride
            pivots = pivots[remaining]
            upper_bounds = upper_bounds[remaining]
