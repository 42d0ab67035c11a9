"""A unigram subword model that marginalizes over all segmentations (Kudo, 2018).

A word is encoded as a space followed by its bytes, and end-of-text as a line feed. Pieces never
cross word boundaries, so a text's lattice is the concatenation of its word lattices and its
probability is the product of the word probabilities. Every byte is a piece, so any text can be
segmented.
"""

from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from eventfold.llm.batches import from_binary, offsets, concat_ranges

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END = ""


class Pieces:
    """A fixed vocabulary stored as a byte trie, with a prior probability for each piece."""

    def __init__(self, weights: dict[bytes, float]) -> None:
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | weights
        self.spellings = list(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())

        prefixes = sorted(
            {piece[:end] for piece in weights for end in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        # State 0 is the root. As a successor, it marks a missing transition.
        self.successors = np.zeros(
            (len(prefixes), 256), np.min_scalar_type(len(prefixes))
        )
        for prefix in prefixes[1:]:
            self.successors[state_by_prefix[prefix[:-1]], prefix[-1]] = state_by_prefix[
                prefix
            ]
        self.piece_at = np.full(len(prefixes), -1, np.int32)
        self.piece_at[[state_by_prefix[piece] for piece in weights]] = np.arange(
            len(weights)
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "Pieces":
        """Load the pieces that can occur within a lowercased word from a SentencePiece model.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        if np.array_equal(scores, np.round(scores)):
            weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        else:
            weights = np.exp(scores)
        encoded = [piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids)]
        return cls(
            {
                piece: float(weight)
                for piece, weight in zip(encoded, weights, strict=True)
                if piece == piece.lower() and b" " not in piece[1:]
            }
        )


class Lattice:
    """A segmentation lattice for a batch of words: nodes are byte boundaries, edges are pieces."""

    def __init__(self, pieces: Pieces, words: pa.Array) -> None:
        word_bytes, lengths = from_binary(words, "u1")
        prefix_bytes = np.where(lengths > 0, ord(" "), ord("\n"))
        # Reserve two extra slots per word: one for its prefix byte and one for its final node.
        bounds = offsets(lengths + 2)
        self._first = bounds[:-1]
        self._last = bounds[1:] - 1
        data = np.zeros(bounds[-1], np.uint8)
        data[self._first] = prefix_bytes
        data[concat_ranges(self._first + 1, lengths)] = word_bytes
        self._word_at = np.repeat(np.arange(len(lengths)), lengths + 2)

        tails, heads, piece_ids = self._find_edges(pieces, data)
        depths = heads - self._first[self._word_at[heads]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._tails = tails[order]
        self._heads = heads[order]
        self._pieces = piece_ids[order]
        self._depth_bounds = offsets(np.bincount(depths))

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, marginalized over its segmentations."""
        return self._forward(log_weights[self._pieces])[self._last]

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with forward-backward, weighted by `word_counts`."""
        weights = log_weights[self._pieces]
        alpha = self._forward(weights)
        beta = self._backward(weights)
        words = self._word_at[self._heads]
        log_gamma = (
            alpha[self._tails] + weights + beta[self._heads] - alpha[self._last][words]
        )
        return np.bincount(
            self._pieces, np.exp(log_gamma) * word_counts[words], len(log_weights)
        )

    def _find_edges(self, pieces: Pieces, data: np.ndarray) -> list[np.ndarray]:
        """Find all piece matches with a vectorized trie traversal from every byte offset."""
        is_byte = np.ones(len(data), bool)
        is_byte[self._last] = False
        heads = np.flatnonzero(is_byte)
        states = np.zeros(len(heads), pieces.successors.dtype)
        edges = []
        for length in count(1):
            states = pieces.successors[states, data[heads]]
            heads = heads + 1
            piece_ids = pieces.piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            edges.append((heads[matched] - length, heads[matched], piece_ids[matched]))
            active = np.flatnonzero((states > 0) & is_byte[heads])
            if not len(active):
                return [np.concatenate(arrays) for arrays in zip(*edges, strict=True)]
            heads, states = heads[active], states[active]

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the log of the total path weight to each node from the start of its word."""
        alpha = np.full(len(self._word_at), -np.inf)
        alpha[self._first] = 0
        for start, end in pairwise(self._depth_bounds):
            incoming = alpha[self._tails[start:end]] + weights[start:end]
            np.logaddexp.at(alpha, self._heads[start:end], incoming)
        return alpha

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        beta = np.full(len(self._word_at), -np.inf)
        beta[self._last] = 0
        for end, start in pairwise(self._depth_bounds[::-1]):
            outgoing = beta[self._heads[start:end]] + weights[start:end]
            np.logaddexp.at(beta, self._tails[start:end], outgoing)
        return beta
