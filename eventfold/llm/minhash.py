"""MinHash signatures over word shingles, with a sequential Bayesian test for candidate pruning."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from eventfold.llm.batches import offsets, concat_ranges, split_words

# Signatures store 16 bits of each minimum hash. Collisions can only delay pruning a pair.
HASH_TYPE = "<u2"
_PAIRS_PER_STEP = 1 << 15
_POSTERIOR_STEPS = 4000


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and recall settings for near-duplicate detection.

    Texts are ASCII-lowercased and split on whitespace. A text with fewer than `shingle_words` words
    yields a single shingle of all its words. With the defaults, a pair exactly at the threshold
    shares no band with probability 3e-6. A pair is pruned only when its probability of meeting the
    threshold falls below `miss_probability` (Satuluri and Parthasarathy, "Bayesian locality
    sensitive hashing for fast similarity search", 2012).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_hashes: int = 5
    n_batches: int = 8
    batch_hashes: int = 32
    miss_probability: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "threshold and miss_probability must be above 0 and at most 1"
            )
        if (
            self.shingle_words < 1
            or not 0 < self.n_bands * self.band_hashes <= self.n_hashes
        ):
            raise ValueError(
                "a shingle needs a word, and the bands must fit into the signature"
            )

    @property
    def n_hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.n_batches * self.batch_hashes

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(str(self.threshold))

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the full set of word shingles in a text."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(zip(*[words[shift:] for shift in range(width)]))

    def sketch(self, texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
        """Return the size, 128-bit fingerprint and MinHash signature of each text's shingle set."""
        hashes, sizes = self._distinct_hashes(texts)
        bounds = offsets(sizes)
        fingerprints = [
            xxh3_128_digest(hashes[begin:end]) for begin, end in pairwise(bounds)
        ]
        # The hashes are uniformly distributed, so each odd multiplier acts as a random permutation.
        rng = np.random.RandomState(self.seed)
        factors = rng.randint(2**32, size=self.n_hashes, dtype=np.uint32) | 1
        hashes32 = (hashes >> np.uint64(32)).astype(np.uint32)
        starts = bounds[:-1][sizes > 0]
        minima = np.array(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in factors]
        )
        signatures = np.zeros((len(sizes), self.n_hashes), HASH_TYPE)
        signatures[sizes > 0] = minima.T.astype(HASH_TYPE)
        return sizes, fingerprints, signatures

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative matches a pair needs after each batch to avoid pruning.

        Under a uniform prior, m matches among n hashes give the similarity s a posterior density
        proportional to s^m (1 - s)^(n - m).
        """
        edges = np.linspace(0, 1, _POSTERIOR_STEPS + 1)
        similarity = (edges[:-1] + edges[1:]) / 2
        meets_threshold = edges[1:] >= self.threshold
        min_matches = []
        for n_seen in range(self.batch_hashes, self.n_hashes + 1, self.batch_hashes):
            matches = np.arange(n_seen + 1)[:, None]
            log_density = matches * np.log(similarity) + (n_seen - matches) * np.log1p(
                -similarity
            )
            density = np.exp(log_density - log_density.max(axis=1, keepdims=True))
            tail_probability = density[:, meets_threshold].sum(axis=1) / density.sum(
                axis=1
            )
            min_matches.append(
                min(int((tail_probability < self.miss_probability).sum()), n_seen)
            )
        return min_matches

    def _distinct_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the count per text."""
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that a short text still forms one complete shingle.
        starts = offsets(words.lengths + self.shingle_words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.lengths)] = word_hashes[words.codes]
        window_hashes = np.zeros_like(padded)
        for shift in range(self.shingle_words):
            window_hashes = _splitmix64_finalize(
                window_hashes ^ np.roll(padded, -shift)
            )

        counts = np.maximum(words.lengths - self.shingle_words + 1, words.lengths > 0)
        hashes = window_hashes[concat_ranges(starts[:-1], counts)]
        for begin, end in pairwise(offsets(counts)):
            hashes[begin:end].sort()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(counts)
        )


class SequentialTest:
    """Compares signatures batch by batch, pruning pairs once they are unlikely to be similar."""

    def __init__(self, minhash: MinHash) -> None:
        self._minhash = minhash
        self._least_matches = minhash.least_matches()

    def survivors(
        self, signatures: np.ndarray, pairs: np.ndarray, band: int | np.ndarray
    ) -> np.ndarray:
        """Return the row index pairs from `band` that pass the test and share no earlier band."""
        candidates = np.column_stack([pairs, np.broadcast_to(band, len(pairs))])
        chunks = np.split(
            candidates, range(_PAIRS_PER_STEP, len(candidates), _PAIRS_PER_STEP)
        )
        passed = [self._not_pruned(signatures, chunk) for chunk in chunks]
        return np.concatenate(
            [self._first_meetings(signatures, chunk) for chunk in passed]
        )[:, :2]

    def _not_pruned(self, signatures: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        batches = signatures.reshape(-1, self._minhash.batch_hashes)
        left, right = candidates[:, :2].T * self._minhash.n_batches
        active = np.arange(len(candidates))
        matches = np.zeros(len(candidates), np.int64)
        for batch, min_matches in enumerate(self._least_matches):
            equal = batches.take(left[active] + batch, 0) == batches.take(
                right[active] + batch, 0
            )
            matches += equal.sum(axis=1)
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
        return candidates[active]

    def _first_meetings(
        self, signatures: np.ndarray, candidates: np.ndarray
    ) -> np.ndarray:
        n_bands = self._minhash.n_bands
        width = self._minhash.band_hashes
        equal = signatures.take(candidates[:, 0], 0) == signatures.take(
            candidates[:, 1], 0
        )
        earlier_band_matches = np.arange(n_bands) < candidates[:, 2:]
        for offset in range(width):
            earlier_band_matches &= equal[:, offset : n_bands * width : width]
        return candidates[~earlier_band_matches.any(axis=1)]


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
