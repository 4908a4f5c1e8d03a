"""Build shingle sets, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches", 2014)
flips one bit per MinHash value. Values shared by two sets cancel in the XOR of their sketches, leaving all bits to
count the few that differ. The estimate therefore becomes more precise as similarity increases.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa

from quartercast.llm.arrays import (
    offsets_from_sizes,
    distinct,
    remaining_lengths,
    splitmix64,
)
from quartercast.llm.words import NON_WHITESPACE_MASK, ngram_hashes, split_words

SKETCH_BITS = 512
SHINGLE_BATCH_SIZE = 1 << 15


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes. A shorter text is one shingle."""
    words = split_words(texts, NON_WHITESPACE_MASK)
    ngrams = ngram_hashes(words.hashes(), remaining_lengths(words.bounds), width)
    word_counts = np.diff(words.bounds)
    ends = words.bounds[:-1] + np.maximum(
        word_counts - width + 1, np.minimum(word_counts, 1)
    )
    return [
        distinct(ngrams[start:end])
        for start, end in zip(words.bounds.tolist(), ends.tolist(), strict=False)
    ]


def hamming_distances(
    sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance for each pair of ``sketches`` rows indexed by ``left`` and ``right``."""
    return sum(
        np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
        for word in sketches.view(np.uint64).T
    )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for finding sets of ``width``-word shingles with a Jaccard similarity of at least ``percent``.

    Each band holds ``rows`` MinHash values. The number of bands is chosen so that a pair exactly at the threshold
    shares no band with probability at most ``miss``. The sketch filter has the same false-negative bound.
    """

    percent: int = 80
    width: int = 5
    rows: int = 6
    miss: float = 1e-6

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return (
            1
            if self.percent == 100
            else ceil(log(self.miss) / log(1 - (self.percent / 100) ** self.rows))
        )

    def samples(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using ``bands * rows`` permutations of the 32-bit integers."""
        n_permutations = self.bands * self.rows
        multipliers = (
            splitmix64(np.arange(1, n_permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        shingles = splitmix64(np.concatenate(sets)).astype(np.uint32)
        offsets = offsets_from_sizes(list(map(len, sets)))
        minima = np.full((n_permutations, len(sets)), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + SHINGLE_BATCH_SIZE]
            batch_offsets = np.clip(offsets - start, 0, len(batch))
            set_indices = np.flatnonzero(np.diff(batch_offsets))
            set_starts = batch_offsets[set_indices]
            batch_minima = [
                np.minimum.reduceat(batch * multiplier, set_starts)
                for multiplier in multipliers
            ]
            minima[:, set_indices] = np.minimum(minima[:, set_indices], batch_minima)
        return splitmix64(minima.T + (np.arange(n_permutations, dtype=np.uint64) << 32))

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per set and band. Different bands produce different keys."""
        return np.ascontiguousarray(
            signatures.reshape(len(signatures), self.bands, self.rows).sum(axis=2)
        ).view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return each set's odd sketch as 64-bit words. A bit is set if an odd number of MinHash values map to it."""
        bit_indices = (signatures % SKETCH_BITS).view(
            np.int64
        ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
        return np.packbits(
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(signatures))
            & 1
        ).view(np.int64)

    def similarity(self, distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
        return np.maximum(
            1 + SKETCH_BITS / (4 * self.bands * self.rows) * np.log(parity_bias), 0
        )

    def max_differing_bits(self) -> int:
        """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``miss``."""
        set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

        def flip_random_bit(pmf: np.ndarray) -> np.ndarray:
            return np.roll(pmf * set_bit_fraction, -1) + np.roll(
                pmf * (1 - set_bit_fraction), 1
            )

        pmf, match_probability = (set_bit_fraction == 0).astype(
            float
        ), self.percent / 100
        for _ in range(self.bands * self.rows):
            pmf = match_probability * pmf + (1 - match_probability) * flip_random_bit(
                flip_random_bit(pmf)
            )
        return int(np.searchsorted(np.cumsum(pmf), 1 - self.miss))
