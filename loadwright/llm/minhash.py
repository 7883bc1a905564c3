"""b-bit MinHash sketches of shingle sets (Li and König, 2010)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from loadwright.llm.arrays import (
    flatten_matrix,
    splitmix64_mix,
    to_binary,
    to_lists,
    to_struct,
)
from loadwright.llm.frames import apply_kernel
from loadwright.llm.words import build_shingle_sets, hash_words

# Prune a pair only if its estimated similarity is this many standard errors below the threshold.
_ESTIMATE_MARGIN = 4.5


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH parameters and sketching methods for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    `threshold`. A signature stores the lowest `bits` bits of each of `hashes` MinHash values. LSH
    uses the longest bands for which the false negative rate of a pair exactly at the threshold is
    at most `max_miss`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    max_miss: float = 2.5e-4
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if self.hashes <= 0 or self.hashes % 64 or not 1 <= self.bits <= 32:
            raise ValueError(
                "signatures take a multiple of 64 hashes, and 1 to 32 bits of each"
            )

    @property
    def band_length(self) -> int:
        """The number of MinHash values per LSH band."""

        def false_negative_rate(length: int) -> float:
            return (1 - self.threshold**length) ** (self.hashes // length)

        return max(
            (
                n
                for n in range(1, self.hashes + 1)
                if false_negative_rate(n) <= self.max_miss
            ),
            default=1,
        )

    def bands(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, a 128-bit shingle set `digest` and LSH `band_keys`."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles, offsets = build_shingle_sets(
                *hash_words(texts), self.shingle_words
            )
            digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            return to_struct(
                n_shingles=np.diff(offsets),
                digest=pa.array(digests, pa.binary()),
                band_keys=to_lists(
                    *flatten_matrix(self._band_keys(self.minima(shingles, offsets)))
                ),
            )

        result_type = "n_shingles bigint, digest binary, band_keys array<bigint>"
        return apply_kernel(lambda: sketch_batch, text, result_type)

    def sets(self, text: Column) -> Column:
        """Return a struct of a text's `n_shingles`, packed `signature` and hashed `shingles`."""

        def sketch_batch(texts: pa.Array) -> pa.Array:
            shingles, offsets = build_shingle_sets(
                *hash_words(texts), self.shingle_words
            )
            return to_struct(
                n_shingles=np.diff(offsets),
                signature=to_binary(
                    *flatten_matrix(self.pack(self.minima(shingles, offsets)))
                ),
                shingles=to_binary(shingles, offsets),
            )

        result_type = "n_shingles bigint, signature binary, shingles binary"
        return apply_kernel(lambda: sketch_batch, text, result_type)

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum under every hash function, mixed with SplitMix64."""
        multipliers = (
            np.random.default_rng(self.seed).integers(1 << 32, size=self.hashes) | 1
        )
        values = (shingles >> 32).astype(np.uint32)
        is_nonempty = np.diff(offsets) > 0
        starts = offsets[:-1][is_nonempty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((self.hashes, len(is_nonempty)), np.uint64)
        for row, multiplier in zip(min_hashes, multipliers.astype(np.uint32)):
            row[is_nonempty] = np.minimum.reduceat(
                np.multiply(values, multiplier, permuted), starts
            )
        return splitmix64_mix(min_hashes.T)

    def pack(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into bit planes, least significant first."""
        planes = [((min_hashes >> bit) & 1).astype(bool) for bit in range(self.bits)]
        return np.ascontiguousarray(np.packbits(np.hstack(planes), axis=1)).view(
            np.uint64
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the pairwise Jaccard similarity between the left and right signatures.

        The estimate corrects for random collisions in the low bits of different MinHash values.
        """
        left, right = (
            side.reshape(-1, self.bits, self.hashes // 64) for side in (left, right)
        )
        mismatch_counts = np.zeros((len(left), len(right)), np.int32)
        for word in range(self.hashes // 64):
            mismatch_mask = np.zeros(mismatch_counts.shape, np.uint64)
            for bit in range(self.bits):
                mismatch_mask |= left[:, bit, word, None] ^ right[:, bit, word]
            mismatch_counts += np.bitwise_count(mismatch_mask)
        collision_prob = 0.5**self.bits
        return (1 - mismatch_counts / self.hashes - collision_prob) / (
            1 - collision_prob
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.hashes) / (
            1 - collision_prob
        )
        return self.threshold - _ESTIMATE_MARGIN * std_error

    def are_near(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether intersection size over union size meets the threshold, in integer math."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def _band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        length = self.band_length
        n_bands = self.hashes // length
        keys = np.arange(n_bands, dtype=np.uint64)
        for i in range(length):
            keys = splitmix64_mix(keys ^ min_hashes[:, i * n_bands : (i + 1) * n_bands])
        return keys.view(np.int64)
