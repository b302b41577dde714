"""MinHash signatures of word shingles, encoded as LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
that two texts share cancel in the XOR of their sketches, so the result depends only on where the
texts differ. This makes a short sketch most accurate at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import xxhash

_SHINGLE_BATCH_SIZE = 512


def shingle_set(text: bytes, size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of all distinct shingles of ``size`` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A non-blank text with fewer
    than ``size`` words produces a single shingle.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    n_shingles = max(len(word_hashes) - size, 0) + 1
    shingles = word_hashes[:n_shingles]
    for offset in range(1, min(size, len(word_hashes))):
        shingles = _mix64(shingles) + word_hashes[offset : offset + n_shingles]
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches for finding sets with a Jaccard similarity of at least ``threshold``.

    The LSH bands and the sketch filter are each tuned to a false negative rate of about
    ``miss_rate`` for a pair exactly at the threshold. The rate is negligible a few points above it.
    """

    threshold: float
    samples: int = 256
    bits: int = 512
    miss_rate: float = 5e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.bits % 64:
            raise ValueError(
                "the threshold must be in (0, 1], and the bits a multiple of 64"
            )

    def band_width(self) -> int:
        """Return the largest number of samples per band that satisfies ``miss_rate``, or 1."""

        def miss_rate(width: int) -> float:
            return (1 - self.threshold**width) ** (self.samples // width)

        widths = range(1, self.samples + 1)
        return max(
            (width for width in widths if miss_rate(width) <= self.miss_rate), default=1
        )

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the band keys and the odd sketch of each set, as rows of 64-bit integers."""
        seeds = np.arange(1, self.samples + 1, dtype=np.uint64)
        multipliers = (_mix64(_mix64(_mix64(seeds))) >> 32).astype(np.uint32) | 1
        minhashes = np.full((len(shingle_sets), self.samples), 2**32 - 1, np.uint32)
        for signature, shingles in zip(minhashes, shingle_sets):
            hashes = (shingles >> 32).astype(np.uint32) | 1
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = (
                    hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
                )
                np.minimum(signature, permuted.min(axis=0), out=signature)
        samples = _mix64(_mix64(_mix64(seeds << 32 | minhashes)))

        width = self.band_width()
        bands = samples[:, : self.samples // width * width].reshape(
            len(shingle_sets), -1, width
        )
        bit_positions = (samples >> 32).astype(np.int64) % self.bits
        flat_indices = np.arange(len(shingle_sets))[:, None] * self.bits + bit_positions
        parities = (
            np.bincount(flat_indices.ravel(), minlength=len(shingle_sets) * self.bits)
            & 1
        )
        sketches = np.packbits(parities).view(np.int64).reshape(len(shingle_sets), -1)
        return bands.sum(axis=2).view(np.int64), sketches

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate each pair's Jaccard similarity from the Hamming distance of its sketches."""
        hamming_distance = np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
        parity_bias = (1 - 2 * hamming_distance / self.bits).clip(1e-300)
        return (1 + self.bits / (4 * self.samples) * np.log(parity_bias)).clip(0)

    def least_estimate(self) -> float:
        """Return the lowest estimate at which a pair may reach the threshold and must be verified."""
        # Each mismatched sample flips two bits. The variance covers both the number of mismatches
        # and their bit collisions.
        z_score = NormalDist().inv_cdf(1 - self.miss_rate)
        mismatches = self.samples * (1 - self.threshold)
        load = 8 * mismatches / self.bits
        variance = mismatches * self.threshold + self.bits / 16 * (
            math.expm1(load) - load
        )
        # The last term corrects for the long upper tail of a small count.
        return (
            1
            - (mismatches + z_score * math.sqrt(variance) + z_score**2 / 6)
            / self.samples
        )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    return (values ^ (values >> 31)) * np.uint64(0xBF58476D1CE4E5B9)
