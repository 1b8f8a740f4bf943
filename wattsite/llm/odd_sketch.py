"""MinHash signatures, LSH band keys and odd sketches for estimating set similarity.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd
Sketches", 2014) flips one bit of a bitmap for each sample. Samples that two sets share cancel in
the XOR of their sketches, so its population count measures only their difference. This makes even
a small sketch accurate at high similarities.
"""

import math
from dataclasses import dataclass

import numpy as np

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import mix

# Number of elements permuted at a time, small enough to fit in the CPU cache.
_CHUNK_SIZE = 128


@dataclass(frozen=True)
class SketchPlan:
    """Signature, band and sketch sizes for finding sets with a Jaccard similarity of at least ``percent``.

    A pair exactly at the threshold shares no band with probability at most ``miss_rate``, and is
    rejected only if its sketch distance is more than five standard deviations above the mean.
    """

    percent: int = 80
    samples: int = 512
    sketch_bits: int = 1024
    max_bands: int = 64
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not 50 <= self.percent <= 100 or self.sketch_bits % 64:
            raise InvalidOptionsError(
                "Odd sketches need a similarity of 50 to 100 percent and whole 64-bit words."
            )

    def banding(self) -> tuple[int, int]:
        """Return the band count and width, choosing the widest (most selective) bands that satisfy the miss rate."""
        for width in range(16, 0, -1):
            band_miss_prob = 1 - (self.percent / 100) ** width
            num_bands = (
                math.ceil(math.log(self.miss_rate, band_miss_prob))
                if band_miss_prob
                else 1
            )
            if num_bands <= self.max_bands and num_bands * width <= self.samples:
                return num_bands, width
        raise InvalidOptionsError(
            "There are too few samples or bands for this miss rate."
        )

    def max_distance(self) -> int:
        """Return the maximum Hamming distance between sketches whose sets may still meet the similarity threshold."""
        similarity = self.percent / 100
        bits = self.sketch_bits
        symmetric_diff = 2 * self.samples * (1 - similarity)
        decay = math.exp(-2 * symmetric_diff / bits)
        sampling_variance = decay**2 * 4 * self.samples * similarity * (1 - similarity)
        collision_variance = bits / 4 * (1 - decay**2 * (1 + 4 * symmetric_diff / bits))
        return math.ceil(
            bits / 2 * (1 - decay)
            + 5 * math.sqrt(sampling_variance + collision_variance)
        )

    def minhash(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Return a MinHash signature for each non-empty set of 64-bit hashes. Each value also encodes its column."""
        columns = np.arange(self.samples, dtype=np.uint64)
        multipliers = mix(columns + 1).astype(np.uint32) | 1
        minima = np.full(
            (len(hash_sets), self.samples), np.iinfo(np.uint32).max, np.uint32
        )
        for row_min, hashes in zip(minima, hash_sets):
            odd_hashes = hashes.astype(np.uint32)[:, None] | 1
            for start in range(0, len(odd_hashes), _CHUNK_SIZE):
                np.minimum(
                    row_min,
                    (odd_hashes[start : start + _CHUNK_SIZE] * multipliers).min(axis=0),
                    out=row_min,
                )
        return mix(columns << 32 | minima)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        num_bands, width = self.banding()
        return (
            signatures[:, : num_bands * width]
            .reshape(len(signatures), num_bands, width)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketch (parity bitmap) of each signature, packed into bytes."""
        bits = (signatures % self.sketch_bits).astype(
            np.int64
        ) + self.sketch_bits * np.arange(len(signatures))[:, None]
        flip_counts = np.bincount(
            bits.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return np.packbits(
            (flip_counts & 1).reshape(len(signatures), self.sketch_bits), axis=1
        )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between left and right sketches, given as rows of 64-bit words."""
    if len(left) * len(right) <= 4096:
        return np.bitwise_count(left[:, None] ^ right).sum(axis=2, dtype=np.int32)
    distances = np.zeros((len(left), len(right)), np.int32)
    for word in range(left.shape[1]):
        distances += np.bitwise_count(left[:, word, None] ^ right[:, word].copy())
    return distances
