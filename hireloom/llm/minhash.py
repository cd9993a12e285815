"""Shingling, MinHash signatures and near-duplicate clustering within a bounded-size tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1024
_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate detection using a Jaccard `threshold` on sets of word shingles.

    A signature holds one minimum hash for each of its `coordinates`. Two signatures match at a
    coordinate with probability equal to the sets' Jaccard similarity. The false negative rate is
    at most `miss_chance` for pairs exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 64
    miss_chance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )
        if self.min_matches < 1:
            raise ValueError(
                "Too few coordinates to keep to the miss chance at this threshold"
            )

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching coordinates required before comparing the shingle sets."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_chance for probability in binomial_cdf)

    @property
    def prefix_length(self) -> int:
        """Number of coordinates that guarantees a collision for any pair meeting `min_matches`."""
        return self.coordinates - self.min_matches + 1

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of a text's distinct shingles.

        Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the
        shingle width produces one shingle, and a text with no words produces none.
        """
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER + word_hashes[
                offset:
            ][: len(hashes)]
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the set's minimum under each coordinate's permutation of the 64-bit integers."""
        min_hashes = np.full(self.coordinates, np.iinfo(np.int64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.int64)
            np.minimum(
                min_hashes, (self._multipliers * batch).min(axis=1), out=min_hashes
            )
        return min_hashes

    def is_enough(self, overlap, size, other_size):
        """Check whether the overlap meets the Jaccard threshold, using exact integer arithmetic."""
        numerator, denominator = self._ratio
        return denominator * overlap >= numerator * (size + other_size - overlap)

    def largest_partner(self, overlap: Column, size: Column) -> Column:
        """Return the maximum `other_size` that meets the threshold for the given overlap."""
        numerator, denominator = self._ratio
        return (
            F.call_function("div", denominator * overlap, F.lit(numerator))
            + overlap
            - size
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        odd_hashes = [
            xxhash.xxh3_64_intdigest(str(i), self.seed) | 1
            for i in range(self.coordinates)
        ]
        return np.array(odd_hashes, np.uint64).view(np.int64)[:, None]


def cluster_tile(minhash: MinHash, tile: pa.Table) -> np.ndarray:
    """Merge the `group` labels of near-duplicate rows in a tile and return each row's new label.

    Each row flagged `probes` merges the posting lists of its `prefix` coordinates to find
    candidates among rows flagged `is_probed`. Its other posting lists are skipped; membership is
    checked against the candidate's `signature` instead. Candidates with enough collisions are
    verified on their `shingles`, unless they are already in the probe's group.
    """
    shingle_sets = [
        shingles.view(np.uint64) for shingles in tile["shingles"].to_numpy()
    ]
    signatures = np.stack(tile["signature"].to_numpy())
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    size_limits = tile["reach"].to_numpy()
    bitmaps = _build_parity_bitmaps(
        shingle_sets,
        words=1 + _BITS_PER_SHINGLE * sizes.sum() // (64 * len(shingle_sets)),
    )
    groups = tile["group"].to_numpy().copy()
    prefixes = tile["prefix"].to_numpy()
    probed_rows = np.flatnonzero(tile["is_probed"].to_numpy())

    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        eligible = (
            (groups != groups[probe])
            & (sizes <= size_limits[probe])
            & (size_limits >= sizes[probe])
        )
        candidates = probed_rows[eligible[probed_rows]]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[probe]).sum(
            axis=1, dtype=int
        )
        max_overlap = (sizes[probe] + sizes[candidates] - hamming) // 2
        candidates = candidates[
            minhash.is_enough(max_overlap, sizes[probe], sizes[candidates])
        ]
        if not candidates.size:
            continue
        probe_sig = signatures[probe]
        prefix = prefixes[probe]
        candidates = candidates[
            (signatures[np.ix_(candidates, prefix)] == probe_sig[prefix]).any(axis=1)
        ]
        for candidate in candidates[
            (signatures[candidates] == probe_sig).sum(axis=1) >= minhash.min_matches
        ]:
            min_label, max_label = sorted((groups[probe], groups[candidate]))
            if min_label == max_label:
                continue
            overlap = len(
                np.intersect1d(
                    shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                )
            )
            if minhash.is_enough(overlap, sizes[probe], sizes[candidate]):
                groups[groups == max_label] = min_label
    return groups


def _build_parity_bitmaps(shingle_sets: list[np.ndarray], words: int) -> np.ndarray:
    """Build a bitmap of 64-bit words for each set by toggling one bit per shingle.

    Shared shingles cancel out, so the bitmaps' Hamming distance is a lower bound on the size of the
    symmetric difference (Sandes, Teodoro and Melo, 2020). This prunes most non-matching pairs.
    """
    num_bits = 64 * int(words)
    flip_counts = (
        np.bincount((shingles % num_bits).view(np.int64), minlength=num_bits)
        for shingles in shingle_sets
    )
    return np.stack([np.packbits(counts & 1) for counts in flip_counts]).view(np.uint64)
