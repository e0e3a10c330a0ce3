"""Word shingling and MinHash signatures using one-permutation hashing."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Odd multipliers of the SplitMix64 generator.
WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
HALF_HASH_BITS = np.uint64(32)


def compute_shingle_set(text: bytes | None, words_per_shingle: int) -> np.ndarray:
    """Return the distinct shingles of UTF-8 text as sorted 64-bit hashes.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than ``words_per_shingle``
    words produces a single shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, (text or b"").lower().split()), np.uint64
    )
    if not len(word_hashes):
        return word_hashes
    width = min(words_per_shingle, len(word_hashes))
    n_shingles = len(word_hashes) - width + 1
    hashes = np.zeros(n_shingles, np.uint64)
    for offset in range(width):
        hashes += word_hashes[offset : offset + n_shingles]
        hashes *= WORD_HASH_MULTIPLIER
    hashes ^= hashes >> HALF_HASH_BITS
    hashes *= HASH_MIX_MULTIPLIER
    hashes.sort()
    return hashes[_run_start_mask(hashes)]


class OnePermutationHasher:
    """Single-pass MinHash with optimal densification (Shrivastava, 2017).

    The hash range is split into bins, and each bin keeps its minimum hash. An empty bin probes the others in its own
    random order and copies the value of the first non-empty one. Two sets then match in any given bin with
    probability equal to their Jaccard similarity.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._bins = np.arange(bands * rows_per_band)
        priorities = rng.random((len(self._bins), len(self._bins)))
        np.fill_diagonal(priorities, -1)
        self._visits = priorities.argsort(axis=0)
        self._visited_at = self._visits.argsort(axis=0).astype(np.uint16)
        self._band_weights = rng.integers(
            0, 2**64, (bands, rows_per_band), np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one hash per bin. ``shingles`` must be non-empty and sorted ascending."""
        bins = (
            (shingles >> HALF_HASH_BITS) * np.uint64(len(self._bins)) >> HALF_HASH_BITS
        ).view(np.int64)
        is_bin_min = _run_start_mask(bins)
        filled_bins = bins[is_bin_min]
        min_hashes = np.empty(len(self._bins), np.uint64)
        min_hashes[filled_bins] = shingles[is_bin_min]
        first_hit = self._visited_at[filled_bins].min(axis=0)
        return min_hashes[self._visits[first_hit, self._bins]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array if there are no shingles."""
        if not len(shingles):
            return shingles
        return (
            self.signature(shingles).reshape(self._band_weights.shape)
            * self._band_weights
        ).sum(axis=1)


def _run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return is_run_start
