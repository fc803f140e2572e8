"""Compute shingle sets and their tensored MinHash keys for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from eventlens.llm import arrays

PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Texts are near duplicates if their word shingles' Jaccard similarity reaches ``percent``.

    An LSH table key combines two half keys of ``hashes_per_half`` minhashes, one from each of two collections.
    Collections of ``m`` half keys yield ``m * m`` tables, so the number of minhashes grows with the square root of the
    table count. ``m`` is chosen so that a pair at the threshold shares no key with probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    hashes_per_half: int = 4
    miss_rate: float = 1e-4

    def __post_init__(self):
        if not (
            self.shingle_words > 0
            and self.hashes_per_half > 0
            and 0 < self.percent <= 100
        ):
            raise ValueError(f"Not a usable similarity: {self}")

    @property
    def collection_size(self) -> int:
        half_mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 2, half_mismatch_prob))
            if half_mismatch_prob
            else 1
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(arrays.find_sorted(left, right) >= 0)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with fewer than ``size`` words yields one shingle, or none if it has no words.
    """
    words = arrays.Words.of(texts, arrays.NOT_SPACE)
    word_hashes = words.hashes()
    word_counts = words.counts
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    ends = np.repeat(words.offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        next_hashes = word_hashes.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )
        shingles = arrays.extend_hashes(shingles, next_hashes)
    return [
        arrays.distinct(text_shingles)
        for text_shingles in np.split(
            shingles, arrays.counts_to_offsets(shingle_counts)[1:-1]
        )
    ]


def compute_half_keys(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> pa.ListArray:
    """Compute each set's half keys: the first collection followed by the second. Empty sets have no keys."""
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = arrays.counts_to_offsets(sizes)[:-1][sizes > 0]
    half_keys = np.zeros((2 * similarity.collection_size, len(starts)), np.uint64)
    seeds = np.arange(
        1, len(half_keys) * similarity.hashes_per_half + 1, dtype=np.uint64
    )
    # Shingle hashes are already well mixed, so multiplying by an odd number is an adequate permutation.
    multipliers = arrays.extend_hashes(seeds, seeds).astype(np.uint32) | 1
    for hash_index, multiplier in enumerate(multipliers):
        key_index = hash_index // similarity.hashes_per_half
        half_keys[key_index] = arrays.extend_hashes(
            half_keys[key_index], np.minimum.reduceat(values * multiplier, starts)
        )
    return arrays.list_array(
        (sizes > 0) * len(half_keys), half_keys.T.ravel().view(np.int64)
    )


def compute_parity_bits(sets: list[np.ndarray]) -> pa.ListArray:
    """Compute a parity bitmap for each set, in which every shingle flips one bit.

    Shared shingles cancel out, so the bitmaps' Hamming distance is a lower bound on the number of differing shingles.
    """
    width = 64 * PARITY_WORDS
    bits = [
        np.bincount((shingles % width).astype(np.int64), minlength=width) % 2 == 1
        for shingles in sets
    ]
    return arrays.list_array(
        np.full(len(sets), PARITY_WORDS), np.packbits(bits).view(np.int64)
    )
