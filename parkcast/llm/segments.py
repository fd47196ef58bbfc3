"""Builds shingle sets and partitions them into segments for the Jaccard similarity join.

The Hamming distance (symmetric difference size) between two matching sets is at most the
`max_distance` of either. Sets in a size band hash their shingles into the same number of segments,
which exceeds that distance. By the pigeonhole principle, matching sets are identical in some
segments and differ by at most one shingle in more of them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parkcast.llm.words import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    distinct,
    mix64,
    not_space,
)

_BAND_GROWTH = 1.5
# Allocate extra segments so that even a band's largest sets can skip empty and frequent ones.
_SEGMENT_COUNT_FACTOR = 1.15


@dataclass(frozen=True)
class SimilarityCriterion:
    """Texts match if their `words`-word shingle sets have at least `percent` Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )

    def links(self, size_sums, distances):
        """Return whether sets match, given the sum of their sizes and their Hamming distance."""
        return 100 * (size_sums - distances) >= self.percent * (size_sums + distances)

    def bands(self, size: int) -> Iterator[tuple[int, int, int]]:
        """Yield (band, num_segments, max_distance) where this set size can have an inexact match.

        A pair is compared in the band of its smaller set. A band is identified by its maximum size.
        """
        band_min = 1
        while band_min <= size:
            band_max = int(band_min * _BAND_GROWTH)
            if 100 * band_max >= self.percent * size:
                max_distance = self._reach(
                    size, self._largest_partner(size) if size <= band_max else band_max
                )
                band_max_distance = self._reach(
                    band_max, self._largest_partner(band_max)
                )
                if max_distance:
                    yield band_max, math.ceil(
                        _SEGMENT_COUNT_FACTOR * (band_max_distance + 1)
                    ), max_distance
            band_min = band_max + 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes.

        A text with too few words for a full shingle gets a single hash, or none if it has no words.
        """
        words = TokenizedTexts(texts, not_space)
        padding = self.words - 1
        starts = words.firsts + padding * np.arange(len(words.firsts))
        padded_hashes = np.zeros(starts[-1] + padding, np.uint64)
        padded_hashes[np.arange(words.firsts[-1]) + padding * words.rows()] = (
            words.hashes()
        )
        shingles = np.zeros(starts[-1], np.uint64)
        for offset in range(self.words):
            shingles = (
                shingles * HASH_MULTIPLIER
                + padded_hashes[offset : offset + len(shingles)]
            )
        shingles = mix64(shingles)
        ends = starts[:-1] + np.maximum(
            words.counts - padding, np.minimum(words.counts, 1)
        )
        return [distinct(shingles[start:end]) for start, end in zip(starts, ends)]

    def _largest_partner(self, size: int) -> int:
        return 100 * size // self.percent

    def _reach(self, size: int, other_size: int) -> int:
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)


def assign_segments(shingles: np.ndarray, num_segments: int) -> np.ndarray:
    """Return the segment index of each shingle. Segments are equal-width hash ranges."""
    return ((shingles >> 32) * np.uint64(num_segments) >> 32).astype(np.intp)


def segment_keys(
    shingles: np.ndarray, band: int, num_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash key for each segment's shingles, and a mask of the non-empty segments.

    A key is the sum of its shingles and a salt, so a shingle can be removed by subtracting it.
    """
    salts = mix64(np.arange(num_segments, dtype=np.uint64) + np.uint64(band << 32))
    keys = salts.copy()
    np.add.at(keys, assign_segments(shingles, num_segments), shingles)
    return keys, keys != salts
