"""Word shingling, Jaccard similarity, and min-max hash signatures (Ji et al., 2013)."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from callgauge.llm.arrays import hash_pairs, hash_strings, mix64, sorted_distinct
from callgauge.llm.words import ngrams, split_words

# Permute shingles in batches so the intermediate products fit in one core's CPU cache.
_SHINGLES_PER_BATCH = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's ``shingle_size``-word shingles.

    Only ASCII letters are lowercased. A text shorter than ``shingle_size`` words produces one
    shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.distinct)[words.codes]
    shingles, shingle_rows = ngrams(hashes, words.rows, shingle_size)
    row_indices = np.arange(len(texts) + 1)
    word_bounds = np.searchsorted(words.rows, row_indices).tolist()
    shingle_bounds = np.searchsorted(shingle_rows, row_indices).tolist()
    for row in range(len(texts)):
        word_slice = slice(word_bounds[row], word_bounds[row + 1])
        if 0 < word_slice.stop - word_slice.start < shingle_size:
            yield ngrams(
                hashes[word_slice],
                words.rows[word_slice],
                word_slice.stop - word_slice.start,
            )[0]
        else:
            yield sorted_distinct(
                shingles[shingle_bounds[row] : shingle_bounds[row + 1]]
            )


@dataclass(frozen=True)
class MinMaxHash:
    """Compute LSH signatures of ``bands * rows`` values using half as many permutations.

    Under a permutation, the probability that two sets have the same minimum equals their Jaccard
    similarity, and the same holds for the maximum. Half of the bands contain minima and half
    maxima, so values within a band are independent. With the defaults, the false negative rate (no
    matching band) is 3e-6 at similarity 0.8 and 7e-9 at similarity 0.85.
    """

    bands: int = 32
    rows: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.bands < 2 or self.bands % 2 or self.rows < 1:
            raise ValueError("bands must be even, and bands and rows positive")

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: the per-permutation minima followed by the maxima."""
        n_permutations = self.bands * self.rows // 2
        # Multiplication by an odd number is a permutation of the 32-bit integers.
        random_values = mix64(
            np.arange(n_permutations, dtype=np.uint64)
            + np.uint64(self.seed * n_permutations)
        )
        multipliers = (random_values.astype(np.uint32) | 1)[:, None]
        min_hashes = np.full((len(sets), n_permutations), 0xFFFFFFFF, np.uint32)
        max_hashes = np.zeros_like(min_hashes)
        for shingles, minima, maxima in zip(sets, min_hashes, max_hashes):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = multipliers * shingles[
                    start : start + _SHINGLES_PER_BATCH
                ].astype(np.uint32)
                np.minimum(minima, permuted.min(axis=1), out=minima)
                np.maximum(maxima, permuted.max(axis=1), out=maxima)
        return np.hstack([min_hashes, max_hashes])

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row of LSH bucket keys per set, hashing each band's index and values."""
        values = (
            self.signatures(sets)
            .astype(np.uint64)
            .reshape(len(sets), self.bands, self.rows)
        )
        keys = np.tile(mix64(np.arange(self.bands, dtype=np.uint64)), (len(sets), 1))
        for row in range(self.rows):
            keys = hash_pairs(keys, values[:, :, row])
        return keys.view(np.int64)


@dataclass(frozen=True)
class JaccardSimilarityConfig:
    """Jaccard ``threshold``, shingle size in words, and hashing used to match similar texts."""

    threshold: float = 0.8
    shingle_words: int = 5
    hashing: MinMaxHash = MinMaxHash()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError("expected 0 < threshold <= 1 and a positive shingle_words")

    def reached(
        self, intersection_size: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        union_size = left_size.cast("bigint") + right_size - intersection_size
        return (
            intersection_size.cast("bigint") * ratio.denominator
            >= union_size * ratio.numerator
        )
