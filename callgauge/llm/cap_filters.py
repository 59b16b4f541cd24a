"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

Each filter is a direction, and a unit vector passes it if their inner product meets a threshold.
Similar vectors tend to pass the same filters. A code's directions are the Cartesian product of
three random codebooks, so the few matches among millions of filters can be enumerated from three
short lists of inner products.
"""

import math
from functools import lru_cache

import numpy as np

from callgauge.llm.arrays import lengths_to_offsets, parent_indices, element_positions

_NUM_CODEBOOKS = 3
# Lower-dimensional vectors are embedded in this dimension so that codewords are well spread.
_MIN_DIMENSION = 48
_FILTERS_PER_CODE = 1
# Probability that a vector collides with an unrelated vector in a filter that it passes.
_RANDOM_COLLISION_RATE = 0.05
_CALIBRATION_PAIRS = 2000
# Inner products are computed in batches of this size to fit in a core's CPU cache.
_PRODUCTS_PER_BATCH = 1 << 18


def choose_codebook_size(vector_count: int) -> int:
    """Choose a codebook size that leaves most filters empty; grows as the count's cube root."""
    num_filters = vector_count * _FILTERS_PER_CODE / _RANDOM_COLLISION_RATE
    return max(math.ceil(num_filters ** (1 / _NUM_CODEBOOKS)), 32)


class CapFilters:
    """Filters calibrated to find pairs at similarity ``cosine`` with recall ``1 - miss_rate``.

    Each code applies its own random rotation, so a pair's collision probability depends only on
    its angle. The threshold and number of codes are therefore calibrated on random pairs and hold
    for any dataset, regardless of size. More similar pairs have a much lower miss rate.
    """

    def __init__(
        self, dimension: int, book_size: int, cosine: float, miss_rate: float, seed: int
    ):
        rng = np.random.default_rng([seed, dimension])
        self._book_size = book_size
        sub_dim = -(-max(dimension, _MIN_DIMENSION) // _NUM_CODEBOOKS)
        codebooks = _normalize(
            rng.normal(size=(_NUM_CODEBOOKS, book_size, sub_dim))
        ) / math.sqrt(_NUM_CODEBOOKS)
        self._books = codebooks.astype(np.float32)

        anchors, tangents = _normalize(
            rng.normal(size=(2, _CALIBRATION_PAIRS, _NUM_CODEBOOKS * sub_dim))
        )
        tangents = _normalize(
            tangents - anchors * np.sum(anchors * tangents, axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * tangents
        self.bound = self._bound_for(anchors)
        matches = [set(zip(*self.decode(vectors))) for vectors in (anchors, neighbours)]
        recall = len({row for row, _ in matches[0] & matches[1]}) / (
            _CALIBRATION_PAIRS + 1
        )
        if not recall:
            raise ValueError(f"cosine {cosine} is too low to be found by filters")
        num_codes = math.ceil(math.log(miss_rate) / math.log(1 - recall))
        rotations = np.linalg.qr(
            rng.normal(size=(num_codes, _NUM_CODEBOOKS * sub_dim, dimension))
        ).Q
        self._rotations = rotations.astype(np.float32)

    def filters(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and matching filter IDs across all codes.

        Single precision is sufficient because filters only generate candidate pairs.
        """
        column_vectors = np.ascontiguousarray(unit_vectors.T, np.float32)
        rows, filter_ids = [], []
        for code_index, rotation in enumerate(self._rotations):
            rotated = rotation @ column_vectors
            candidate_rows = np.flatnonzero(self._best_products(rotated) >= self.bound)
            match_indices, codewords = self.decode(rotated.T[candidate_rows])
            rows.append(candidate_rows[match_indices])
            filter_ids.append(code_index * self._book_size**_NUM_CODEBOOKS + codewords)
        return np.concatenate(rows), np.concatenate(filter_ids)

    def products(self, rotated: np.ndarray) -> np.ndarray:
        """Compute subvector-codeword inner products, indexed by (codebook, vector, codeword)."""
        subvectors = rotated.reshape(
            -1, _NUM_CODEBOOKS, self._books.shape[2]
        ).transpose(1, 0, 2)
        return subvectors @ self._books.transpose(0, 2, 1)

    def decode(self, rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, codeword) pairs whose inner product meets the threshold."""
        return _list_decode(self.products(rotated), self.bound)[:2]

    def _best_products(self, column_vectors: np.ndarray) -> np.ndarray:
        """Return each column's maximum codeword inner product; most are below the threshold."""
        subvectors = column_vectors.reshape(_NUM_CODEBOOKS, -1, column_vectors.shape[1])
        batch_size = max(_PRODUCTS_PER_BATCH // (_NUM_CODEBOOKS * self._book_size), 1)
        batches = np.split(
            subvectors, range(batch_size, column_vectors.shape[1], batch_size), axis=2
        )
        return np.concatenate(
            [(self._books @ batch).max(axis=1).sum(axis=0) for batch in batches]
        )

    def _bound_for(self, rotated: np.ndarray) -> float:
        """Find the threshold at which the vectors pass the target number of filters on average."""
        products = self.products(rotated)
        target_matches = _FILTERS_PER_CODE * len(rotated)
        threshold = np.median(products.max(axis=2).sum(axis=0))
        while len(scores := _list_decode(products, threshold)[2]) < target_matches:
            threshold *= 0.99
        return float(np.sort(scores)[-target_matches])


@lru_cache(maxsize=8)
def cap_filters(
    dimension: int, book_size: int, cosine: float, miss_rate: float, seed: int
) -> CapFilters:
    """Return cached filters. They are deterministic given a seed, so each worker builds its own."""
    return CapFilters(dimension, book_size, cosine, miss_rate, seed)


def _list_decode(
    products: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, codewords and scores of all combinations scoring at least ``threshold``.

    A combination takes one entry per codebook, and its score is the sum of their inner products.
    Partial combinations are pruned when the best remaining entries cannot reach the threshold.
    """
    _, num_rows, book_size = products.shape
    max_scores = np.take_along_axis(
        products, products.argmax(axis=2, keepdims=True), axis=2
    )[..., 0]
    max_slack = max_scores.sum(axis=0) - threshold
    rows = np.arange(num_rows)
    codewords = np.zeros(num_rows, np.int64)
    slack = max_slack
    for book_scores, book_max in zip(products, max_scores):
        candidates = np.flatnonzero(book_scores >= (book_max - max_slack)[:, None])
        candidate_rows, candidate_entries = np.divmod(candidates, book_size)
        counts_per_row = np.bincount(candidate_rows, minlength=num_rows)
        starts = lengths_to_offsets(counts_per_row)[rows]
        counts = counts_per_row[rows]
        parents = parent_indices(counts)
        rows = rows[parents]
        entries = candidate_entries[starts[parents] + element_positions(counts)]
        codewords = codewords[parents] * book_size + entries
        slack = slack[parents] - (book_max[rows] - book_scores[rows, entries])
        rows = rows[slack >= 0]
        codewords = codewords[slack >= 0]
        slack = slack[slack >= 0]
    return rows, codewords, threshold + slack


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
