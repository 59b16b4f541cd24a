"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callgauge.llm.arrays import hash_strings, mix64


class PerfectHash:
    """Maps ``n`` distinct keys to exactly ``n`` slots, with no collisions and single-probe lookups.

    Keys are hashed into buckets. A multi-key bucket stores the displacement that maps all its keys
    to free slots; a single-key bucket stores a remaining free slot, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        self._size = len(keys)
        if not self._size or len(keys.unique()) < self._size:
            raise ValueError("the keys must be distinct, and there must be some")
        self._seed = next(
            s for s in count() if len(np.unique(hash_strings(keys, s))) == self._size
        )
        hashes = hash_strings(keys, self._seed)
        self._displacements = self._displace(hashes)
        self._positions = np.argsort(self._slots(hashes))
        self._keys = keys.take(self._positions)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's index in the original key array, or -1 if it is not a key."""
        slots = self._slots(hash_strings(strings, self._seed))
        is_key = pc.equal(self._keys.take(slots), strings).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_key, self._positions[slots], -1)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self._size)).view(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        displacements = self._displacements[self._buckets(hashes)]
        displaced_slots = self._buckets(mix64(hashes + displacements.view(np.uint64)))
        return np.where(displacements < 0, ~displacements, displaced_slots)

    def _displace(self, hashes: np.ndarray) -> np.ndarray:
        """Compute displacements, largest buckets first, vectorized over buckets of equal size."""
        buckets = self._buckets(hashes)
        by_bucket = np.argsort(buckets)
        sizes = np.bincount(buckets)[buckets[by_bucket]]
        displacements = np.zeros(self._size, np.int64)
        occupied = np.zeros(self._size, bool)
        for size in range(sizes.max(), 1, -1):
            pending = by_bucket[sizes == size].reshape(-1, size)
            displacement = 0
            while len(pending):
                slots = self._buckets(mix64(hashes[pending] + np.uint64(displacement)))
                slot_counts = (
                    np.bincount(slots.ravel(), minlength=self._size) + occupied
                )
                collision_free = (slot_counts[slots] == 1).all(axis=1)
                occupied[slots[collision_free]] = True
                displacements[buckets[pending[collision_free, 0]]] = displacement
                pending = pending[~collision_free]
                displacement = displacement + 1
        displacements[buckets[by_bucket[sizes == 1]]] = ~np.flatnonzero(~occupied)
        return displacements
