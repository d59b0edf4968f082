"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho, Dietzfelbinger, 2009)."""

import numpy as np

from platemap.llm.arrays import mix64


class PerfectHash:
    """Single-probe lookup of n distinct 64-bit keys in a table with exactly n slots.

    Keys are hashed into buckets. A multi-key bucket stores a seed that hashes all its keys to free
    slots. A single-key bucket stores the bitwise complement of its slot index.
    """

    def __init__(self, keys: np.ndarray) -> None:
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        self._size = max(len(keys), 1)
        self._seeds = np.zeros(self._size, np.int32)
        self._key_in = np.full(self._size, -1, np.int32)
        buckets = self._scatter(keys, 0)
        bucket_sizes = np.bincount(buckets)[buckets]
        for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
            self._displace(keys, buckets, np.flatnonzero(bucket_sizes == bucket_size))
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in < 0)[: len(singletons)]
        self._seeds[buckets[singletons]], self._key_in[free_slots] = (
            ~free_slots,
            singletons,
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original keys. Unknown keys get an arbitrary index."""
        seeds = self._seeds[self._scatter(keys, 0)]
        return self._key_in[np.where(seeds < 0, ~seeds, self._scatter(keys, seeds))]

    def _displace(
        self, keys: np.ndarray, buckets: np.ndarray, pending: np.ndarray
    ) -> None:
        """Increment bucket seeds until all ``pending`` keys are placed without collisions."""
        while len(pending):
            self._seeds[buckets[pending]] += 1
            slots = self._scatter(keys[pending], self._seeds[buckets[pending]])
            collisions = (self._key_in[slots] >= 0) | (np.bincount(slots)[slots] > 1)
            failed = np.isin(buckets[pending], buckets[pending[collisions]])
            self._key_in[slots[~failed]] = pending[~failed]
            pending = pending[failed]

    def _scatter(self, keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        hashes = mix64(keys ^ (np.asarray(seeds).astype(np.uint64) << 52))
        return ((hashes >> 32) * self._size >> 32).view(np.int64)
