"""Minimal perfect hashing using hash-and-displace (Belazzougui et al. 2009), with vectorized lookups."""

from itertools import count

import numpy as np

from tagloom.llm.texts import mix64


class PerfectHash:
    """Maps ``n`` distinct, well-mixed 64-bit keys to unique slots 0 to ``n - 1``. Unknown keys get arbitrary slots."""

    def __init__(self, keys: np.ndarray):
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must all differ")
        # A bucket's pilot is the seed that hashes its keys to free slots. Single-key buckets store ~slot instead.
        self._pilots = np.zeros(len(keys), np.int32)
        buckets = self._buckets(keys)
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(len(keys), bool)
        for size in range(bucket_sizes.max(), 1, -1):
            self._displace(keys[bucket_sizes == size], is_free)
        self._pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        pilots = self._pilots[self._buckets(keys)]
        return np.where(
            pilots < 0, ~pilots, self._buckets(mix64(keys + pilots.astype(np.uint64)))
        )

    def _buckets(self, keys: np.ndarray) -> np.ndarray:
        return (keys % len(self._pilots)).astype(np.intp)

    def _displace(self, keys: np.ndarray, is_free: np.ndarray) -> None:
        """Assign each bucket of ``keys`` the first seed that maps all its keys to free slots without collisions."""
        for seed in count():
            if not len(keys):
                return
            buckets = self._buckets(keys)
            self._pilots[buckets] = seed
            slots = self.slots(keys)
            _, slot_indices, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            needs_retry = np.isin(
                buckets, buckets[~is_free[slots] | (slot_counts[slot_indices] > 1)]
            )
            is_free[slots[~needs_retry]] = False
            keys = keys[needs_retry]
