"""Minimal perfect hashing of byte strings using hash-and-displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimspark.llm.ragged import RaggedArray
from claimspark.llm.words import hash_slices, mix64


class PerfectHash:
    """Maps each of n distinct keys to a unique slot from 0 to n - 1.

    Keys are hashed into buckets averaging two keys. In descending size order, each bucket is
    assigned the first seed that maps its keys to free slots. A single-key bucket stores the bitwise
    complement of its slot instead.
    """

    def __init__(self, keys: pa.BinaryArray) -> None:
        hashes = _hash(keys)
        if not len(keys) or len(np.unique(hashes)) < len(keys):
            raise ValueError("a perfect hash needs at least one key, and distinct ones")
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // 2 + 1, np.int32)
        bucket_ids = self._bucket(hashes)
        sizes = np.bincount(bucket_ids, minlength=len(self._seeds))
        buckets = RaggedArray.of_sizes(hashes[np.argsort(bucket_ids)], sizes)

        occupied = np.zeros(len(keys), bool)
        for size in range(sizes.max(), 1, -1):
            pending = np.flatnonzero(sizes == size)
            for seed in count(1):
                if not len(pending):
                    break
                slots = self._scatter(buckets.take(pending).values, seed).reshape(
                    -1, size
                )
                has_collision = np.bincount(slots.ravel(), minlength=len(keys)) > 1
                can_place = ~(occupied[slots] | has_collision[slots]).any(axis=1)
                occupied[slots[can_place]] = True
                self._seeds[pending[can_place]] = seed
                pending = pending[~can_place]
        self._seeds[sizes == 1] = ~np.flatnonzero(~occupied)

        self._positions = np.argsort(self.slots(keys)).astype(np.int32)
        self._keys = keys.take(self._positions)

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return each string's only candidate slot, without checking that it is a key."""
        hashes = _hash(strings)
        seeds = self._seeds[self._bucket(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._scatter(hashes, seeds.astype(np.uint64))
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's key index, or -1 if absent. Matches are verified byte for byte."""
        slots = self.slots(strings)
        return np.where(
            pc.equal(self._keys.take(slots), strings), self._positions[slots], -1
        )

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _scatter(self, hashes: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
        return (mix64(hashes + seeds) % self._size).astype(np.int64)


def _hash(strings: pa.Array) -> np.ndarray:
    data = RaggedArray.of_bytes(strings)
    return hash_slices(data.values, data.offsets[:-1], data.offsets[1:])
