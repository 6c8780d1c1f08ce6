"""Memoization of expensive per-word computations."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Larger slices contain more duplicates of each word.
SLICE_BYTES = 4 * 1024**2
MAX_BYTES = 40 * 1024**2


class ArrowCache:
    """Caches results in two Arrow arrays, using far less memory than a dict.

    Intended to be part of a broadcast variable, which a Python worker reuses across tasks. Once the
    cache exceeds ``max_bytes``, it evicts everything except the words from the latest call.
    """

    def __init__(self, max_bytes: int = MAX_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words: pa.Array | None = None
        self._results: pa.Array | None = None

    def map(self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        """Return ``compute(words)``, computing only the cache misses. ``words`` must be distinct."""
        if self._words is None:
            self._words, self._results = words, compute(words)
            return self._results
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))

        uncached_words = words.take(misses)
        self._results = pa.concat_arrays([self._results, compute(uncached_words)])
        self._words = pa.concat_arrays([self._words, uncached_words])
        results = self._results.take(cache_indices[:-1])
        if self._words.nbytes + self._results.nbytes > self._max_bytes:
            self._words, self._results = words, results
        return results
