"""Per-worker cache of token ids by word, backed by fixed-size arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from offerlens.llm.tasks import sizes_to_bounds, flatten, concat_ranges, unflatten

# A key is the zero-padded word with its length in the last byte. Longer words are not cached.
_KEY_BYTES = 24
# Each row of multipliers hashes a key to one of its candidate slots.
_MULTIPLIERS = (
    np.random.SeedSequence(1).generate_state(9, np.uint64) | np.uint64(1)
).reshape(3, _KEY_BYTES // 8)
_VALUE_BYTES_PER_SLOT = 18
# Clear the cache after this many misses per slot, so that it adapts when the input language changes.
_MISSES_PER_SLOT = 8


class WordCache:
    """A hash table from short binary words to binary values. The default size takes about 60 MB.

    Collisions never evict an entry, since frequent words tend to be inserted first.
    """

    def __init__(self, n_slots: int = 1_250_000):
        self._keys = np.zeros((n_slots, _KEY_BYTES // 8), np.uint64)
        self._places = np.zeros((n_slots, 2), np.int32)
        self._values = np.zeros(n_slots * _VALUE_BYTES_PER_SLOT, np.uint8)
        self._n_bytes = self._n_misses = 0

    def values_of(
        self, words: pa.BinaryArray, compute: Callable[[pa.BinaryArray], pa.BinaryArray]
    ) -> pa.BinaryArray:
        """Return each word's value, computing cache misses in one batch. Words must be distinct and non-empty."""
        keys, is_cacheable = _build_cache_keys(words)
        slots, is_hit = self._find(keys, np.flatnonzero(is_cacheable))
        starts, sizes = self._places[slots[is_hit]].T
        cached = unflatten(
            self._values.take(concat_ranges(starts, sizes)), sizes_to_bounds(sizes)
        )
        computed = compute(words.filter(~is_hit))
        self._store(keys[~is_hit], slots[~is_hit], computed)
        return interleave(is_hit, cached, computed)

    def _find(
        self, keys: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Probe the keys at ``rows``. Return each key's matching or free slot (-1 if neither) and a hit mask."""
        slots = np.full(len(keys), -1)
        is_hit = np.zeros(len(keys), bool)
        for multipliers in _MULTIPLIERS:
            lookup_keys = keys.take(rows, axis=0)
            probe_slots = (
                (lookup_keys @ multipliers >> 32) * len(self._keys) >> 32
            ).astype(np.int64)
            stored_keys = self._keys.take(probe_slots, axis=0)
            is_hit[rows] = np.logical_and.reduce(list(stored_keys.T == lookup_keys.T))
            is_resolved = is_hit[rows] | (stored_keys[:, -1] == 0)
            slots[rows[is_resolved]] = probe_slots[is_resolved]
            rows = rows[~is_resolved]
        return slots, is_hit

    def _store(
        self, keys: np.ndarray, slots: np.ndarray, values: pa.BinaryArray
    ) -> None:
        self._n_misses += len(keys)
        free_slots, rows = np.unique(slots, return_index=True)
        free_slots, rows = free_slots[free_slots >= 0], rows[free_slots >= 0]
        data, bounds = flatten(values.take(rows))
        if self._n_misses > _MISSES_PER_SLOT * len(self._keys):
            self._keys[:] = self._n_bytes = self._n_misses = 0
        elif self._n_bytes + len(data) <= len(self._values):
            self._keys[free_slots] = keys[rows]
            self._places[free_slots] = np.column_stack(
                [self._n_bytes + bounds[:-1], np.diff(bounds)]
            )
            self._values[self._n_bytes : self._n_bytes + len(data)] = data
            self._n_bytes += len(data)


def interleave(is_first: np.ndarray, first: pa.Array, second: pa.Array) -> pa.Array:
    """Merge two arrays in order, taking from ``first`` where the mask is true and from ``second`` elsewhere."""
    indices = (
        np.where(is_first, is_first.cumsum(), len(first) + (~is_first).cumsum()) - 1
    )
    return pa.concat_arrays([first, second]).take(indices)


def _build_cache_keys(words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten(words)
    sizes = np.minimum(np.diff(bounds), _KEY_BYTES).astype(np.uint8)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[bounds[:-1]]
    keys *= np.arange(_KEY_BYTES, dtype=np.uint8) < sizes[:, None]
    keys[:, -1] = sizes
    return keys.view(np.uint64), sizes < _KEY_BYTES
