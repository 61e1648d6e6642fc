"""A bounded cache from words to arrays, with vectorised batch lookups.

Most words in a corpus are repeats. A ``dict`` would cost one Python call per word and use
several times as much memory.
"""

from collections.abc import Callable

import numpy as np

from kerbwatch.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    concat_ranges,
)
from kerbwatch.llm.kernels.words import Spans

_VALUES_PER_ENTRY = 6
_OVERLONG_SENTINEL = np.iinfo(np.uint64).max


class SpanCache:
    """Caches ``compute_fn`` results for up to ``2 ** bits`` spans, evicting everything when full.

    ``compute_fn`` takes a list of byte strings and returns their concatenated values and the value
    count for each. Spans are compared by content, so results never depend on the cache state.
    """

    def __init__(
        self,
        compute_fn: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
        dtype: np.dtype | type,
        bits: int = 21,
    ) -> None:
        self._compute = compute_fn
        self._capacity = 1 << bits
        self._step = min(self._capacity // 4, 1 << 15)
        self._shift = 63 - bits
        self._slots = np.zeros(2 * self._capacity, np.int32)
        self._keys = np.zeros((self._capacity, 3), np.uint64)
        self._bounds = np.zeros(self._capacity + 1, np.uint32)
        self._values = np.zeros(_VALUES_PER_ENTRY * self._capacity, dtype)
        self._size = 1  # Entry 0 is reserved to mark empty slots.

    def lookup(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for ``spans`` and the per-text offsets into them."""
        values = [self._values[:0]]
        counts = [np.zeros(0, np.int64)]
        for batch_start in range(0, len(spans), self._step):
            entries = self._entries(spans, batch_start)
            starts = self._bounds.take(entries).astype(np.int64)
            counts.append(self._bounds[1:].take(entries) - starts)
            values.append(self._values.take(concat_ranges(starts, counts[-1])))
        return (
            np.concatenate(values),
            lengths_to_offsets(np.concatenate(counts))[spans.bounds],
        )

    def _entries(self, spans: Spans, batch_start: int) -> np.ndarray:
        values_nearly_full = (
            self._bounds[self._size] > (_VALUES_PER_ENTRY - 0.5) * self._capacity
        )
        if values_nearly_full or self._size + self._step > self._capacity:
            self._forget()
        keys, overlong = spans.packed(slice(batch_start, batch_start + self._step))
        # Spans too long to pack cannot be compared, so give them unique keys to force a miss.
        keys[overlong, 0] = self._size + np.arange(len(overlong))
        keys[overlong, 2] = _OVERLONG_SENTINEL
        first_new_entry = self._size
        try:
            entries, misses = self._probe(keys)
            if len(misses):
                self._store(
                    first_new_entry, *self._compute(spans.take(batch_start + misses))
                )
        except BaseException:
            self._forget()
            raise
        return entries

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find or insert keys by linear probing; return entries and misses (in insertion order)."""
        hashes = (
            keys[:, 0]
            ^ (keys[:, 0] >> 29)
            ^ (keys[:, 1] * GOLDEN_RATIO_64)
            ^ keys[:, 2]
        ) * GOLDEN_RATIO_64
        slots = (hashes >> self._shift).view(np.int64)
        entries = np.empty(len(keys), np.int64)
        pending = np.arange(len(keys))
        misses = []
        while len(pending):
            candidates = self._slots.take(slots)
            empty = np.flatnonzero(candidates == 0)
            new_slots, first_indices = np.unique(slots[empty], return_index=True)
            inserted = empty[first_indices]
            new_size = self._size + len(new_slots)
            self._slots[new_slots] = np.arange(self._size, new_size)
            self._keys[self._size : new_size] = keys[inserted]
            self._size = new_size
            misses.append(pending[inserted])

            candidates[empty] = self._slots[slots[empty]]
            entries[pending] = candidates
            key_diff = self._keys.take(candidates, axis=0) ^ keys
            collisions = np.flatnonzero(
                (key_diff[:, 0] | key_diff[:, 1] | key_diff[:, 2]) != 0
            )
            pending = pending[collisions]
            keys = keys[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries, np.concatenate(misses)

    def _store(self, first_entry: int, values: np.ndarray, counts: np.ndarray) -> None:
        offsets = int(self._bounds[first_entry]) + lengths_to_offsets(counts)
        if offsets[-1] > len(self._values):
            self._values = np.resize(self._values, offsets[-1])
        self._values[offsets[0] : offsets[-1]] = values
        self._bounds[first_entry : self._size + 1] = offsets

    def _forget(self) -> None:
        self._slots[:] = 0
        self._size = 1
