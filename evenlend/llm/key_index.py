"""Vectorized hash lookups within a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd


class KeyIndex:
    """Maps distinct 64-bit hashes to their array indices.

    The low bits are effectively random, so using them as the slot resolves most lookups in one probe. On a collision,
    the first key takes the slot and the rest fall back to a pandas index, which is also exact but several times slower.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self._mask = 2 ** max(len(keys).bit_length() + 1, 14) - 1

    def places(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the index of each query key in ``keys``, or -1 if it is missing."""
        if not len(self.keys):
            return np.full(len(query_keys), -1)
        slot_table, overflow_keys, overflow_indices = self._tables
        indices = slot_table.take(self._slots(query_keys)).astype(np.int64)
        collisions = np.flatnonzero(
            (self.keys.take(indices) != query_keys) & (indices >= 0)
        )
        indices[collisions] = overflow_indices.take(
            overflow_keys.get_indexer(query_keys.take(collisions))
        )
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(np.int64) & self._mask

    @cached_property
    def _tables(self) -> tuple[np.ndarray, pd.Index, np.ndarray]:
        """Build the slot table and overflow index lazily, so that only the keys are serialized to tasks."""
        slots = self._slots(self.keys)
        indices = np.arange(len(self.keys), dtype=np.int32)
        slot_table = np.full(self._mask + 1, -1, np.int32)
        slot_table[slots[::-1]] = indices[::-1]
        overflow_indices = np.flatnonzero(slot_table.take(slots) != indices)
        return (
            slot_table,
            pd.Index(self.keys.take(overflow_indices)),
            np.append(overflow_indices, -1),
        )
