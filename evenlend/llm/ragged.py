"""Ragged arrays: variable-length sequences stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


class Ragged(NamedTuple):
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets range from 0 to ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Ragged:
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def of_bytes(cls, array: pa.Array, dtype: str = "u1") -> Ragged:
        """View a string or binary array as sequences of ``dtype`` values. The array must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_bytes(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sequence(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the position of each value within its sequence."""
        return concat_ranges(0, self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each sequence."""
        is_nonempty = self.lengths > 0
        nonempty_totals = np.add.reduceat(weights, self.offsets[:-1][is_nonempty])
        totals = np.zeros(len(is_nonempty), nonempty_totals.dtype)
        totals[is_nonempty] = nonempty_totals
        return totals

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter the values with a boolean mask, preserving the number of sequences."""
        return Ragged(self.values[mask], lengths_to_offsets(self.sums(mask)))

    def ended_with(self, value: int) -> Ragged:
        """Return a copy with ``value`` appended to each sequence."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )
