"""Ragged arrays backed by flat NumPy arrays, and rolling hashes over their rows."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Base for all polynomial hashes. It is odd, so it is invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Build an array whose row ``i`` contains ``lengths[i]`` consecutive integers starting at ``starts[i]``."""
        ends = np.cumsum(lengths, dtype=np.int64)
        values = np.repeat(starts + lengths - ends, lengths)
        values += np.arange(len(values))
        return cls.of_lengths(values, lengths)

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: str) -> Self:
        """Deserialize an Arrow binary column. Inverse of :meth:`to_binary`."""
        column = column.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data[bounds[0] : bounds[-1]], dtype),
            (bounds - bounds[0]) // itemsize,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def holding(self, values: np.ndarray) -> Self:
        """Return an array with the same row lengths and the given values."""
        return RaggedArray(values, self.offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> Self:
        starts = self.offsets.take(row_indices)
        value_indices = RaggedArray.of_ranges(
            starts, self.offsets[1:].take(row_indices) - starts
        )
        return value_indices.holding(self.values.take(value_indices.values))

    def followed_by(self, other: Self) -> Self:
        offsets = np.concatenate([self.offsets, self.offsets[-1] + other.offsets[1:]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def expand(self, lookup_table: Self) -> Self:
        """Replace each value with the contents of the ``lookup_table`` row at that index."""
        gathered = lookup_table.take(self.values)
        return RaggedArray(gathered.values, gathered.offsets[self.offsets])

    def ended_by(self, value: int) -> Self:
        """Append ``value`` to every row."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row as a double. Rounding error does not depend on the other rows."""
        return np.bincount(self.owners, self.values, len(self)).astype(np.float64)

    def window_starts(self, window_size: int) -> Self:
        """Return, for each row, the indices into ``values`` where its full sliding windows start."""
        return RaggedArray.of_ranges(
            self.offsets[:-1], np.maximum(self.lengths - window_size + 1, 0)
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        """Serialize each row as binary, which Spark transfers much faster than a numeric array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values.ravel()),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur in ``sorted_values``."""
    if not len(sorted_values):
        return np.zeros(values.shape, bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def cumulative_count(keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of earlier elements with the same key."""
    order = np.argsort(keys, kind="stable")
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.arange(len(keys)) - np.searchsorted(keys[order], keys[order])
    return counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, so every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_BASE)
    return values ^ (values >> np.uint64(32))


def rolling_hashes(rows: RaggedArray, window_size: int) -> RaggedArray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values within a row, in order."""
    num_windows = max(len(rows.values) - window_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(HASH_BASE)
        hashes += rows.values[offset : offset + num_windows]
    starts = rows.window_starts(window_size)
    return starts.holding(mix64(hashes[starts.values]))
