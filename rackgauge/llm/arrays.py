"""NumPy utilities for vectorized kernels over batches of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    sums = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=sums[1:])
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian 64-bit word at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    n_words = (lengths + 7) >> 3
    byte_offsets = concat_ranges(0, n_words) << 3
    remaining_bytes = np.repeat(lengths, n_words) - byte_offsets
    words = sliding_uint64(data)[np.repeat(starts, n_words) + byte_offsets]
    words <<= (np.maximum(8 - remaining_bytes, 0) << 3).view(np.uint64)
    sums = prefix_sums(
        mix64(words + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA), np.uint64
    )
    return np.diff(sums[prefix_sums(n_words)])


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: str = "u1"
    ) -> "Ragged":
        """Read an Arrow binary array as packed ``dtype`` values. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, array: pa.Array, missing: int) -> "Ragged":
        """Read numeric Arrow lists, treating null lists as empty and null values as ``missing``."""
        lengths = array.value_lengths().fill_null(0).to_numpy()
        return cls(array.flatten().fill_null(missing).to_numpy(), prefix_sums(lengths))

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def astype(self, dtype: str | type) -> "Ragged":
        return Ragged(self.values.astype(dtype, copy=False), self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        return self.cut(starts, self.offsets[indices + 1] - starts)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a new ragged array from possibly overlapping slices of ``values``."""
        return Ragged(self.values[concat_ranges(starts, lengths)], prefix_sums(lengths))

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows:
            row.sort()
        is_start = np.append(run_start_mask(sorted_rows.values), True)
        is_start[self.offsets] = True
        starts = np.flatnonzero(is_start)
        distinct = Ragged(
            sorted_rows.values[starts[:-1]], np.searchsorted(starts, self.offsets)
        )
        return distinct, np.diff(starts)


class DisjointSets:
    """Union-find over ``range(size)``. ``roots`` maps each element to the minimum of its set."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def unite(self, left: np.ndarray | int, right: np.ndarray) -> None:
        """Merge the sets of each pair and apply full path compression."""
        while (self.roots[left] != self.roots[right]).any():
            root_pairs = self.roots[left], self.roots[right]
            np.minimum.at(self.roots, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
