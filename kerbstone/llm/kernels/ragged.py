"""Ragged arrays: variable-length rows stored as a flat array of values plus row offsets."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(cls, array: pa.Array, dtype: str = "u1") -> "Ragged":
        """View an Arrow string or binary array as rows of packed ``dtype`` values. It must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds, remainders = np.divmod(bounds - bounds[0], np.dtype(dtype).itemsize)
        if remainders.any():
            raise ValueError(
                f"A value is not a whole number of {np.dtype(dtype).name} items"
            )
        return cls(values.view(dtype), bounds)

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls.of_lengths(
            pc.list_flatten(array).to_numpy(), pc.list_value_length(array).to_numpy()
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> Iterator[np.ndarray]:
        return map(self.row, range(len(self.bounds) - 1))

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds[indices]
        lengths = self.bounds[1:][indices] - starts
        return Ragged.of_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each row to the values where ``mask`` is true, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.bounds * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, buffers
        ).cast(pa.binary())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_size, "right") - 1
        )
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable, max_bytes: int, column: str | None = None
) -> Iterator:
    """Slice Arrow arrays or record batches by byte size so that intermediate arrays stay small and fit in CPU cache.

    Record batches are measured by the size of ``column``.
    """
    for batch in batches:
        sizes = pc.binary_length(batch if column is None else batch[column]).to_numpy()
        yield from (batch[rows] for rows in slice_by_size(sizes, max_bytes))
