"""Ragged arrays: variable-length rows in one flat array, for vectorised document processing."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield row slices whose sizes sum to at most ``budget``. Oversized rows get a slice each."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.

    The offsets span all of ``values``.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: DTypeLike) -> "Ragged":
        offsets = lengths_to_offsets(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_binary(cls, array: pa.Array, dtype: DTypeLike = np.uint8) -> "Ragged":
        """View a string or binary array as rows of ``dtype``. Nulls become empty rows."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def decompress(cls, compressed: bytes, dtype: DTypeLike) -> "Ragged":
        planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        values_offset = 4 + 4 * int(planes[:4].view("<u4")[0])
        lengths = _from_byte_planes(planes[4:values_offset], "<u4")
        return cls(
            _from_byte_planes(planes[values_offset:], dtype),
            lengths_to_offsets(lengths),
        )

    def compress(self) -> bytes:
        """Compress the row count, row lengths and values with zstd, each split into byte planes."""
        arrays = np.array([len(self)], "<u4"), self.lengths.astype("<u4"), self.values
        compressor = zstandard.ZstdCompressor(1).compressobj(
            sum(array.nbytes for array in arrays)
        )
        compressed = []
        for array in arrays:
            for plane in array.view(np.uint8).reshape(-1, array.itemsize).T:
                compressed.append(compressor.compress(plane.copy()))
                compressed.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*compressed, compressor.flush()])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, rows: slice) -> "Ragged":
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def with_values(self, values: np.ndarray) -> "Ragged":
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values with a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation`` (sum by default). Empty rows reduce to 0."""
        is_nonempty = self.lengths > 0
        reduced = operation.reduceat(self.values, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def distinct(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, along with their counts."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        is_first = np.ones(len(self.values) + 1, bool)
        is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first[self.offsets] = True
        return sorted_rows.where(is_first[:-1]), np.diff(np.flatnonzero(is_first))

    def to_binary(self) -> pa.BinaryArray:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def concatenate_by_position(entries: pa.Array, positions: Ragged) -> pa.BinaryArray:
    """Concatenate the binary entries indexed by each row of ``positions``, in order."""
    gathered = Ragged.from_binary(entries.take(positions.values))
    return Ragged(gathered.values, gathered.offsets[positions.offsets]).to_binary()


def _from_byte_planes(planes: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    return (
        np.stack(np.split(planes, np.dtype(dtype).itemsize), axis=1).view(dtype).ravel()
    )
