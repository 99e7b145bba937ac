"""NumPy views of the Arrow batches that a task receives."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, column: str = "text", size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``size`` bytes of ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + size, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return column.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def make_byte_matcher(byte_values: Iterable[int]) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that returns a boolean mask of the array's bytes found in ``byte_values``."""
    lookup_table = np.isin(np.arange(256), list(byte_values)).tobytes()
    return lambda content: np.frombuffer(
        bytearray(content.data).translate(lookup_table), bool
    )


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: np.dtype | str = "u1") -> Self:
        """Create a zero-copy ``dtype`` view of a string or binary column that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def astype(self, dtype: np.dtype | str) -> Self:
        """Return the rows with their values cast to ``dtype``."""
        return self._replace(values=self.values.astype(dtype))

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(self.values))]
        rows = pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)
        return rows.cast(pa.binary())


def lower_case_bytes(column: pa.Array) -> RaggedArray:
    """Return the bytes of each string, lowercased and padded with a space on both sides."""
    lowercased = pc.utf8_lower(column.cast(pa.string()))
    return RaggedArray.of(pc.binary_join_element_wise("", lowercased, "", " "))
