"""NumPy views of Arrow data, for executor-side code.

Ragged arrays (variable-length rows) are stored as one flat array plus `offsets`: row `i` is
`values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time, to bound the size of temporary arrays.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def take_rows(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather rows of a ragged array by index and return their values and offsets."""
    starts = offsets[indices]
    lengths = offsets[indices + 1] - starts
    return values[ranges(starts, lengths)], lengths_to_offsets(lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums


def unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each row, and their offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], lengths_to_offsets(row_sums(is_first[:-1], offsets))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def from_binary(
    array: pa.Array, dtype: np.dtype = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as a ragged array of `dtype`. Nulls become empty rows."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_matrix(packed: pa.ChunkedArray, dtype: np.dtype = np.float64) -> np.ndarray:
    """View a column of equal-length binary values as a matrix."""
    return from_binary(packed.combine_chunks(), dtype)[0].reshape(len(packed), -1)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a ragged numeric array as an Arrow binary array with one value per row."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """View a ragged numeric array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a matrix into values and row offsets."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]


def to_struct(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Zip equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounded_slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string, binary or list array, each about `limit` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(array.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(array).fill_null(0).to_numpy())
    start = 0
    while start < len(array):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end
