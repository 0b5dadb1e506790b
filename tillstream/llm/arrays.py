"""NumPy helpers for ragged arrays, stored as flat values where row i spans `offsets[i]:offsets[i + 1]`."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def distinct_per_row(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, value) pairs and their counts. Rows and values must be below 2**31."""
    pairs = np.sort(rows.astype(np.int64) << 32 | values)
    run_offsets = find_run_offsets(pairs)
    return (
        pairs[run_offsets[:-1]] >> 32,
        pairs[run_offsets[:-1]] & 0xFFFFFFFF,
        np.diff(run_offsets),
    )


def factorize_windows(
    values: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of the distinct `values[start:start + width]` windows and the row index for each start."""
    if not len(starts):
        return np.empty((0, width), values.dtype), np.empty(0, np.int32)
    windows = np.ascontiguousarray(sliding_window_view(values, width)[starts])
    rows = pa.Array.from_buffers(
        pa.binary(width * values.itemsize), len(starts), [None, pa.py_buffer(windows)]
    )
    encoded = rows.dictionary_encode()
    distinct = np.frombuffer(
        encoded.dictionary.buffers()[1], values.dtype, len(encoded.dictionary) * width
    )
    return distinct.reshape(-1, width), encoded.indices.to_numpy()


def iter_timestep_indices(
    starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the flat indices of every row's first value, then every row's second value, and so on.

    Rows must be sorted by descending length so that the active rows at each timestep form a prefix.
    """
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (starts[:count] + step for step, count in enumerate(active_counts))


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with a total size of at most `limit`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed unsigned 64-bit values using the SplitMix64 finalizer."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array containing each row's raw bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(values[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
