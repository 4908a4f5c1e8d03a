"""NumPy helpers for ragged arrays: variable-length segments concatenated into one flat array.

An *offsets* array holds the start index of each segment, followed by the total length.
"""

import numpy as np
import pyarrow as pa


def offsets_from_sizes(sizes) -> np.ndarray:
    """Return the offsets for segments of the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = offsets_from_sizes(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def remaining_lengths(offsets: np.ndarray) -> np.ndarray:
    """Return the number of elements from each position (inclusive) to the end of its segment."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment to a single value. Empty segments reduce to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[non_empty], dtype=reduced.dtype)
    return reduced


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(margin):
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def to_lists(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists are treated as empty."""
    return lists.flatten(), offsets_from_sizes(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_structs(**fields) -> pa.StructArray:
    """Build an Arrow struct array from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
