"""NumPy helpers for ragged arrays, stored as a flat values array plus list offsets."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into ``(range_indices, values)``, with one entry per integer in each range."""
    offsets = sizes_to_offsets(stops - starts)
    range_indices = offsets_to_parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and the inverse indices. Deduplicates first to avoid sorting the full input."""
    encoded = pa.array(values).dictionary_encode()
    unique_values, inverse = np.unique(
        encoded.dictionary.to_numpy(), return_inverse=True
    )
    return unique_values, inverse.take(encoded.indices.to_numpy())


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's left insertion index in ``sorted_values`` and a mask of the queries that were found."""
    indices = np.searchsorted(sorted_values, queries)
    if not len(sorted_values):
        return indices, np.zeros(len(queries), bool)
    return indices, sorted_values.take(indices, mode="clip") == queries


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
