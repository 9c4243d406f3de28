"""NumPy helpers for the Arrow batches inside a task."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

# A multiple of every common BLAS tile height, and small enough to stay in the processor's cache.
BLOCK_ROWS = 384


def list_array_to_matrix(lists: pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix, with NaN for null."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def softmax(logits: np.ndarray) -> np.ndarray:
    # NumPy compares a few long columns much faster than it reduces many short rows.
    powers = np.exp(logits - reduce(np.maximum, logits.T)[:, None])
    return powers / powers.sum(axis=1, keepdims=True)


def apply_in_blocks(
    function: Callable[[np.ndarray], np.ndarray], n_rows: int
) -> np.ndarray:
    """Stack the results of a row-wise function, which gets the row numbers in blocks of one fixed height.

    BLAS sums in another order for left-over rows. Repeating the last row leaves none over, so a row's
    result does not depend, even in the last bit, on where it stands in a batch.
    """
    blocks = (
        np.arange(n_rows + -n_rows % BLOCK_ROWS)
        .clip(max=n_rows - 1)
        .reshape(-1, BLOCK_ROWS)
    )
    return np.concatenate([function(rows) for rows in blocks])[:n_rows]
