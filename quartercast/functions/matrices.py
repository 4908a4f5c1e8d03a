"""NumPy helpers for code that runs on Arrow batches."""

import numpy as np
import pyarrow as pa


def to_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Null elements become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at known-valid indices on the last axis. Skips NumPy's bounds check, which doubles the runtime."""
    return values.take(indices, axis=-1, mode="wrap")


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities, with one row per class."""
    exp_margins = np.exp(margins - margins.max(axis=0))
    return exp_margins / exp_margins.sum(axis=0)


def kappa_from_confusion(counts: np.ndarray) -> np.ndarray:
    """Compute Cohen's kappa for the confusion matrices in the last two axes; NaN where undefined."""
    counts = counts.astype(float)
    n = counts.sum(axis=(-2, -1))
    marginal_product_sum = (counts.sum(axis=-1) * counts.sum(axis=-2)).sum(axis=-1)
    with np.errstate(invalid="ignore"):
        return (n * np.trace(counts, axis1=-2, axis2=-1) - marginal_product_sum) / (
            n * n - marginal_product_sum
        )
