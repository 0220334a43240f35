"""NumPy helpers for tasks that process Arrow batches."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa


def to_matrix(batch: pa.Table | pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Convert ``columns`` to a matrix of shape (n_rows, n_columns). Nulls become NaN."""
    return np.stack([batch[name].to_numpy(zero_copy_only=False) for name in columns]).T


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, computed from coordinate differences so identical points give exactly 0."""
    total = np.subtract.outer(left[:, 0], right[:, 0])
    total *= total
    for axis in range(1, left.shape[1]):
        difference = np.subtract.outer(left[:, axis], right[:, axis])
        difference *= difference
        total += difference
    return total
