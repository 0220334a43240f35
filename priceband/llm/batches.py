"""Arrow and NumPy helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import pyarrow.compute as pc


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight of at most ``limit`` excluding its last element."""
    exclusive_cumsum = np.cumsum(weights) - weights
    boundaries = np.append(run_start_indices(exclusive_cumsum // limit), len(weights))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts, about ``max_bytes`` each, to limit the memory used by derived arrays."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the flattened words and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def run_start_indices(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with lengths ``counts``. Empty segments sum to 0."""
    sums = np.zeros(len(counts), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[counts > 0] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[counts > 0], dtype=sums.dtype
    )
    return sums


def pack_binary(values: np.ndarray, starts: npt.ArrayLike = (0,)) -> pa.Array:
    """Split ``values`` at ``starts`` and pack each segment into one binary value."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat ``dtype`` array and the element count of each row."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        column.offset : column.offset + len(column) + 1
    ].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
