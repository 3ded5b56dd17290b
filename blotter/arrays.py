"""Helpers for converting a task's rows between Arrow and NumPy."""

from __future__ import annotations

import ctypes
import dataclasses
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.linalg import lapack_lite


def batch_to_numpy(
    batch: pa.RecordBatch | pa.Table, columns: Sequence[str]
) -> np.ndarray:
    """Stack numeric columns of an Arrow batch into an array of shape (rows, columns)."""
    return np.column_stack([np.asarray(batch[name]) for name in columns])


def list_array_to_numpy(
    list_array: pa.Array | pa.ChunkedArray, list_size: int
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to an array of shape (rows, list_size)."""
    return np.asarray(pc.list_flatten(list_array)).reshape(len(list_array), list_size)


def numpy_to_list_array(values: np.ndarray) -> pa.Array:
    """Convert a 2-D array to an Arrow list array. The inverse of `list_array_to_numpy`."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def build_ragged_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group `values` into one list per row. The values must be sorted by their row index."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges given by `starts` and `lengths`."""
    return np.arange(lengths.sum()) + (starts - lengths.cumsum() + lengths).repeat(
        lengths
    )


def split_into_chunks(rows: np.ndarray, max_size: int) -> list[np.ndarray]:
    """Split `rows` into one or more chunks of at most `max_size` to limit a task's memory use."""
    return np.array_split(rows, len(rows) // max_size + 1)


def array_bytes(value: Any) -> int:
    """Return the total bytes of the arrays in a model, a sequence or a `partial`'s arguments."""
    if isinstance(value, partial):
        return array_bytes(value.args)
    if dataclasses.is_dataclass(value):
        return array_bytes(
            [getattr(value, field.name) for field in dataclasses.fields(value)]
        )
    if isinstance(value, (list, tuple)):
        return sum(map(array_bytes, value))
    return getattr(value, "nbytes", 0)


def batch_by_size[T](
    items: Iterable[T], max_size: int, size_fn: Callable[[T], int] = array_bytes
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        item_size = size_fn(item)
        if batch and batch_size + item_size > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    if batch:
        yield batch


@contextmanager
def one_blas_thread() -> Iterator[None]:
    """Limit NumPy's bundled OpenBLAS to one thread. This is a no-op with any other BLAS.

    Linear algebra on model parameters is too small to benefit from more threads, and idle threads
    busy-wait on cores that tasks need.
    """
    blas_lib = ctypes.CDLL(lapack_lite.__file__)
    symbols = [f"scipy_openblas_{verb}_num_threads64_" for verb in ("get", "set")]
    get_threads, set_threads = (
        getattr(blas_lib, symbol, lambda *_: None) for symbol in symbols
    )
    previous_threads = get_threads()
    set_threads(1)
    try:
        yield
    finally:
        set_threads(previous_threads)
