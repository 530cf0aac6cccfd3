"""Helpers for splitting Arrow record batches and converting between Arrow and NumPy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        for start, end in pairwise(
            [*find_run_starts(offsets // target_bytes), len(sizes)]
        ):
            yield batch.slice(start, end - start)


def iter_values(column: pa.Array) -> Iterator:
    """Lazily yield a column's values as Python objects, to avoid a second copy of the batch."""
    return (value.as_py() for value in column)


def each_array(column: pa.ListArray | pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Yield each list in a numeric list column as a NumPy array. The column must have no nulls."""
    return (value.values.to_numpy() for value in column)


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array with one list per NumPy array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(
        [np.empty(0, dtype), *arrays], dtype=dtype, casting="unsafe"
    )
    return pa.ListArray.from_arrays(offsets, values)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
