"""Array helpers for Spark tasks, including conversions between Arrow and NumPy."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray
ArrowRows = pa.RecordBatch | pa.Table


def extend_schema(rows: DataFrame, columns: str) -> StructType:
    """Return the schema of ``rows`` with the fields in the DDL string ``columns`` appended."""
    return StructType(rows.schema.fields + StructType.fromDDL(columns).fields)


def to_vector(column: ArrowColumn) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = to_vector(pc.list_flatten(column))
    return values.reshape(len(column), len(values) // max(1, len(column)))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def with_columns(rows: ArrowRows, **columns: np.ndarray) -> ArrowRows:
    """Replace or append columns, converting 2D arrays to list columns."""
    updates = {
        name: to_list_array(values) if values.ndim == 2 else values
        for name, values in columns.items()
    }
    return type(rows).from_pydict(dict(zip(rows.column_names, rows.columns)) | updates)


def make_partition_mapper(
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a per-batch transform as a per-partition function for ``mapInArrow``."""
    return lambda batches: (result for batch in batches for result in transform(batch))


def iter_chunks(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Combine record batches into non-empty tables of about ``rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def chunk_slices(num_rows: int, chunk_size: int) -> list[slice]:
    """Split ``num_rows`` rows into consecutive slices of at most ``chunk_size`` rows."""
    return [
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    ]


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` without bounds checking, which is twice as fast. Indices must be in range."""
    return values.take(indices, axis=-1, mode="clip")


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def top_k_indices_per_group(
    groups: np.ndarray, sort_keys: list[np.ndarray], k: int = 1
) -> np.ndarray:
    """Return the indices of the first ``k`` entries per group, sorted by group and then by ``sort_keys``."""
    indices = np.lexsort([*reversed(sort_keys), groups])
    sorted_groups = groups[indices]
    return indices[
        np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)
        < k
    ]


def group_indices_by_value(values: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Return the indices at which each integer in ``range(num_groups)`` occurs."""
    return np.split(
        np.argsort(values, kind="stable"),
        np.cumsum(np.bincount(values, minlength=num_groups))[:-1],
    )


def hash_keys(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integer keys to 32 bits with SplitMix64. The result is deterministic across task retries."""
    bits = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits >> 32).astype(np.uint32)
