"""Helpers for applying vectorized functions to a text column in chunks of bounded size."""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.arrays import sizes_to_offsets, to_vector

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Fixed per-row overhead, so that chunks of empty texts are also bounded.
_ROW_BYTES = 64


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text_col, lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``BATCH_BYTES`` for the rest of the session, unless a limit is already configured.

    Spark's default is 16 times larger, and both the JVM and Python hold several batch-sized buffers off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split texts into contiguous slices, each smaller than ``max_bytes`` excluding its first text."""
    return chunk_by_size(
        to_vector(pc.binary_length(texts).fill_null(0)) + _ROW_BYTES, max_bytes
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each with a total size below ``limit`` excluding its first item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[1:] // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def compute_text_columns(
    func: Callable[..., Mapping],
    schema: str,
    text_col: Column | str,
    *extra_cols: Column | str
) -> dict[str, Column]:
    """Apply ``func`` to each chunk of ``text_col`` and ``extra_cols``, and return the output columns by name.

    ``func`` must return a mapping keyed by the column names in ``schema``. Only the given columns are sent to Python,
    and the text is passed through ``sanitize_text`` first.
    """
    limit_arrow_batch_size(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = (
            func(*[column[chunk] for column in columns])
            for chunk in chunk_texts(columns[0])
        )
        return pa.concat_batches(
            [pa.record_batch(result, schema=arrow_schema) for result in results]
        ).to_struct_array()

    result_struct = apply_in_chunks(sanitize_text(text_col), *extra_cols)
    return {name: result_struct[name] for name in spark_schema.names}
