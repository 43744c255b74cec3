"""Pack large numbers of small records so that Spark shuffles one row per batch and bucket instead of one per record."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.runtime import get_shuffle_partitions

PACKED_RECORDS_SCHEMA = "bucket int, records binary"


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack the records of a structured array into one PACKED_RECORDS_SCHEMA row per bucket.

    Payloads are byte-transposed (every record's first byte, then its second, and so on), which compresses far better.
    """
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order].astype(np.int32)
    record_bytes = records.view(np.uint8).reshape(-1, records.itemsize).take(order, 0)
    bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    payloads = [
        record_bytes[start:stop].T.tobytes()
        for start, stop in pairwise([*bucket_starts.tolist(), len(record_bytes)])
    ]
    return pa.record_batch(
        {"bucket": buckets[bucket_starts], "records": pa.array(payloads, pa.binary())}
    )


def reduce_by_bucket(
    packed_df: DataFrame,
    record_dtype: np.dtype,
    reduce_fn: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the records of each bucket. The caller must keep each bucket small enough for one task."""

    def unpack_and_reduce(bucket: pa.Table) -> pa.Table:
        buffers = (
            np.frombuffer(payload.as_buffer(), np.uint8)
            for payload in bucket["records"]
        )
        record_bytes = np.hstack(
            [buffer.reshape(record_dtype.itemsize, -1) for buffer in buffers]
        ).T
        return pa.table(
            reduce_fn(np.ascontiguousarray(record_bytes).view(record_dtype).ravel())
        )

    repartitioned_df = packed_df.repartitionById(
        get_shuffle_partitions(packed_df.sparkSession), "bucket"
    )
    return repartitioned_df.groupBy("bucket").applyInArrow(unpack_and_reduce, schema)
