"""Size-bounded sampling for fitting small models, and holdout fold assignment."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, pmod, xxhash64

from tillwise.defaults import SEED
from tillwise.functions.arrays import to_vector

_PRIORITIES = 2**52


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the key as a string, modulo ``num_folds``, equals ``fold``. Null for a null key."""
    key = col(key) if isinstance(key, str) else key
    return crc32(key.cast("string").cast("binary")) % num_folds == fold


def bounded_sample(
    df: DataFrame,
    max_rows: int,
    row_size: Column,
    max_size: int,
    inverse_weight: Column | int = 1,
    seed: int = SEED,
) -> pa.Table:
    """Sample up to ``max_rows`` distinct, untruncated rows with a total size of at most ``max_size``, in random order.

    Sampling is by content hash, so it is independent of row order and partitioning, and duplicates count as one row.
    A row's sampling probability is inversely proportional to its ``inverse_weight``.
    """
    hashed = df.filter(row_size <= max_size).withColumn(
        "draw", xxhash64(lit(seed), *df.columns)
    )
    priority = pmod("draw", lit(_PRIORITIES)).cast("double") * inverse_weight
    candidates = hashed.select(
        priority.alias("priority"), "draw", row_size.alias("size")
    ).distinct()
    top_k = candidates.orderBy("priority", "draw").limit(max_rows).toArrow()
    sampled_hashes = top_k.filter(
        np.cumsum(to_vector(top_k["size"]), dtype=np.int64) <= max_size
    ).select(["draw"])
    sampled = hashed.join(
        broadcast(df.sparkSession.createDataFrame(sampled_hashes)), "draw", "left_semi"
    )
    return sampled.distinct().toArrow().sort_by("draw").select(df.columns)
