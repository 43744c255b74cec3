"""Deterministic uniform sampling, independent of how the input is partitioned."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expm1,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillwise import defaults
from tillwise.runtime import checkpoint

_BUCKETS = 1 << 18


def hash_uniform(*keys: Column | str, seed: int = defaults.SEED) -> Column:
    """Hash the keys and seed to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def sample_by_key(
    df: DataFrame, key: str, size: int, num_rows: int, seed: int = defaults.SEED
) -> DataFrame:
    """Sample ``size`` of the ``num_rows`` input rows, or all if there are fewer. ``key`` must be unique."""
    sort_key = hash_uniform(key, seed=seed)
    return (
        df.filter(sort_key < prefilter_fraction(size, num_rows))
        .orderBy(sort_key, key)
        .limit(size)
    )


def prefilter_fraction(size: int, num_rows: int) -> float:
    """Return a sampling fraction that keeps at least ``size`` of ``num_rows`` rows (failure probability < 1e-40).

    Prefiltering with it stops thousands of tasks from each sending their own top ``size`` rows.
    """
    return (2 * size + 200) / max(1, num_rows)


def sample_rows(df: DataFrame, size: int, seed: int = defaults.SEED) -> DataFrame:
    """Sample ``size`` rows without replacement, or all if there are fewer, independently of input order.

    Each duplicate of a row is a separate candidate. Candidates get exponentially distributed arrival times and
    the earliest are selected. The times of a row's duplicates are generated in ascending order (Renyi's
    representation), so even a row with a billion duplicates explodes into at most ``size`` rows.

    Duplicates are counted only for rows that could be selected. A first scan counts the rows per hash bucket, an upper
    bound on each row's duplicate count, which prunes all but about ``2 * size`` buckets' worth before the shuffle.
    """
    columns = df.columns
    copies = col("_copies")
    copy_index = col("_copy")

    def time_gap(index: Column) -> Column:
        # xxhash64 skips nulls, so also hash each column's null indicator.
        uniform = hash_uniform(
            index.cast("long"), *columns, *[isnull(name) for name in columns], seed=seed
        )
        return -log1p(-uniform) / (copies - index)

    bucketed = df.withColumn("_bucket", pmod(xxhash64(*columns), lit(_BUCKETS)))
    counts = checkpoint(bucketed.groupBy("_bucket").agg(count("*").alias("_copies")))
    is_candidate = -expm1(-time_gap(lit(0))) <= prefilter_fraction(
        size, counts.agg(F.sum(copies)).first()[0] or 0
    )
    candidates = (
        bucketed.join(broadcast(counts), "_bucket")
        .filter(is_candidate)
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .filter(is_candidate)
        .withColumn("_time", time_gap(lit(0)))
        .orderBy("_time", *columns)
        .limit(size)
    )
    exploded = candidates.withColumn(
        "_copy", explode(sequence(lit(0), least(copies, lit(size)) - 1))
    )
    timed = exploded.withColumn(
        "_time",
        F.sum(time_gap(copy_index)).over(
            Window.partitionBy(*columns).orderBy(copy_index)
        ),
    )
    return timed.orderBy("_time", *columns).limit(size).select(*columns)
