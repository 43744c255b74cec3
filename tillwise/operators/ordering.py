"""Top-k, row numbers and running sums over a whole table without shuffling it to a single partition.

The table is range-partitioned into consecutive *slices*. Window functions run within each slice, and a second
window over the slice totals (one row per slice) supplies the offset from the preceding slices.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from tillwise.runtime import checkpoint

SLICE = "slice"

_MAX_UNSLICED_ROWS = 10_000

Order = Sequence[Column | str]


def top_ranked(
    df: DataFrame, order: Order, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or per group, with a 1-based ``rank``.

    In both cases each task applies the limit locally before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    if by:
        return df.withColumn("rank", rank).filter(col("rank") <= limit)
    return df.orderBy(*order).limit(limit).withColumn("rank", rank)


def assign_range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition by ``order``, which should have few ties, and add the partition id as the SLICE column.

    Range boundaries are resampled on every evaluation, so the checkpoint is needed to keep the assignment stable.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
    )


def add_running_sums(
    sliced_df: DataFrame, order: Order, by: Sequence[str] = (), **amounts: Column
) -> DataFrame:
    """Add a running sum per group for each named amount, up to and including the current row."""
    keys = [*by, SLICE]
    offset_window = (
        Window.partitionBy(*by)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = sliced_df.groupBy(*keys).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    offsets = totals.select(
        *keys,
        *[coalesce(F.sum(n).over(offset_window), lit(0)).alias(n) for n in amounts],
    )
    return sliced_df.join(offsets, keys).withColumns(
        {
            name: col(name) + F.sum(amount).over(running_window)
            for name, amount in amounts.items()
        }
    )


def add_row_numbers(
    df: DataFrame,
    order: Order,
    output_col: str,
    by: Sequence[str] = (),
    at_most: float = math.inf,
) -> DataFrame:
    """Add 1-based row numbers sorted by ``order``, overall or per group, for groups of any size.

    ``at_most`` is a known upper bound on the row count. If it is small enough, range partitioning is skipped.
    """
    if at_most <= _MAX_UNSLICED_ROWS:
        return df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*by).orderBy(*order)).cast("long"),
        )
    sliced_df = assign_range_slices(df, [*by, *order])
    return add_running_sums(sliced_df, order, by, **{output_col: lit(1)}).drop(SLICE)
