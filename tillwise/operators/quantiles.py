"""Exact median for a column of any size.

Spark's built-in ``median`` collects all distinct values in one task. Here a quantile sketch gives lower and upper
bounds on the median, exact counts give the ranks of those bounds, and only the few values between them are sorted.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, percentile_approx

MAX_SORTED_VALUES = 100_000
_SKETCH_ACCURACY = 10_000


def exact_median(
    rows: DataFrame,
    column: str,
    count: int | None = None,
    max_sorted: int = MAX_SORTED_VALUES,
) -> float | None:
    """Return the median of the non-null values (the mean of the middle two for an even count), or None if empty.

    ``rows`` may be scanned several times, so it should be checkpointed or cached. Pass ``count``, the number of
    non-null values, to save one scan.
    """
    values = rows.select(col(column).cast("double").alias("value")).filter(
        "value IS NOT NULL"
    )
    count = values.count() if count is None else count
    if count == 0:
        return None
    middle_values = _values_at_ranks(
        values, sorted({(count - 1) // 2, count // 2}), count, max_sorted
    )
    return sum(middle_values) / len(middle_values)


def _values_at_ranks(
    values: DataFrame, ranks: list[int], count: int, max_sorted: int
) -> list[float]:
    """Return the values at the given consecutive 0-based ``ranks`` of the sorted column."""
    if count <= max_sorted:
        return [
            row.value
            for row in values.orderBy("value")
            .offset(ranks[0])
            .limit(len(ranks))
            .collect()
        ]

    margin = 2 / _SKETCH_ACCURACY
    quantiles = [
        max(0.0, ranks[0] / count - margin),
        min(1.0, (ranks[-1] + 1) / count + margin),
    ]
    low, high = values.agg(
        percentile_approx("value", quantiles, _SKETCH_ACCURACY)
    ).first()[0]
    value = col("value")
    start_rank, end_rank = values.agg(
        count_if(value <= low), count_if(value < high)
    ).first()

    inner_ranks = [rank - start_rank for rank in ranks if start_rank <= rank < end_rank]
    results = [
        low if rank < start_rank else high
        for rank in ranks
        if not start_rank <= rank < end_rank
    ]
    if inner_ranks:
        results += _values_at_ranks(
            values.filter((value > low) & (value < high)),
            inner_ranks,
            end_rank - start_rank,
            max_sorted,
        )
    return results
