"""Exact-size train/test splits and cross-validation folds that depend only on the set of keys and a seed.

Rows are ordered pseudo-randomly by the MD5 digest of ``<seed>:<key>``. Digests are uniformly distributed, so their
prefixes range-partition any table evenly without a sampling pass.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, md5, struct, substring

from tillwise import defaults
from tillwise.functions.exact import as_fraction
from tillwise.operators.ordering import SLICE, add_running_sums

MAX_SORTED_DIGESTS = 100_000

# Three hexadecimal characters give 4,096 buckets.
_PREFIX_LENGTH = 3


def with_test_flag(
    df: DataFrame,
    key: str = "customer_id",
    test_share: float = defaults.TEST_FRACTION,
    seed: int = defaults.SEED,
    max_sorted: int = MAX_SORTED_DIGESTS,
) -> DataFrame:
    """Add ``is_test``, which is true for the first ``test_share`` of rows in digest order, rounded up.

    The threshold digest is found from prefix counts, so the table itself is never shuffled.
    """
    digest = _digest(key, seed)
    digests = df.select(digest.alias("digest"))
    prefix_counts = _count_by_prefix(digests, "")
    test_size = math.ceil(
        sum(count for _, count in prefix_counts) * as_fraction(test_share)
    )
    threshold = (
        _nth_digest(digests, prefix_counts, test_size, max_sorted) if test_size else ""
    )
    return df.withColumn("is_test", digest <= threshold)


def with_folds(
    df: DataFrame,
    key: str = "customer_id",
    num_folds: int = defaults.FOLDS,
    stratify_by: str | None = None,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Assign ``fold`` round-robin in digest order, stratified by the ``stratify_by`` column if given.

    Fold sizes differ by at most one, both overall and within each class.
    """
    digest = _digest(key, seed)
    prefix = substring(digest, 1, _PREFIX_LENGTH).alias("prefix")
    bucketed = df.withColumn(
        SLICE, struct(stratify_by, prefix) if stratify_by else prefix
    )
    numbered = add_running_sums(bucketed, [digest], fold=lit(1))
    return numbered.select(
        *df.columns, ((col("fold") - 1) % num_folds).cast("int").alias("fold")
    )


def _digest(key: str, seed: int) -> Column:
    return md5(concat(lit(f"{seed}:"), col(key).cast("string")))


def _count_by_prefix(digests: DataFrame, prefix: str) -> list[tuple[str, int]]:
    matches = digests.filter(col("digest").startswith(prefix))
    prefix_counts = matches.groupBy(
        substring("digest", 1, len(prefix) + _PREFIX_LENGTH)
    ).count()
    return sorted(map(tuple, prefix_counts.collect()))


def _nth_digest(
    digests: DataFrame, prefix_counts: list[tuple[str, int]], rank: int, max_sorted: int
) -> str:
    """Return the digest at the 1-based ``rank`` within the buckets listed in ``prefix_counts``."""
    for prefix, count in prefix_counts:
        if rank > count:
            rank -= count
        elif len(prefix) == 32:
            return prefix
        elif count > max_sorted:
            return _nth_digest(
                digests, _count_by_prefix(digests, prefix), rank, max_sorted
            )
        else:
            return (
                digests.filter(col("digest").startswith(prefix))
                .orderBy("digest")
                .offset(rank - 1)
                .first()[0]
            )
    raise ValueError("test_share must lie between 0 and 1.")
