"""Salted joins for skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tillwise.runtime import MAX_BROADCAST_ROWS, get_shuffle_partitions

_SALT_COLUMN = "join_salt"


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    table_rows: float = math.inf,
    auto_broadcast: bool = True,
) -> DataFrame:
    """Join ``rows`` to a narrow lookup ``table`` with few rows per key, salting the join key to avoid skew.

    The salt is a hash of ``salt_by``, which should vary within a key. Lookup rows are replicated only for the salts
    that occur: once for a rare key, once per partition for a hot key. ``rows`` is read twice and should be cheap to
    compute. If ``table_rows`` is at most ``MAX_BROADCAST_ROWS``, the table is broadcast instead. Setting
    ``auto_broadcast=False`` stops Spark from broadcasting a side based on its own size estimates.
    """
    keys = list(on)
    if table_rows <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), keys, how)
    salted = rows.withColumn(
        _SALT_COLUMN,
        pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows.sparkSession))),
    )
    salts = salted.select(*keys, _SALT_COLUMN).distinct()
    replicated = (
        salts.join(table, keys)
        if auto_broadcast
        else salts.join(table.hint("merge"), keys).hint("merge")
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
