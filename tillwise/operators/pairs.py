"""Frequently-bought-together product pairs for a catalog of any size.

Invoices are never exploded into one row per pair. Tasks count co-occurrences in arrays using the two-pass SON
algorithm (Savasere, Omiecinski and Navathe, 1995). A globally frequent pair is frequent in at least one chunk of
baskets, so the first pass collects each chunk's frequent pairs and the second counts only those in all chunks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode

from tillwise import defaults
from tillwise.functions.arrays import iter_chunks, group_indices_by_value, to_vector
from tillwise.functions.exact import as_fraction, ratio_at_least
from tillwise.operators.rules import exact_lift, rule_measures
from tillwise.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint,
    checkpoint_and_count,
    compute_num_tasks,
)

_CHUNK_BASKETS = 500_000
_RULE_SIDES = ["antecedent", "consequent"]

# Minimum chunk size, as a multiple of 1/support. Smaller chunks would report pairs that co-occur by chance.
_MIN_CHUNK_SUPPORT = 8


def pair_rules(
    sales: DataFrame,
    min_support: float = defaults.CATALOG_MIN_SUPPORT,
    min_lift: float = defaults.MIN_LIFT,
    max_candidates: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Mine one-to-one association rules, in both directions, from all invoices that contain a product.

    With more than ``max_candidates`` candidates, the broadcast is skipped and each chunk emits all its pair counts.
    """
    lines = sales.filter(col("stock_code").isNotNull()).select("invoice", "stock_code")
    num_baskets = lines.select("invoice").distinct().count()
    min_baskets = math.ceil(num_baskets * as_fraction(min_support))

    # At most (mean lines per invoice) / min_support products are frequent, which bounds the size of every basket.
    frequent_items = (
        lines.groupBy("stock_code")
        .count()
        .filter(col("count") >= min_baskets)
        .select("stock_code")
    )
    num_tasks = compute_num_tasks(
        sales.sparkSession,
        num_baskets,
        math.ceil(_MIN_CHUNK_SUPPORT / min_support),
        _CHUNK_BASKETS,
    )
    baskets = checkpoint(
        lines.join(
            broadcast_if_small(*checkpoint_and_count(frequent_items)),
            "stock_code",
            "left_semi",
        )
        .groupBy("invoice")
        .agg(collect_set("stock_code").alias("items"))
        .repartition(num_tasks, "invoice")
        .select("items")
    )

    candidates = (
        _count_pairs_by_chunk(baskets, min_support)
        .select(*_RULE_SIDES)
        .distinct()
        .limit(max_candidates + 1)
        .toArrow()
    )
    counts = _count_pairs_by_chunk(
        baskets, 0, candidates if candidates.num_rows <= max_candidates else None
    )
    pairs = (
        counts.groupBy(*_RULE_SIDES)
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    rules = pairs.selectExpr(
        "stack(2, antecedent, consequent, consequent, antecedent) AS (antecedent, consequent)",
        "baskets",
        f"{num_baskets}L AS all_baskets",
    )
    item_counts = (
        baskets.select(explode("items").alias("stock_code"))
        .groupBy("stock_code")
        .count()
    )
    for side in _RULE_SIDES:
        rules = rules.join(item_counts.toDF(side, f"{side}_baskets"), side)
    strong_rules = rules.filter(ratio_at_least(*exact_lift(), min_lift)).withColumns(
        rule_measures()
    )
    return strong_rules.select(*_RULE_SIDES, "baskets", "support", "confidence", "lift")


def _count_pairs_by_chunk(
    baskets: DataFrame, min_support: float, candidates: pa.Table | None = None
) -> DataFrame:
    """Count the pairs that meet ``min_support`` within each chunk, restricted to ``candidates`` if given."""
    support_fraction = as_fraction(min_support)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use twice the planned size so that a slightly oversized partition does not end with a small chunk.
        for chunk in iter_chunks(batches, 2 * _CHUNK_BASKETS):
            codes = pc.unique(pc.list_flatten(chunk["items"])).sort()
            min_count = max(1, math.ceil(chunk.num_rows * support_fraction))
            adjacency = (
                None
                if candidates is None
                else _build_adjacency_lists(candidates, codes)
            )
            results = []
            for product, counts in _count_co_occurrences(chunk["items"], codes):
                consequents = (
                    np.arange(len(codes)) if candidates is None else adjacency[product]
                )
                consequents = consequents[counts[consequents] >= min_count]
                results.append(
                    [
                        np.full(len(consequents), product),
                        consequents,
                        counts[consequents],
                    ]
                )
            first, second, pair_counts = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                [codes.take(first), codes.take(second), pair_counts],
                [*_RULE_SIDES, "baskets"],
            )

    return baskets.mapInArrow(
        count_pairs, "antecedent string, consequent string, baskets bigint"
    )


def _count_co_occurrences(
    items: pa.ChunkedArray, codes: pa.Array
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each product's index and its co-occurrence counts with every later product in ``codes``."""
    lengths = to_vector(pc.list_value_length(items))
    basket_ids = np.repeat(np.arange(len(lengths)), lengths)
    products = np.sort(
        basket_ids * len(codes) + to_vector(pc.index_in(pc.list_flatten(items), codes))
    ) % len(codes)
    num_later_items = np.cumsum(lengths)[basket_ids] - np.arange(len(products)) - 1
    for product, indices in enumerate(group_indices_by_value(products, len(codes))):
        spans = num_later_items[indices]
        later_indices = np.repeat(
            indices + 1 - (np.cumsum(spans) - spans), spans
        ) + np.arange(spans.sum())
        yield product, np.bincount(products[later_indices], minlength=len(codes))


def _build_adjacency_lists(pairs: pa.Table, codes: pa.Array) -> list[np.ndarray]:
    encoded_pairs = pa.table(
        {side: pc.index_in(pairs[side], codes) for side in _RULE_SIDES}
    ).drop_null()
    first, second = (to_vector(encoded_pairs[side]) for side in _RULE_SIDES)
    return [second[indices] for indices in group_indices_by_value(first, len(codes))]
