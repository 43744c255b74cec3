"""Bootstrap confidence intervals for the test scores in a prediction log.

Each resample draws exactly n of a model's n rows with replacement, without shuffling the resampled rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    explode,
    lit,
    percentile,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tillwise import defaults
from tillwise.functions.arrays import chunk_slices, to_list_array, to_vector
from tillwise.operators.metrics import (
    CLASSIFICATION,
    REGRESSION,
    accuracy,
    filter_test_rows,
    r2,
    r_squared,
)
from tillwise.runtime import compute_num_blocks

BLOCK_ROWS = 1_000_000

_MIN_BLOCK_ROWS = 1000
_DRAWS_PER_BATCH = 2**18
_ALLOCATION_SCHEMA = (
    "model string, block int, shift double, seed bigint, draws array<bigint>"
)
_SUMS_SCHEMA = "model string, resample bigint, n bigint, error double, labels double, squares double, low double, high double"


def r2_intervals(
    predictions: DataFrame,
    resamples: int = defaults.BOOTSTRAP_RESAMPLES,
    confidence: float = defaults.CONFIDENCE,
    seed: int = defaults.SEED,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute each regressor's test R2 and its bootstrap percentile interval.

    Rows are hash-partitioned into bounded blocks. A multinomial draw allocates each resample across the blocks,
    and each block samples locally and emits only partial sums. The draws depend only on the rows and the seed.
    """
    test_df = filter_test_rows(predictions, REGRESSION).select(
        "model", "customer_id", "label", "prediction"
    )
    num_blocks = compute_num_blocks(test_df.count(), _MIN_BLOCK_ROWS, block_rows)
    blocked_df = test_df.withColumn(
        "block", pmod(xxhash64("customer_id"), lit(num_blocks)).cast("int")
    )
    grouped_rows = blocked_df.repartitionById(num_blocks, "block").groupBy(
        "model", "block"
    )
    allocations = (
        _allocate_draws(blocked_df, resamples, seed)
        .repartitionById(num_blocks, "block")
        .groupBy("model", "block")
    )

    total_sum_squares = F.sum("squares") - F.sum("labels") ** 2 / F.sum("n")
    scores = (
        grouped_rows.cogroup(allocations)
        .applyInArrow(_resample_block, _SUMS_SCHEMA)
        .groupBy("model", "resample")
        .agg(
            r_squared(
                F.sum("error"), total_sum_squares, F.min("low") < F.max("high")
            ).alias("score")
        )
    )
    observed = test_df.groupBy("model").agg(
        count("*").alias("test_rows"), r2().alias("r2")
    )
    return observed.join(
        scores.groupBy("model").agg(*_percentile_interval(confidence)), "model"
    )


def accuracy_intervals(
    predictions: DataFrame,
    resamples: int = defaults.BOOTSTRAP_RESAMPLES,
    confidence: float = defaults.CONFIDENCE,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compute each classifier's test accuracy and its bootstrap percentile interval.

    The number of correct predictions in a resample is exactly binomial, so it is sampled from aggregate counts.
    """

    def sample_accuracies(
        row_counts: pa.Array, accuracies: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        model_stats = zip(
            row_counts.to_pylist(), accuracies.to_pylist(), seeds.to_pylist()
        )
        return pa.array(
            [
                np.random.default_rng(model_seed).binomial(n, p, resamples) / n
                for n, p, model_seed in model_stats
            ]
        )

    return (
        filter_test_rows(predictions, CLASSIFICATION)
        .groupBy("model")
        .agg(
            count("*").alias("test_rows"),
            accuracy().alias("accuracy"),
            _model_seed(seed),
        )
        .withColumn(
            "score",
            explode(
                arrow_udf(sample_accuracies, "array<double>")(
                    "test_rows", "accuracy", "seed"
                )
            ),
        )
        .groupBy("model", "test_rows", "accuracy")
        .agg(*_percentile_interval(confidence))
    )


def _allocate_draws(blocked_df: DataFrame, resamples: int, seed: int) -> DataFrame:
    """For each model and block, return the draw count per resample, a seed and a model-wide label offset."""

    def allocate_for_model(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        sizes = to_vector(blocks["rows"])
        rng = np.random.default_rng(blocks["seed"][0].as_py())
        return pa.table(
            {
                "model": blocks["model"],
                "block": blocks["block"],
                "shift": pa.repeat(blocks["label"][0], len(sizes)),
                "seed": rng.integers(2**62, size=len(sizes)),
                "draws": to_list_array(
                    rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples).T
                ),
            }
        )

    return (
        blocked_df.groupBy("model", "block")
        .agg(count("*").alias("rows"), F.min("label").alias("label"), _model_seed(seed))
        .groupBy("model")
        .applyInArrow(allocate_for_model, _ALLOCATION_SCHEMA)
    )


def _resample_block(rows: pa.Table, allocations: pa.Table) -> pa.Table:
    """Sample a block's allocated rows for each resample, and return the partial sums needed to compute R2."""
    (allocation,) = allocations.to_pylist()
    draws = np.array(allocation["draws"])
    rng = np.random.default_rng(allocation["seed"])
    rows = rows.sort_by("customer_id")
    squared_errors = (to_vector(rows["prediction"]) - to_vector(rows["label"])) ** 2
    # Shift labels by an offset shared by all blocks to avoid precision loss in the sum of squares.
    labels = to_vector(rows["label"]) - allocation["shift"]

    partial_sums = []
    resample_ids = np.flatnonzero(draws)
    for chunk in chunk_slices(
        len(resample_ids), max(1, _DRAWS_PER_BATCH // len(labels))
    ):
        counts = draws[resample_ids[chunk]]
        offsets = np.cumsum(counts) - counts
        sampled_idx = rng.integers(len(labels), size=counts.sum())
        sampled_labels = labels[sampled_idx]
        sums = {
            "model": [allocation["model"]] * len(counts),
            "resample": resample_ids[chunk],
            "n": counts,
            "error": np.add.reduceat(squared_errors[sampled_idx], offsets),
            "labels": np.add.reduceat(sampled_labels, offsets),
            "squares": np.add.reduceat(sampled_labels**2, offsets),
            "low": np.minimum.reduceat(sampled_labels, offsets),
            "high": np.maximum.reduceat(sampled_labels, offsets),
        }
        partial_sums.append(pa.table(sums))
    return pa.concat_tables(partial_sums) if partial_sums else pa.table({})


def _model_seed(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "model"), 1).alias("seed")


def _percentile_interval(confidence: float) -> list[Column]:
    tail = (1 - confidence) / 2
    return [
        percentile("score", tail).alias("ci_low"),
        percentile("score", 1 - tail).alias("ci_high"),
    ]
