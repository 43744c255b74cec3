"""Random forest regression: an average of deep trees, each grown on a bootstrap sample without feature subsampling."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillwise import defaults
from tillwise.functions.arrays import hash_keys
from tillwise.models.holdout import (
    FULL_FIT,
    TrainTestData,
    to_prediction_log,
    predict_by_fold,
)
from tillwise.models.trees import Binning, TreeGrower, Trees, subtree_rows
from tillwise.runtime import create_local_dataframe

NUM_TREES = 200
TREE_DEPTH = 10

# CDF of Poisson(1), which approximates the number of times a row is drawn in a large bootstrap sample.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(8)])


@dataclass(frozen=True)
class Forest:
    binning: Binning
    trees: Trees

    @classmethod
    def fit(
        cls,
        dataset: TrainTestData,
        trees: int = NUM_TREES,
        depth: int = TREE_DEPTH,
        seed: int = defaults.SEED,
        max_subtree_rows: int | None = None,
    ) -> "Forest":
        binning = Binning.fit(dataset.shards.rows, dataset.train.dimensions)
        seeds = np.random.default_rng(seed).integers(2**63, size=trees)

        def compute_bootstrap_weights(ids: np.ndarray, tree_index: int) -> np.ndarray:
            hashes = hash_keys(ids, seeds[tree_index])
            return sum(
                (hashes > np.uint32(probability * 2**32)).view(np.uint8)
                for probability in _POISSON_CDF
            )

        if max_subtree_rows is None:
            max_subtree_rows = subtree_rows(dataset.train.count)
        grower = TreeGrower(binning, compute_bootstrap_weights, depth, max_subtree_rows)
        return cls(
            binning,
            grower.grow(
                dataset.shards, np.repeat(dataset.fits, trees), dataset.train.count
            ),
        )

    def predictions(self, df: DataFrame) -> DataFrame:
        def predict(points: np.ndarray, fit: int) -> np.ndarray:
            tree_indices = np.flatnonzero(
                (self.trees.fits == fit) & ~np.isnan(self.trees.values[:, 0])
            )
            return self.trees.total(tree_indices, self.binning.apply(points)) / len(
                tree_indices
            )

        return to_prediction_log(df, predict_by_fold(predict).alias("prediction"))

    def importances(self, spark: SparkSession, features: Sequence[str]) -> DataFrame:
        """Return each feature's normalized error reduction, averaged over the trees. Rank 1 is the least important."""
        gains = self.trees.gains[
            (self.trees.fits == FULL_FIT) & self.trees.gains.any(axis=1)
        ]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            1, len(gains)
        )
        ranked = enumerate(sorted(zip(importances, features)), start=1)
        rows = [(feature, importance, rank) for rank, (importance, feature) in ranked]
        return create_local_dataframe(
            spark, rows, "feature string, importance double, rank int"
        )
