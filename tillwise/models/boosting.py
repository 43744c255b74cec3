"""Gradient-boosted regression trees, with every split computed from all rows and their current residuals.

Rows are binned once and cached as packed shards. Each pass aggregates the histograms of one tree level for all fits,
so training takes stages * depth passes regardless of row count. Histograms are built only for the smaller of two
sibling nodes; the other's are derived by subtraction from the parent. With hundreds of short passes, query planning
would cost more than the aggregation, so the shards are stored in an RDD, as in MLlib, with just enough partitions to
keep the cores busy. Only the initial shards are checkpointed. Later residuals can be recomputed from those shards and
the trees, so they are only cached.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession

from tillwise import defaults
from tillwise.functions.arrays import iter_chunks, take_unchecked, to_matrix, to_vector
from tillwise.functions.splitting import (
    CHUNK_ROWS,
    find_best_splits,
    build_histograms,
    histograms,
    smaller_child_mask,
    with_siblings,
)
from tillwise.models.holdout import TrainTestData, to_prediction_log, predict_by_fold
from tillwise.models.trees import Binning, Trees
from tillwise.operators.points import FAN_IN
from tillwise.runtime import broadcast_object, compute_num_tasks

NUM_STAGES = 200
TREE_DEPTH = 4
LEARNING_RATE = 0.1

# Number of stages between residual cache refreshes. In between, each pass applies the newer trees on the fly.
_STAGES_PER_CACHE = 4

# Each cache derives from the previous one or, at this interval, from the checkpoint. This bounds the lineage
# recomputed after an executor is lost.
_STAGES_PER_CHAIN = 6 * _STAGES_PER_CACHE

# Tasks process one shard at a time, so a partition can contain more rows than fit in memory.
_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 4_000_000

# (bins[row, feature], folds[row], bin_counts[fit, feature, bin], residuals[fit, row])
_Shard = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class BoostedTrees:
    binning: Binning
    baselines: np.ndarray
    trees: Trees

    @classmethod
    def fit(
        cls,
        examples: TrainTestData,
        stages: int = NUM_STAGES,
        depth: int = TREE_DEPTH,
        learning_rate: float = LEARNING_RATE,
        seed: int = defaults.SEED,
    ) -> "BoostedTrees":
        """Train the ensemble, starting from the mean label. ``seed`` only breaks ties between equal-gain features."""
        rows = examples.shards.rows
        fits = examples.fits
        rng = np.random.default_rng(seed)
        binning = Binning.fit(rows, examples.train.dimensions)
        label_means_df = rows.selectExpr(
            *[f"nvl(avg(IF(fold != {fit}, label, NULL)), 0D)" for fit in fits]
        )
        baselines = np.array(label_means_df.first())
        num_tasks = compute_num_tasks(
            rows.sparkSession, examples.train.count, _MIN_TASK_ROWS, _MAX_TASK_ROWS
        )
        shards = initial_shards = _cache_and_checkpoint(
            _build_binned_shards(rows.coalesce(num_tasks), binning, fits, baselines)
        )

        trained_stages, pending_stages = [], []
        for stage_idx in range(stages):
            previous_shards = shards
            if len(pending_stages) == _STAGES_PER_CACHE:
                source_shards, stages_to_apply = (
                    (shards, pending_stages)
                    if stage_idx % _STAGES_PER_CHAIN
                    else (initial_shards, trained_stages)
                )
                shards = _update_and_cache_shards(
                    rows.sparkSession, stages_to_apply, source_shards
                )
                pending_stages = []
            trained_stages.append(
                _grow_stage(
                    shards,
                    pending_stages,
                    Trees.unsplit(fits, depth, len(binning.edges)),
                    rng,
                )
            )
            trained_stages[-1].values[:] *= learning_rate
            pending_stages.append(trained_stages[-1])
            if previous_shards is not shards:
                previous_shards.unpersist()
        shards.unpersist()
        return cls(binning, baselines, Trees.joined(trained_stages))

    def predictions(self, rows: DataFrame) -> DataFrame:
        def predict(points: np.ndarray, fit: int) -> np.ndarray:
            return self.baselines[fit] + self.trees.total(
                self.trees.of_fit(fit), self.binning.apply(points)
            )

        return to_prediction_log(rows, predict_by_fold(predict).alias("prediction"))


def _grow_stage(
    shards: RDD, pending_stages: Sequence[Trees], stage: Trees, rng: np.random.Generator
) -> Trees:
    """Grow one tree per fit, level by level, and set each leaf's value to its mean residual."""
    level_hists = None
    node_mask = np.ones((len(stage.fits), 1), bool)
    for level in range(stage.depth):
        nodes = np.arange(1 << level, 2 << level)
        summed_hists = _sum_histograms(
            shards.map(
                partial(_level_histograms, pending_stages, stage, level, node_mask)
            ),
            len(stage.fits),
        )
        level_hists = (
            list(map(with_siblings, summed_hists, level_hists, node_mask))
            if level
            else summed_hists
        )
        node_mask = np.zeros((len(stage.fits), 2 << level), bool)
        for tree, tree_hists in enumerate(level_hists):
            splits = find_best_splits(nodes, tree_hists.copy(), rng)
            stage.features[tree, nodes], stage.cuts[tree, nodes] = (
                splits["feature"],
                splits["cut"],
            )
            np.add.at(stage.gains[tree], splits["feature"], splits["gain"])
            stage.values[tree, : 2 << level] = np.nan_to_num(splits["means"].ravel())
            node_mask[tree] = smaller_child_mask(splits)
    return stage


def _sum_histograms(partial_hists: RDD, num_fits: int) -> np.ndarray:
    """Sum the histograms with a tree reduction on the executors, so the driver fetches only a few partial results."""
    while (num_partitions := partial_hists.getNumPartitions()) > max(
        1, FAN_IN // num_fits
    ):
        num_groups = -(-num_partitions // FAN_IN)
        partial_hists = (
            partial_hists.mapPartitionsWithIndex(partial(_key_by_group, num_groups))
            .reduceByKey(np.add, num_groups, int)
            .values()
        )
    total = partial_hists.reduce(np.add)
    partial_hists.cleanShuffleDependencies()
    return total


def _key_by_group(
    num_groups: int, task: int, partial_hists: Iterator[np.ndarray]
) -> Iterator[tuple[int, np.ndarray]]:
    return ((task % num_groups, hist) for hist in partial_hists)


def _level_histograms(
    pending_stages: Sequence[Trees],
    stage: Trees,
    level: int,
    node_mask: np.ndarray,
    shard: _Shard,
) -> np.ndarray:
    """Build each tree's histograms for the nodes selected by ``node_mask``: the root, or one child per parent."""
    bins, folds, bin_counts, residuals = _update_residuals(pending_stages, shard)
    train_mask = folds != stage.fits.astype(folds.dtype)[:, None]
    if level == 0:
        return np.stack(
            [bin_counts, build_histograms(bins.T, np.where(train_mask, residuals, 0))],
            axis=1,
        )[..., None]
    level_hists, num_parents = [], 1 << (level - 1)
    for tree, tree_residuals in enumerate(residuals):
        node_offsets = stage.nodes(tree, bins, level) - (1 << level)
        row_indices = np.flatnonzero(
            take_unchecked(node_mask[tree], node_offsets) & train_mask[tree]
        )
        level_hists.append(
            histograms(
                take_unchecked(bins.T, row_indices),
                None,
                take_unchecked(tree_residuals, row_indices),
                take_unchecked(node_offsets, row_indices) >> 1,
                num_parents,
            )
        )
    return np.array(level_hists)


def _update_residuals(stages: Sequence[Trees], shard: _Shard) -> _Shard:
    """Return the shard with the predictions of ``stages`` subtracted from its residuals."""
    if not stages:
        return shard
    bins, residuals = shard[0], shard[-1].copy()
    for tree, tree_residuals in enumerate(residuals):
        for stage in stages:
            tree_residuals -= take_unchecked(
                stage.values[tree], stage.leaves(tree, bins)
            )
    return *shard[:-1], residuals


def _update_and_cache_shards(
    spark: SparkSession, stages: Sequence[Trees], shards: RDD
) -> RDD:
    """Apply ``stages`` to the shards' residuals and persist the result. The next pass materializes the cache."""
    broadcast_stages = broadcast_object(spark, stages)
    return shards.map(
        lambda shard: _update_residuals(broadcast_stages.value, shard)
    ).persist(StorageLevel.MEMORY_AND_DISK)


def _build_binned_shards(
    rows: DataFrame, binning: Binning, fits: np.ndarray, baselines: np.ndarray
) -> RDD:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 2 * CHUNK_ROWS):
            bins = binning.apply(to_matrix(chunk["point"]))
            folds = to_vector(chunk["fold"]).astype(np.int16)
            arrays = {
                "bins": bins.T,
                "folds": folds,
                "labels": to_vector(chunk["label"]),
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def unpack(packed: Row) -> _Shard:
        folds = np.frombuffer(packed.folds, np.int16)
        labels = np.frombuffer(packed.labels)
        bins = np.frombuffer(packed.bins, np.uint8).reshape(-1, len(folds))
        return (
            bins.T,
            folds,
            build_histograms(bins, folds != fits[:, None]),
            labels - baselines[:, None],
        )

    return rows.mapInArrow(pack, "bins binary, folds binary, labels binary").rdd.map(
        unpack
    )


def _cache_and_checkpoint(shards: RDD) -> RDD:
    """Cache and checkpoint the shards, so they are reloaded rather than recomputed if an executor is lost."""
    shards.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    shards.count()
    return shards
