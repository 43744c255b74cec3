"""Tests for the parallelism of boosting's many short passes over the data."""

import numpy as np

from tests.test_models import make_friedman1, make_examples
from tillwise.models import boosting


def test_uses_one_task_per_core_and_trees_are_independent_of_parallelism(
    spark, monkeypatch
):
    examples = make_examples(spark, *make_friedman1(30_000), tested=0, folds=2)
    grow_stage = boosting._grow_stage
    partition_counts, ensembles = [], []

    def grow_stage_spy(shards, *args):
        partition_counts.append(shards.getNumPartitions())
        return grow_stage(shards, *args)

    monkeypatch.setattr(boosting, "_grow_stage", grow_stage_spy)
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    for cores in (1, 3):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        ensembles.append(boosting.BoostedTrees.fit(examples, stages=2).trees)
    assert partition_counts == [1, 1, 3, 3]
    assert np.array_equal(
        ensembles[0].features, ensembles[1].features
    ) and np.array_equal(ensembles[0].cuts, ensembles[1].cuts)
    np.testing.assert_allclose(ensembles[0].values, ensembles[1].values)
