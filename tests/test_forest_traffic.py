"""Test the shuffle volume of random forest training."""

import numpy as np
import pytest

from tests.test_models import make_friedman1, make_examples
from tillwise.models import trees
from tillwise.models.forest import Forest


@pytest.fixture
def sent(spark, monkeypatch) -> list:
    """Record the output bytes of each ``mapInArrow`` call in a separate accumulator."""
    dataframe_cls = type(spark.range(0))
    accumulators = []
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        accumulators.append(output_bytes := spark.sparkContext.accumulator(0))

        def count_output_bytes(batches):
            for batch in func(batches):
                output_bytes.add(batch.nbytes)
                yield batch

        return original_map_in_arrow(df, count_output_bytes, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    return accumulators


def test_rows_are_not_shuffled_once_per_tree(spark, sent):
    num_rows, num_trees = 4000, 100
    Forest.fit(
        make_examples(spark, *make_friedman1(num_rows), tested=0, folds=3),
        num_trees,
        3,
        max_subtree_rows=1500,
    )
    assert 0 < sent[-1].value < 2 * num_rows * 4 * num_trees


def test_node_bundling_does_not_change_trees(spark, monkeypatch):
    examples = make_examples(spark, *make_friedman1(2000), tested=0, folds=2)
    bundled = Forest.fit(examples, 3, 5, max_subtree_rows=800).trees
    monkeypatch.setattr(trees, "_BUNDLE_NODES", 1)
    unbundled = Forest.fit(examples, 3, 5, max_subtree_rows=800).trees
    assert np.array_equal(bundled.features, unbundled.features) and np.array_equal(
        bundled.cuts, unbundled.cuts
    )
    assert np.array_equal(bundled.values, unbundled.values, equal_nan=True)


def test_row_count_per_bundle_is_bounded(spark):
    points, labels = make_friedman1(8000)
    examples = make_examples(spark, points, labels, tested=0)
    forest = Forest.fit(examples, 20, 5)
    small_nodes = [
        (tree, node, forest.trees.path(tree, node))
        for tree in range(20)
        for node in range(32, 64)
    ]
    bundles = trees.TreeGrower(forest.binning, None, 6, 1000)._bundles(
        examples.shards.rows, 8000, small_nodes, len(small_nodes)
    )
    assert sorted(entry for bundle in bundles for entry in bundle) == small_nodes
    node_assignments = [
        forest.trees.nodes(tree, forest.binning.apply(points), 5) for tree in range(20)
    ]
    assert (
        max(
            np.any(
                [node_assignments[tree] == node for tree, node, _ in bundle], axis=0
            ).sum()
            for bundle in bundles
        )
        < 2500
    )


def test_histogram_shuffle_size_is_independent_of_shard_count(spark, sent):
    for num_rows in (20_000, 45_000):
        Forest.fit(
            make_examples(spark, *make_friedman1(num_rows), tested=0),
            2,
            1,
            max_subtree_rows=1000,
        )
    assert len(sent) == 2 and sent[0].value == sent[1].value > 0


def test_shuffle_size_less_than_doubles_with_10x_trees(spark, sent):
    examples = make_examples(spark, *make_friedman1(4000), tested=0, folds=3)
    shuffle_bytes = []
    for num_trees in (20, 200):
        Forest.fit(examples, num_trees, 3, max_subtree_rows=1500)
        shuffle_bytes.append(sent[-1].value)
    assert 0 < shuffle_bytes[1] < 2 * shuffle_bytes[0]
