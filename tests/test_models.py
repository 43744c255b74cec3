"""Test regressors and classifiers against exact solutions and on holdout accuracy."""

import numpy as np
import pytest

from tests import made_up, textbook
from tests.helpers import to_sorted_pandas, read_pandas
from tillwise.functions.splitting import BINS
from tillwise.models.boosting import BoostedTrees
from tillwise.models.forest import Forest
from tillwise.models.holdout import FULL_FIT, TrainTestData
from tillwise.models.linear import Moments, fit_lassos
from tillwise.models.logistic import LogisticModel
from tillwise.models.mlp import PATIENCE, Network
from tillwise.models.svm import KernelSvm
from tillwise.operators.points import Points
from tillwise.operators.splits import with_test_flag
from tillwise.queries import customers, models
from tillwise.runtime import create_local_dataframe


def load_train_test_split(
    data_dir: str, target: str = "log_future_spent"
) -> tuple[np.ndarray, ...]:
    return textbook.train_test_split(
        read_pandas(data_dir, "customer_segmented"), target
    )


def make_examples(
    spark, points: np.ndarray, labels: np.ndarray, tested: int, folds: int = 0
) -> TrainTestData:
    """Use the first ``tested`` rows as the test set and assign the rest to folds round-robin."""
    fold_ids = [
        FULL_FIT if i < tested else i % max(folds, 1) for i in range(len(points))
    ]
    rows = zip(range(len(points)), points.tolist(), labels.astype(float), fold_ids)
    df = create_local_dataframe(
        spark, rows, "id bigint, point array<double>, label double, fold int"
    )
    train = Points(df.where(df.fold != FULL_FIT), len(points) - tested, points.shape[1])
    return TrainTestData(train, df.where(df.fold == FULL_FIT), folds)


def make_friedman1(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate the Friedman #1 dataset with one uninformative and one constant feature."""
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.random((num_rows, 6)), np.ones(num_rows)])
    signal = (
        10 * np.sin(np.pi * x[:, 0] * x[:, 1])
        + 20 * (x[:, 2] - 0.5) ** 2
        + 10 * x[:, 3]
        + 5 * x[:, 4]
    )
    return x, signal + rng.normal(size=num_rows)


def make_rings(num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    points = np.random.default_rng(2).normal(size=(num_rows, 2))
    return points, np.linalg.norm(points, axis=1) > 1.2


@pytest.mark.parametrize("alpha", [1e-4, 0.01, 0.5])
def test_lasso_is_exact_when_outlier_makes_features_collinear(alpha):
    rng = np.random.default_rng(3)
    raw_features = np.vstack([rng.normal(size=(300, 5)), np.full(5, 3000)])
    points = textbook.z_scores(raw_features[:, [0, 1, 2, 3, 4, 4]])
    labels = raw_features[:, 0] - raw_features[:, 1] + rng.normal(size=301)
    augmented_matrix = np.column_stack([np.ones(301), points, labels])
    (model,) = fit_lassos(
        [
            (
                Moments(
                    augmented_matrix.T @ augmented_matrix, labels.min(), labels.max()
                ),
                alpha,
            )
        ]
    )
    weights = np.array(model.weights)
    neg_gradient = points.T @ (labels - points @ weights - model.intercept) / 301
    assert (np.abs(neg_gradient) <= alpha + 1e-9).all()
    np.testing.assert_allclose(
        neg_gradient[weights != 0], alpha * np.sign(weights[weights != 0]), atol=1e-9
    )


def test_distributed_histograms_and_local_subtrees_produce_same_trees(spark):
    examples = make_examples(spark, *make_friedman1(2400), tested=200)
    local, hybrid, distributed = (
        Forest.fit(examples, 6, 3, max_subtree_rows=max_rows).trees
        for max_rows in (10**6, 700, 1)
    )
    for trees in (hybrid, distributed):
        assert np.array_equal(trees.features, local.features) and np.array_equal(
            trees.cuts, local.cuts
        )
        np.testing.assert_allclose(trees.values, local.values)
        np.testing.assert_allclose(trees.gains, local.gains)
    assert not local.gains[:, -1].any()


def test_constant_labels_produce_no_splits(spark):
    examples = make_examples(spark, make_friedman1(60)[0], np.full(60, 0.1), tested=10)
    forest = Forest.fit(examples, trees=5)
    assert (
        to_sorted_pandas(forest.importances(spark, "abcdefg")).importance.tolist()
        == [0] * 7
    )
    np.testing.assert_allclose(
        to_sorted_pandas(forest.predictions(examples.test)).prediction, 0.1
    )


def test_boosting_splits_and_leaves_are_optimal_for_current_residuals_of_all_rows(
    spark,
):
    points, labels = make_friedman1(5000)
    examples = make_examples(spark, points, labels, tested=0)
    model = BoostedTrees.fit(examples, stages=11)
    residuals = labels - labels.mean()
    bins = model.binning.apply(points)
    trees = model.trees
    assert len(trees.values) == 11 and examples.shards.tasks > 1
    for stage, values in enumerate(trees.values):
        for node in range(1, trees.width):
            in_node = trees.nodes(stage, bins, node.bit_length() - 1) == node
            if in_node.any():
                goes_left = bins[in_node, :, None] <= np.arange(BINS)
                left_sums = np.tensordot(
                    residuals[in_node] - residuals[in_node].mean(), goes_left, 1
                )
                left_counts = goes_left.sum(0)
                gains = left_sums**2 / np.maximum(
                    left_counts * (in_node.sum() - left_counts), 1
                )
                assert gains[
                    trees.features[stage, node], trees.cuts[stage, node]
                ] == pytest.approx(gains.max())
        leaves = trees.leaves(stage, bins)
        for leaf in set(leaves):
            assert values[leaf] == pytest.approx(0.1 * residuals[leaves == leaf].mean())
        residuals = residuals - values[leaves]


@pytest.mark.parametrize(
    "fit",
    [
        pytest.param(lambda examples: Forest.fit(examples, trees=5), id="forest"),
        pytest.param(
            lambda examples: BoostedTrees.fit(examples, stages=6), id="boosting"
        ),
        pytest.param(lambda examples: KernelSvm.fit(examples, landmarks=40), id="svm"),
        pytest.param(
            lambda examples: Network.fit(examples, max_passes=4), id="network"
        ),
    ],
)
def test_out_of_fold_predictions_have_no_label_leakage(spark, fit):
    points, labels = make_rings(600)
    predictions = []
    for label_variant in (labels, labels ^ (np.arange(600) % 3 == 1)):
        examples = make_examples(spark, points, label_variant, tested=0, folds=3)
        predictions.append(
            to_sorted_pandas(fit(examples).predictions(examples.unseen())).drop(
                columns="label"
            )
        )
    before, after = predictions
    np.testing.assert_allclose(
        before[before.fold == 1], after[after.fold == 1], atol=1e-6
    )
    assert not np.allclose(before[before.fold == 0], after[after.fold == 0], atol=1e-6)


@pytest.mark.parametrize("classes", ["overlapping", "separable", "single"])
def test_logistic_regression_converges_despite_extreme_outlier(spark, classes):
    points = np.vstack([make_rings(1500)[0], [[400.0, -90.0]]])
    noise = np.random.default_rng(4).logistic(size=len(points))
    labels = (
        points[:, 0]
        > {"overlapping": noise, "separable": 0, "single": -np.inf}[classes]
    )
    model = LogisticModel.fit(make_examples(spark, points, labels, tested=0)).log_odds
    design = np.column_stack([points, np.ones(len(points))])
    weights = np.array([*model.weights, model.intercept])
    np.testing.assert_allclose(
        design.T @ (labels - (1 + np.tanh(design @ weights / 2)) / 2),
        weights,
        atol=1e-6,
    )


@pytest.mark.parametrize("model", [KernelSvm, Network])
def test_classifiers_separate_rings_and_score_duplicate_points_identically(
    spark, model
):
    points, labels = make_rings(3000)
    points[::3], labels[::3] = points[0], labels[0]
    examples = make_examples(spark, points, labels, tested=600)
    actual = to_sorted_pandas(
        model.fit(examples).predictions(examples.test.repartition(7))
    )
    assert np.mean(actual.prediction == labels[:600]) >= 0.95
    assert len(actual[::3].drop(columns="customer_id").drop_duplicates()) == 1


def test_network_early_stopping_restores_best_weights(spark):
    points, labels = make_rings(1000)
    examples = make_examples(
        spark, points, labels ^ (np.arange(1000) % 4 == 0), tested=0
    )
    network = Network.fit(examples)
    (history,) = network.history
    assert len(history) == np.argmax(history) + PATIENCE + 2
    actual = to_sorted_pandas(
        network.predictions(
            with_test_flag(examples.train.rows, "id", 0.1).where("is_test")
        )
    )
    assert len(actual) == 100 and np.mean(
        actual.prediction == actual.label
    ) == pytest.approx(max(history))


@pytest.mark.parametrize("query", [models.ridge_spend, models.random_forest_spend])
def test_empty_training_set_with_test_rows_raises(spark, tmp_path, query):
    made_up.write_table(tmp_path, "customer_segmented", made_up.customers(1, seed=0))
    with pytest.raises(ValueError, match="training customers"):
        query(spark, str(tmp_path))
