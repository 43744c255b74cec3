"""Test that tree training avoids redundant histogram computation without changing the resulting trees."""

import numpy as np
import pyarrow as pa
import pytest

from tests.test_models import make_friedman1
from tillwise.functions import splitting
from tillwise.functions.arrays import with_columns
from tillwise.models import trees
from tillwise.models.holdout import FULL_FIT

POINTS, LABELS = make_friedman1(20_000)
BINNING = trees.Binning(
    np.quantile(POINTS, np.arange(1, splitting.BINS) / splitting.BINS, axis=0).T
)
BINS = BINNING.apply(POINTS)


@pytest.fixture
def counted(monkeypatch) -> list[int]:
    """Record the number of rows passed to each ``histograms`` call."""
    original_histograms = splitting.histograms
    row_counts = []

    def spy_histograms(bins, *args):
        row_counts.append(bins.shape[1])
        return original_histograms(bins, *args)

    monkeypatch.setattr(splitting, "histograms", spy_histograms)
    monkeypatch.setattr(trees, "histograms", spy_histograms)
    return row_counts


@pytest.mark.parametrize(
    "labels",
    [LABELS, np.where(BINS[:, 3] < 20, 0.1, LABELS)],
    ids=["noisy", "partly constant"],
)
def test_histogram_subtraction_scans_only_smaller_sibling(counted, monkeypatch, labels):
    def grow_subtree() -> np.ndarray:
        return splitting.NodeRows(BINS.T, 1 + np.arange(len(labels)) % 2, labels).grow(
            1, 5, np.random.default_rng(0)
        )

    with_subtraction = grow_subtree()
    assert sum(counted) < 4 * len(labels)
    monkeypatch.setattr(splitting, "_SIBLING_ROWS", len(labels))
    without_subtraction = grow_subtree()
    for field in ("node", "feature", "cut", "sizes"):
        assert np.array_equal(with_subtraction[field], without_subtraction[field])
    np.testing.assert_allclose(
        with_subtraction["means"], without_subtraction["means"], rtol=1e-11
    )


def test_shared_node_is_scanned_once_and_each_fit_excludes_its_holdout_fold(counted):
    ids = np.arange(len(LABELS))
    holdout_folds = np.array([0, 1, 2, FULL_FIT])
    table = with_columns(
        pa.table({"id": ids, "fold": ids % 3, "label": LABELS}), point=POINTS
    )
    stumps = trees.Trees.unsplit(holdout_folds, 2, POINTS.shape[1])
    stumps.cuts[:, 1] = [30, 30, 20, 30]
    grower = trees.TreeGrower(BINNING, lambda ids, _: ids % 4, 2, 1)
    histograms = pa.Table.from_batches(
        grower._report(stumps, dict.fromkeys(range(4), [3]), 1, table.to_batches(7000))
    )
    assert histograms.num_rows == len(holdout_folds) and sum(counted) < len(ids)
    for tree, payload in zip(
        histograms["tree"].to_pylist(), histograms["payload"].to_pylist()
    ):
        weights = (
            ids
            % 4
            * (ids % 3 != holdout_folds[tree])
            * (BINS[:, 0] > stumps.cuts[tree, 1])
        )
        expected = [
            [
                np.bincount(feature_bins, values, splitting.BINS)
                for feature_bins in BINS.T
            ]
            for values in (weights, weights * LABELS)
        ]
        np.testing.assert_allclose(np.frombuffer(payload), np.ravel(expected))


@pytest.mark.parametrize("level", range(8))
def test_node_assignments_match_traversal_from_root(level):
    rng = np.random.default_rng(0)
    random_tree = trees.Trees.unsplit(np.array([FULL_FIT]), 7, POINTS.shape[1])
    random_tree.features[0], random_tree.cuts[0] = rng.integers(
        7, size=128
    ), rng.integers(splitting.BINS + 1, size=128)
    nodes = np.ones(len(BINS), int)
    for _ in range(level):
        nodes = 2 * nodes + (
            BINS[np.arange(len(BINS)), random_tree.features[0, nodes]]
            > random_tree.cuts[0, nodes]
        )
    assert np.array_equal(random_tree.nodes(0, BINS, level), nodes)
