"""Test ROC curves on a synthetic prediction log, and bootstrap intervals against naive resampling."""

import numpy as np
import pytest
from tests.helpers import read_pandas
from tillwise.operators.bootstrap import accuracy_intervals, r2_intervals
from tillwise.operators.roc import roc_auc, roc_curves
from tillwise.runtime import create_local_dataframe
from tillwise.schemas import PREDICTION_LOG
from tillwise.sources.tables import read_table


def make_prediction_log(spark, labels: list[int], scores: list[float]):
    rows = [
        (i, "m", "classification", None, float(labels[i]), 0.0, score)
        for i, score in enumerate(scores)
    ]
    return create_local_dataframe(spark, rows, PREDICTION_LOG)


def resamples_by_model(data_dir: str, task: str):
    """Yield each model's test labels, predictions and row indices for 10,000 bootstrap resamples."""
    prediction_log = read_pandas(data_dir, "prediction_log")
    for _, test_rows in prediction_log[
        (prediction_log.task == task) & prediction_log.fold.isna()
    ].groupby("model"):
        resample_indices = np.random.default_rng(0).integers(
            len(test_rows), size=(10_000, len(test_rows))
        )
        yield test_rows.label.to_numpy(), test_rows.prediction.to_numpy(), resample_indices


def assert_plausible_interval(row, scores: np.ndarray) -> None:
    p1, p5, p95, p99 = np.percentile(scores, [1, 5, 95, 99])
    assert p1 <= row.ci_low <= p5 and p95 <= row.ci_high <= p99


def test_roc_auc_gives_half_credit_for_tied_scores(spark):
    assert roc_auc(
        make_prediction_log(spark, [0, 0, 1, 1], [0.2, 0.5, 0.5, 0.9])
    ).first() == ("m", 2, 2, 0.875)


def test_roc_curve_drops_collinear_points(spark):
    curve = roc_curves(
        make_prediction_log(
            spark, [1] * 10 + [0] * 10, [1 - rank / 32 for rank in range(20)]
        )
    )
    expected = [(0, None, 0, 0), (1, 1, 0, 0.1), (2, 23 / 32, 0, 1), (3, 13 / 32, 1, 1)]
    assert sorted(row[1:] for row in curve.collect()) == expected
