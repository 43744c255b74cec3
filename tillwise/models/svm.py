"""An RBF-kernel support vector machine that scales linearly with the number of customers.

The decision function uses a Nystroem approximation with a bounded set of landmarks (Williams and Seeger, 2001). It is
fitted to all rows by Newton's method on a slightly smoothed hinge loss (Chapelle, 2007), one pass per iteration.
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, explode, var_pop

from tillwise import defaults
from tillwise.convergence import ConvergenceWarning
from tillwise.functions.arrays import to_matrix, to_vector
from tillwise.functions.geometry import DistancePrefilter, paired_squared_distances
from tillwise.models.holdout import TrainTestData, to_prediction_log, predict_by_fold
from tillwise.operators.points import Shards
from tillwise.operators.sampling import sample_by_key
from tillwise.runtime import checkpoint

COST = 1.0
NUM_LANDMARKS = 256
MAX_ITERATIONS = 50

# Half-width of the smoothed hinge's quadratic region. The first step widens it so the problem becomes least squares.
_HINGE_SMOOTHING = 0.25
_INITIAL_HINGE_SMOOTHING = 1.0
_INITIAL_DAMPING = 0.3
_CONVERGENCE_TOLERANCE = 5e-4
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class KernelSvm:
    """A kernel SVM with one row of ``weights`` per fit: a weight for each landmark, followed by the intercept."""

    landmarks: np.ndarray
    gamma: float
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        data: TrainTestData,
        cost: float = COST,
        landmarks: int = NUM_LANDMARKS,
        seed: int = defaults.SEED,
    ) -> "KernelSvm":
        """Train one SVM per fit, with gamma = 1 / (number of features * variance of all feature values)."""
        shards, fit_ids = data.shards, data.fits
        variance = (
            shards.rows.select(explode("point").alias("value"))
            .agg(var_pop("value"))
            .first()[0]
        )
        gamma = 1 / (data.train.dimensions * variance) if variance else 1.0
        sample_df = sample_by_key(shards.rows, "id", landmarks, data.train.count, seed)
        landmark_points = np.unique(to_matrix(sample_df.toArrow()["point"]), axis=0)

        # Penalize the decision function's squared norm. The small ridge keeps the matrix invertible when
        # landmarks are near-duplicates.
        penalty = (
            np.pad(_rbf_kernel(landmark_points, landmark_points, gamma), (0, 1))
            + 1e-6 * np.eye(len(landmark_points) + 1)
        ) / cost
        initial_totals = _aggregate_hinge_loss(
            shards,
            landmark_points,
            gamma,
            np.zeros((len(fit_ids), len(penalty))),
            fit_ids,
            _INITIAL_HINGE_SMOOTHING,
        )
        solvers = [
            _DampedNewtonSolver(penalty, gradient, hessian)
            for _, gradient, hessian in initial_totals
        ]
        for _ in range(MAX_ITERATIONS):
            if not (
                active := [
                    fit_idx
                    for fit_idx, solver in enumerate(solvers)
                    if not solver.has_converged
                ]
            ):
                break
            trial_weights = np.array([solvers[fit_idx].trial for fit_idx in active])
            for fit_idx, totals in zip(
                active,
                _aggregate_hinge_loss(
                    shards,
                    landmark_points,
                    gamma,
                    trial_weights,
                    fit_ids[active],
                    _HINGE_SMOOTHING,
                ),
            ):
                solvers[fit_idx].advance(*totals)
        else:
            warnings.warn(
                f"The support vector machine has not converged after {MAX_ITERATIONS} steps.",
                ConvergenceWarning,
            )
        return cls(
            landmark_points, gamma, np.array([solver.best for solver in solvers])
        )

    def predictions(self, df: DataFrame) -> DataFrame:
        """Return each row's ``margin`` (decision value) and ``prediction`` (1 if the margin is positive)."""

        def compute_margins(points: np.ndarray, fit_idx: int) -> np.ndarray:
            # Sum row by row so that identical points get identical margins regardless of batching.
            weights = self.weights[fit_idx]
            blocks = np.array_split(points, -(-len(points) // 128))
            sums = [
                (_rbf_kernel(block, self.landmarks, self.gamma) * weights[:-1]).sum(
                    axis=1
                )
                for block in blocks
            ]
            return np.concatenate(sums) + weights[-1]

        scored_df = to_prediction_log(
            df, predict_by_fold(compute_margins).alias("margin")
        )
        return scored_df.withColumn("prediction", (col("margin") > 0).cast("double"))


@dataclass(frozen=True)
class CalibratedSvm:
    """An SVM whose margins are converted to probabilities by Platt scaling (Platt, 1999)."""

    machine: KernelSvm
    slope: float
    intercept: float

    @classmethod
    def fit(cls, data: TrainTestData, seed: int = defaults.SEED) -> "CalibratedSvm":
        """Fit and calibrate the SVM. Calibration uses only out-of-fold margins, so ``data`` must have folds."""
        svm = KernelSvm.fit(data, seed=seed)
        margins_df = svm.predictions(data.shards.rows)
        out_of_fold_df = checkpoint(
            margins_df.select(
                "label", array_to_vector(array("margin")).alias("features")
            )
        )
        calibrator = LogisticRegression(family="binomial").fit(out_of_fold_df)
        return cls(svm, float(calibrator.coefficients[0]), calibrator.intercept)

    def predictions(self, df: DataFrame) -> DataFrame:
        """Return the SVM's predictions with the class-1 probability added as ``score``."""
        log_odds = col("margin") * self.slope + self.intercept
        return self.machine.predictions(df).withColumn(
            "score", 1 / (1 + exp(-log_odds))
        )


class _DampedNewtonSolver:
    """Minimizes the loss of a single fit using damped Newton steps.

    Where data is sparse, few points fall in the hinge's quadratic region and an undamped step overshoots. Steps are
    damped with a multiple of the least-squares Hessian, reduced after an accepted step and raised after a rejected one.
    """

    def __init__(
        self,
        penalty: np.ndarray,
        gradient_at_zero: np.ndarray,
        hessian_at_zero: np.ndarray,
    ):
        self._penalty = penalty
        self._brake = hessian_at_zero
        self._damping = _INITIAL_DAMPING
        self._loss = np.inf
        self.best = self.trial = -np.linalg.solve(
            hessian_at_zero + penalty, gradient_at_zero
        )
        self.has_converged = False

    def advance(
        self, hinge_loss: float, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Accept or reject ``trial`` given its hinge loss and derivatives, then compute the next trial weights."""
        loss = hinge_loss + self.trial @ self._penalty @ self.trial / 2
        if loss <= self._loss:
            self.best, self._loss, self._damping = self.trial, loss, self._damping / 2
            self._gradient, self._hessian = (
                gradient + self._penalty @ self.best,
                hessian + self._penalty,
            )
        else:
            self._damping *= 4
        step = np.linalg.solve(
            self._hessian + self._damping * self._brake, self._gradient
        )
        self.trial, self.has_converged = (
            self.best - step,
            self._gradient @ step <= _CONVERGENCE_TOLERANCE * self._loss,
        )


def _rbf_kernel(points: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-gamma * paired_squared_distances(points[:, None], landmarks[None]))


def _aggregate_hinge_loss(
    shards: Shards,
    landmarks: np.ndarray,
    gamma: float,
    weights: np.ndarray,
    fit_ids: np.ndarray,
    smoothing: float,
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Return each fit's total smoothed hinge loss, gradient and Hessian at the given weights."""
    num_params = weights.shape[1]

    def compute_loss_derivatives(chunk: pa.Table) -> np.ndarray:
        prefilter = DistancePrefilter(landmarks)
        totals = np.zeros((len(fit_ids), num_params + 2, num_params))
        for batch in chunk.to_batches(_BLOCK_ROWS):
            design = np.ones((batch.num_rows, num_params))
            for row_slice, squared_distances in prefilter.blocks(
                to_matrix(batch["point"])
            ):
                design[row_slice, :-1] = np.exp(
                    np.maximum(-gamma * squared_distances, -100)
                )
            signs = 2 * to_vector(batch["label"]) - 1
            in_train_folds = to_vector(batch["fold"]) != fit_ids[:, None]
            margin_violations = (
                np.maximum(1 + smoothing - signs * (weights @ design.T), 0)
                * in_train_folds
            )
            slopes = np.minimum(margin_violations / (2 * smoothing), 1)
            totals[:, 0, 0] += (slopes * (margin_violations - slopes * smoothing)).sum(
                axis=1
            )
            totals[:, 1] -= (slopes * signs) @ design
            for fit_totals, fit_violations in zip(totals, margin_violations):
                quadratic_rows = design[
                    (fit_violations > 0) & (fit_violations <= 2 * smoothing)
                ]
                fit_totals[2:] += quadratic_rows.T @ quadratic_rows / (2 * smoothing)
        return totals

    return [
        (fit_totals[0, 0], fit_totals[1], fit_totals[2:])
        for fit_totals in shards.total(compute_loss_derivatives)
    ]
