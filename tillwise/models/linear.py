"""Ridge and lasso regression from a single aggregation.

Least squares depends on the data only through sums of products, which are aggregated per fold in one scan. Each
penalty and fold is then fitted and scored from a small matrix whose size depends only on the number of features.
"""

import warnings
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from tillwise import defaults
from tillwise.convergence import ConvergenceWarning
from tillwise.functions.vectors import dot
from tillwise.models.holdout import FULL_FIT, TrainTestData, to_prediction_log
from tillwise.runtime import create_local_dataframe

MAX_SWEEPS = 10_000
SELECTION_THRESHOLD = 1e-6

_EPSILON = 1e-13
_SWEEPS_PER_SOLVE = 10


@dataclass(frozen=True)
class LinearModel:
    weights: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        return dot(self.weights) + self.intercept


@dataclass(frozen=True)
class LinearPredictor:
    """Scores each row with the linear model for its fold."""

    by_fit: tuple[tuple[int, LinearModel], ...]

    @classmethod
    def of(cls, models: dict[int, LinearModel]) -> "LinearPredictor":
        return cls(tuple(models.items()))

    def predictions(self, df: DataFrame) -> DataFrame:
        cases = [
            when(col("fold") == fit_id, model.prediction())
            for fit_id, model in self.by_fit
        ]
        return to_prediction_log(df, coalesce(*cases).alias("prediction"))


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for least squares: sums of pairwise products of (1, point, label), and the label range."""

    sums: np.ndarray
    lowest_label: float
    highest_label: float

    @classmethod
    def by_group(
        cls, df: DataFrame, group_col: Column | str, num_features: int
    ) -> dict[Hashable, "Moments"]:
        """Collect the moments per group. Intended for low-cardinality keys such as folds or cutoffs."""
        terms = [
            "1D",
            *(f"point[{feature_idx}]" for feature_idx in range(num_features)),
            "label",
        ]
        upper = np.triu_indices(len(terms))
        products = expr(
            f"array({', '.join(f'sum({terms[i]} * {terms[j]})' for i, j in zip(*upper))})"
        )
        moments = {}
        for key, values, min_label, max_label in (
            df.groupBy(group_col)
            .agg(products, F.min("label"), F.max("label"))
            .collect()
        ):
            sums = np.zeros((len(terms), len(terms)))
            sums[upper] = sums.T[upper] = values
            moments[key] = cls(sums, min_label, max_label)
        return dict(sorted(moments.items()))

    def __add__(self, other: "Moments") -> "Moments":
        label_bounds = (
            self.lowest_label,
            self.highest_label,
            other.lowest_label,
            other.highest_label,
        )
        return Moments(self.sums + other.sums, min(label_bounds), max(label_bounds))

    @property
    def rows(self) -> int:
        return int(self.sums[0, 0])

    @property
    def means(self) -> np.ndarray:
        return self.sums[0, 1:] / self.rows

    @property
    def covariance(self) -> np.ndarray:
        """Population covariance matrix of the features and label, with the label in the last row and column."""
        return self.sums[1:, 1:] / self.rows - np.outer(self.means, self.means)

    def with_intercept(self, weights: np.ndarray) -> LinearModel:
        return LinearModel(
            tuple(weights.tolist()), float(self.means[-1] - self.means[:-1] @ weights)
        )

    def mean_squared_error(self, model: LinearModel) -> float:
        residual_coefs = np.array([*model.weights, -1.0])
        return float(
            max(0.0, residual_coefs @ self.covariance @ residual_coefs)
            + (residual_coefs @ self.means + model.intercept) ** 2
        )

    def r2(self, model: LinearModel) -> float:
        """Return the model's R2 on these rows. For constant labels, return 1 for an exact fit and 0 otherwise."""
        if self.lowest_label == self.highest_label:
            return float(
                self.mean_squared_error(model) <= _EPSILON * self.lowest_label**2
            )
        return float(1 - self.mean_squared_error(model) / self.covariance[-1, -1])


def fit_ridge(
    moments: Moments, alpha: float = defaults.RIDGE_ALPHA, standardize: bool = False
) -> LinearModel:
    """Minimize the sum of squared errors plus ``alpha`` times the sum of squared weights.

    With ``standardize``, the weights are penalized as if the features had been z-scored over the same rows.
    """
    cov_xx = moments.covariance[:-1, :-1]
    cov_xy = moments.covariance[:-1, -1]
    scales = np.where(
        standardize & (cov_xx.diagonal() > _EPSILON), cov_xx.diagonal(), 1.0
    )
    return moments.with_intercept(
        np.linalg.solve(cov_xx + np.diag(scales * alpha / moments.rows), cov_xy)
    )


def fit_lassos(problems: Sequence[tuple[Moments, float]]) -> list[LinearModel]:
    """For each (moments, alpha), minimize MSE / 2 plus alpha times the weights' L1 norm by coordinate descent."""
    covariances = np.array([moments.covariance for moments, _ in problems])
    alphas = np.array([alpha for _, alpha in problems])
    cov_xx = covariances[:, :-1, :-1]
    cov_xy = covariances[:, :-1, -1]
    variances = np.maximum(cov_xx.diagonal(axis1=1, axis2=2), _EPSILON)
    weights = np.zeros_like(cov_xy)
    for sweep in range(1, MAX_SWEEPS + 1):
        if sweep % _SWEEPS_PER_SOLVE == 0:
            for problem in zip(cov_xx, cov_xy, alphas, weights):
                _solve_active_set(*problem)
        prev_weights = weights.copy()
        for feature_idx in range(weights.shape[1]):
            weights[:, feature_idx] = 0
            residual_cov = cov_xy[:, feature_idx] - np.vecdot(
                cov_xx[:, feature_idx], weights
            )
            weights[:, feature_idx] = (
                residual_cov - np.clip(residual_cov, -alphas, alphas)
            ) / variances[:, feature_idx]
        if np.abs(weights - prev_weights).max() <= _EPSILON * max(
            1.0, np.abs(weights).max()
        ):
            break
    else:
        max_change = np.abs(weights - prev_weights).max()
        warnings.warn(
            f"Lasso weights still move by {max_change:.1e} after {MAX_SWEEPS} sweeps.",
            ConvergenceWarning,
        )
    return [
        moments.with_intercept(fitted_weights)
        for (moments, _), fitted_weights in zip(problems, weights)
    ]


def _solve_active_set(
    cov_xx: np.ndarray, cov_xy: np.ndarray, alpha: float, weights: np.ndarray
) -> None:
    """Solve directly for the non-zero weights in place, removing any that reach 0 from the active set.

    Coordinate descent converges slowly on nearly collinear features, which a single outlier customer can cause.
    """
    while len(active := np.flatnonzero(weights)):
        active_cov = cov_xx[np.ix_(active, active)]
        active_weights = weights[active]
        neg_gradient = (
            cov_xy[active]
            - active_cov @ active_weights
            - alpha * np.sign(active_weights)
        )
        step = np.linalg.solve(
            active_cov + _EPSILON * np.eye(len(active)), neg_gradient
        )
        shrinkage = -step / active_weights
        weights[active] += step / max(1.0, shrinkage.max())
        if shrinkage.max() <= 1:
            return
        weights[active[shrinkage.argmax()]] = 0


@dataclass(frozen=True)
class PenaltySearch:
    """Grid search results: the mean cross-validated R2 of each lasso penalty."""

    alphas: tuple[float, ...]
    scores: tuple[float, ...]

    @property
    def best_alpha(self) -> float:
        """The alpha with the highest score. Ties go to the smallest alpha."""
        return min(
            alpha
            for alpha, score in zip(self.alphas, self.scores)
            if score == max(self.scores)
        )

    def table(self, spark: SparkSession) -> DataFrame:
        grid = enumerate(zip(self.alphas, self.scores), start=1)
        rows = [
            (grid_no, alpha, score, alpha == self.best_alpha)
            for grid_no, (alpha, score) in grid
        ]
        return create_local_dataframe(
            spark, rows, "grid_no int, alpha double, mean_r2 double, is_best boolean"
        )


class LinearFits:
    """Fits linear models keyed by fit ID. The training rows are scanned only once, on construction."""

    def __init__(self, data: TrainTestData):
        if data.train.count < (2 if data.folds else 1):
            raise ValueError("There are too few training customers to fit a model.")
        self._examples = data
        self._by_fold = Moments.by_group(data.train.rows, "fold", data.train.dimensions)
        self._seen_by = {
            fit_id: reduce(
                add,
                [moments for fold, moments in self._by_fold.items() if fold != fit_id],
            )
            for fit_id in data.fits.tolist()
        }

    def ridge(self, alpha: float = defaults.RIDGE_ALPHA) -> dict[int, LinearModel]:
        return {
            fit_id: fit_ridge(moments, alpha)
            for fit_id, moments in self._seen_by.items()
        }

    def lasso(self, alpha: float) -> dict[int, LinearModel]:
        return dict(
            zip(
                self._seen_by,
                fit_lassos([(moments, alpha) for moments in self._seen_by.values()]),
            )
        )

    def search_lasso(
        self, alphas: Sequence[float] = defaults.LASSO_ALPHAS
    ) -> PenaltySearch:
        models = iter(
            fit_lassos(
                [
                    (self._seen_by[fold], alpha)
                    for alpha in alphas
                    for fold in self._by_fold
                ]
            )
        )
        scores = [
            np.mean(
                [val_moments.r2(next(models)) for val_moments in self._by_fold.values()]
            )
            for _ in alphas
        ]
        return PenaltySearch(tuple(alphas), tuple(map(float, scores)))

    def predictions(self, models: dict[int, LinearModel]) -> DataFrame:
        return LinearPredictor.of(models).predictions(self._examples.unseen())

    def lasso_selection(self, alpha: float, feature_names: Sequence[str]) -> DataFrame:
        """Return each feature's coefficient and selection status from the lasso fitted on all training rows."""
        model = self.lasso(alpha)[FULL_FIT]
        statuses = [
            "RETAINED" if abs(weight) > SELECTION_THRESHOLD else "DROPPED"
            for weight in model.weights
        ]
        model_summary = (alpha, model.intercept, statuses.count("RETAINED"))
        return create_local_dataframe(
            self._examples.test.sparkSession,
            [
                (*feature_row, *model_summary)
                for feature_row in zip(feature_names, model.weights, statuses)
            ],
            "feature string, coefficient double, status string, alpha double, intercept double, retained_count int",
        )
