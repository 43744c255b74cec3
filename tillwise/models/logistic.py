"""Logistic regression using Newton's method, with one pass over the shards per iteration.

Newton's method reaches the optimum to within rounding error, so the probabilities do not depend on the order in
which features were summed, as they would with an optimizer that stops at an approximate solution.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import exp

from tillwise.functions.arrays import to_matrix, to_vector
from tillwise.models.holdout import TrainTestData
from tillwise.models.linear import LinearModel

L2_PENALTY = 1.0
MAX_ITERATIONS = 200

_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LogisticModel:
    log_odds: LinearModel

    @classmethod
    def fit(
        cls, data: TrainTestData, l2_penalty: float = L2_PENALTY
    ) -> "LogisticModel":
        """Minimize the summed log loss plus ``l2_penalty / 2`` times the squared norm of the weights and intercept.

        Regularization keeps the coefficients finite even if the data is linearly separable or has only one class.
        """
        num_params = data.train.dimensions + 1
        best_params = np.zeros(num_params)
        step = np.zeros(num_params)
        best_loss = np.inf
        for _ in range(MAX_ITERATIONS):
            trial_params = best_params - step
            totals = data.shards.total(partial(_compute_loss_derivatives, trial_params))
            if (
                loss := totals[0, 0] + l2_penalty * trial_params @ trial_params / 2
            ) > best_loss:
                step /= 2
                continue
            best_params = trial_params
            best_loss = loss
            gradient = totals[1] + l2_penalty * trial_params
            step = np.linalg.solve(
                totals[2:] + l2_penalty * np.eye(num_params), gradient
            )
            if gradient @ step <= _CONVERGENCE_TOLERANCE * loss:
                intercept, *weights = (best_params - step).tolist()
                return cls(LinearModel(tuple(weights), intercept))
        raise ArithmeticError(
            f"The logistic regression has not converged after {MAX_ITERATIONS} steps."
        )

    def probability(self) -> Column:
        """Return the class-1 probability for each ``point``."""
        return 1 / (1 + exp(-self.log_odds.prediction()))


def _compute_loss_derivatives(weights: np.ndarray, chunk: pa.Table) -> np.ndarray:
    """Return the summed log loss (row 0), its gradient (row 1) and its Hessian (remaining rows)."""
    design = np.column_stack([np.ones(len(chunk)), to_matrix(chunk["point"])])
    labels = to_vector(chunk["label"])
    log_odds = design @ weights
    probs = np.exp(-np.logaddexp(0, -log_odds))
    loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
    hessian = design.T * (probs * (1 - probs)) @ design
    return np.vstack([np.full(len(weights), loss), (probs - labels) @ design, hessian])
