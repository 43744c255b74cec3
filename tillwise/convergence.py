"""Convergence warnings for iterative solvers that reach their iteration limit."""

import warnings
from contextlib import AbstractContextManager


class ConvergenceWarning(UserWarning):
    """Issued when a solver stops before converging and returns the best model found so far."""


def require_convergence() -> AbstractContextManager[None]:
    """Return a context manager that turns ``ConvergenceWarning`` into an error."""
    return warnings.catch_warnings(action="error", category=ConvergenceWarning)
