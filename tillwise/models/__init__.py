"""Spend regressors and high-value classifiers with data-parallel training."""
