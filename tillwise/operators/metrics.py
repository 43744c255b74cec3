"""Evaluation metrics for logged predictions.

A *prediction log* has one row per ``model`` and ``customer_id``, with ``task``, ``label``, ``prediction``, the
positive-class ``score``, and a ``fold`` that is null on test rows. One grouped aggregation evaluates all models
and folds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

REGRESSION = "regression"
CLASSIFICATION = "classification"


def r_squared(error: Column, variance: Column, labels_vary: Column) -> Column:
    """Compute R2 as ``1 - error / variance``. For constant labels, return 1 for an exact fit and 0 otherwise."""
    return (
        when(labels_vary, 1 - try_divide(error, variance))
        .when(error == 0, 1.0)
        .otherwise(0.0)
    )


def mean_squared_error() -> Column:
    return avg((col("prediction") - col("label")) ** 2)


def r2() -> Column:
    return r_squared(
        mean_squared_error(), var_pop("label"), F.min("label") < F.max("label")
    )


def accuracy() -> Column:
    return avg((col("prediction") == col("label")).cast("int"))


def filter_test_rows(predictions: DataFrame, task: str) -> DataFrame:
    """Return the test rows for the given task."""
    return predictions.filter((col("task") == task) & isnull("fold"))


def fold_scores(predictions: DataFrame) -> DataFrame:
    """Compute each model's ``score`` per fold, with the test set reported under a null fold.

    The score is R2 for regression and accuracy for classification; ``rmse`` is set only for regression.
    """
    is_regression = col("task") == REGRESSION
    return (
        predictions.filter(col("task").isin(REGRESSION, CLASSIFICATION))
        .groupBy("model", "task", "fold")
        .agg(
            count("*").alias("customers"),
            when(is_regression, r2()).otherwise(accuracy()).alias("score"),
            when(is_regression, sqrt(mean_squared_error())).alias("rmse"),
        )
    )


def model_scores(predictions: DataFrame) -> DataFrame:
    """Return each model's test score and the mean and population standard deviation of its fold scores."""
    by_model = fold_scores(predictions).groupBy("model", "task")
    is_test = isnull("fold")
    return by_model.agg(
        F.sum(when(is_test, col("customers")).otherwise(0)).alias("test_rows"),
        F.max(when(is_test, col("score"))).alias("test_score"),
        F.max(when(is_test, col("rmse"))).alias("test_rmse"),
        avg(when(~is_test, col("score"))).alias("cv_mean"),
        stddev_pop(when(~is_test, col("score"))).alias("cv_std"),
    )


def regression_metrics(predictions: DataFrame) -> DataFrame:
    scores = model_scores(predictions.filter(col("task") == REGRESSION))
    return scores.selectExpr(
        "model", "test_rows", "test_rmse", "test_score AS test_r2", "cv_mean AS cv_r2"
    )


def classification_metrics(predictions: DataFrame) -> DataFrame:
    scores = model_scores(predictions.filter(col("task") == CLASSIFICATION))
    return scores.selectExpr(
        "model", "test_rows", "test_score AS test_accuracy", "cv_mean", "cv_std"
    )


def fold_accuracies(predictions: DataFrame) -> DataFrame:
    """Return the row count, correct prediction count and accuracy per fold for a single classifier."""
    correct = count_if(col("prediction") == col("label"))
    return (
        predictions.filter("fold IS NOT NULL")
        .groupBy("fold")
        .agg(
            count("*").alias("customers"),
            correct.alias("correct"),
            accuracy().alias("accuracy"),
        )
    )
