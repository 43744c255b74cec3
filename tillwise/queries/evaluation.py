"""Evaluation metrics, ROC curves and confidence intervals computed from the prediction log."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import bootstrap, metrics, roc
from tillwise.sources.tables import read_table


def fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model per fold and on the test set to help identify outlier folds."""
    return metrics.fold_scores(read_table(spark, data_dir, "prediction_log"))


FOLD_SCORES_SQL = """
    SELECT model, task, fold, count(*) AS customers,
           CASE WHEN task = 'classification' THEN avg((prediction = label)::INT)
                WHEN min(label) < max(label) THEN 1 - avg(error) / var_pop(label)
                ELSE (avg(error) = 0)::INT END AS score,
           if(task = 'regression', sqrt(avg(error)), NULL) AS rmse
    FROM (SELECT *, pow(prediction - label, 2) AS error FROM prediction_log)
    WHERE task IN ('regression', 'classification') GROUP BY model, task, fold
"""
_MODEL_SCORES_SQL = f"""
    SELECT model, task, coalesce(max(customers) FILTER (fold IS NULL), 0) AS test_rows,
           max(rmse) FILTER (fold IS NULL) AS test_rmse, max(score) FILTER (fold IS NULL) AS test_score,
           avg(score) FILTER (fold IS NOT NULL) AS cv_mean, stddev_pop(score) FILTER (fold IS NOT NULL) AS cv_std
    FROM ({FOLD_SCORES_SQL}) GROUP BY model, task
"""


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's test RMSE, test R2 and cross-validated R2."""
    return metrics.regression_metrics(read_table(spark, data_dir, "prediction_log"))


REGRESSION_METRICS_SQL = f"""
    SELECT model, test_rows, test_rmse, test_score AS test_r2, cv_mean AS cv_r2
    FROM ({_MODEL_SCORES_SQL}) WHERE task = 'regression'
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's test accuracy and the mean and standard deviation of its fold accuracies."""
    return metrics.classification_metrics(read_table(spark, data_dir, "prediction_log"))


CLASSIFICATION_METRICS_SQL = f"""
    SELECT model, test_rows, test_score AS test_accuracy, cv_mean, cv_std
    FROM ({_MODEL_SCORES_SQL}) WHERE task = 'classification'
"""

_SCORED_SQL = "SELECT * FROM prediction_log WHERE task = 'classification' AND fold IS NULL AND score IS NOT NULL"


def roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's exact ROC curve on the test set."""
    return roc.roc_curves(read_table(spark, data_dir, "prediction_log"))


ROC_CURVES_SQL = f"""
    WITH steps AS (
        SELECT model, score, count(*) FILTER (label = 1) AS p, count(*) FILTER (label != 1) AS n
        FROM ({_SCORED_SQL}) GROUP BY model, score
    ),
    corners AS (
        SELECT model, score, sum(n) OVER downward / sum(n) OVER whole AS fpr,
               sum(p) OVER downward / sum(p) OVER whole AS tpr
        FROM steps
        WINDOW whole AS (PARTITION BY model), downward AS (PARTITION BY model ORDER BY score DESC)
        QUALIFY sum(p) OVER whole > 0 AND sum(n) OVER whole > 0 AND (
            row_number() OVER downward = 1
            OR p IS DISTINCT FROM lead(p) OVER downward OR n IS DISTINCT FROM lead(n) OVER downward
        )
    )
    SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point_no, score AS threshold, fpr, tpr
    FROM corners
    UNION ALL SELECT DISTINCT model, 0, NULL, 0, 0 FROM corners
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under each classifier's ROC curve."""
    return roc.roc_auc(read_table(spark, data_dir, "prediction_log"))


ROC_AUC_SQL = f"""
    SELECT model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label != 1) AS negatives,
           (sum(midrank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
                  + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS midrank
        FROM ({_SCORED_SQL})
    )
    GROUP BY model
"""


def bootstrap_r2_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each regressor's test R2."""
    return bootstrap.r2_intervals(read_table(spark, data_dir, "prediction_log"))


def bootstrap_accuracy_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each classifier's test accuracy."""
    return bootstrap.accuracy_intervals(read_table(spark, data_dir, "prediction_log"))
