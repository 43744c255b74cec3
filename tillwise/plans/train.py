"""Stage three: fit four spend regressors and three high-value classifiers, and report their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tillwise import defaults
from tillwise.models.contest import compare_classifiers, compare_regressors
from tillwise.models.holdout import Holdout
from tillwise.operators.bootstrap import accuracy_intervals, r2_intervals
from tillwise.operators.metrics import (
    classification_metrics,
    fold_scores,
    model_scores,
    regression_metrics,
)
from tillwise.operators.profiling import round_float_columns
from tillwise.operators.roc import roc_auc, roc_curves
from tillwise.plans.layout import OutputLayout
from tillwise.runtime import checkpoint, run_concurrently, write_through
from tillwise.schemas import SEGMENTED_CUSTOMERS
from tillwise.sources.stage_tables import read_input, write_output

REPORT_DECIMALS = 4


def train_and_evaluate(
    spark: SparkSession,
    customers_path: str,
    layout: OutputLayout,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Run the stage and return one row of unrounded scores per model.

    Both targets share one train/test split. All metrics and the saved predictions come from the same prediction log.
    """
    holdout = Holdout.of(
        read_input(spark, customers_path, SEGMENTED_CUSTOMERS), seed=seed
    )
    regressors, classifiers = run_concurrently(
        spark, lambda: compare_regressors(holdout), lambda: compare_classifiers(holdout)
    )
    predictions = write_through(regressors.log.union(classifiers.log).hint("rebalance"))

    summary, *_ = run_concurrently(
        spark,
        lambda: _summarize_metrics(predictions, holdout.scaler.rows),
        lambda: write_output(
            predictions.filter(isnull("fold")), layout.test_predictions
        ),
        lambda: layout.write_reports(
            spark,
            lasso_penalties=lambda: regressors.penalty_search,
            lasso_coefficients=lambda: regressors.lasso_selection,
            feature_importances=lambda: regressors.importances,
            fold_scores=lambda: round_float_columns(
                fold_scores(predictions), REPORT_DECIMALS
            ),
            roc_curves=lambda: roc_curves(predictions),
            regression_leaderboard=lambda: round_float_columns(
                regression_metrics(predictions), REPORT_DECIMALS
            ),
            classification_leaderboard=lambda: round_float_columns(
                classification_metrics(predictions), REPORT_DECIMALS
            ),
        ),
    )
    layout.write_reports(
        spark, model_report=lambda: round_float_columns(summary, REPORT_DECIMALS)
    )
    return summary


def _summarize_metrics(predictions: DataFrame, train_rows: int) -> DataFrame:
    """Return each model's test and cross-validation scores, ROC AUC and bootstrap confidence interval."""
    auc_scores, *intervals = run_concurrently(
        predictions.sparkSession,
        lambda: roc_auc(predictions),
        lambda: r2_intervals(predictions),
        lambda: accuracy_intervals(predictions),
    )
    r2_ci, accuracy_ci = (df.select("model", "ci_low", "ci_high") for df in intervals)
    scores = model_scores(predictions)
    return checkpoint(
        scores.select(
            "model",
            "task",
            lit(train_rows).cast("long").alias("train_rows"),
            *scores.columns[2:]
        )
        .join(auc_scores.select("model", "auc"), "model", "left")
        .join(r2_ci.union(accuracy_ci), "model")
    )
