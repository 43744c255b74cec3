"""Spend regressors and high-value classifiers, fitted on the labelled customers or on the ledger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.defaults import FOLDS
from tillwise.models import forecast
from tillwise.models.boosting import BoostedTrees
from tillwise.models.contest import compare_classifiers, compare_regressors
from tillwise.models.forest import Forest
from tillwise.models.holdout import TrainTestData
from tillwise.models.knn import NearestVoters
from tillwise.models.linear import LinearFits
from tillwise.models.mlp import Network
from tillwise.models.svm import CalibratedSvm, KernelSvm
from tillwise.operators import metrics
from tillwise.queries.ledger import read_sales
from tillwise.queries.splits import (
    STANDARDIZE_HOLDOUT_SQL,
    STRATIFIED_KFOLD_ASSIGNMENT_SQL,
    read_holdout,
)
from tillwise.schemas import MODEL_FEATURES

_REGRESSION_COLUMNS = ("label", "prediction")
_CLASS_LABEL_EXPR = "int(label) AS label"
_CLASS_PREDICTION_EXPR = "int(prediction) AS prediction"
_PROBABILITY_EXPR = "score AS probability"


def lasso_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-fold cross-validation score for each lasso alpha."""
    return (
        LinearFits(read_holdout(spark, data_dir).for_regression(FOLDS))
        .search_lasso()
        .table(spark)
    )


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features lasso selects at the best alpha."""
    linear_models = LinearFits(read_holdout(spark, data_dir).for_regression(FOLDS))
    return linear_models.lasso_selection(
        linear_models.search_lasso().best_alpha, MODEL_FEATURES
    )


def ridge_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log spend for the test set using ridge regression."""

    def fit_predict_ridge(dataset: TrainTestData) -> DataFrame:
        linear_models = LinearFits(dataset)
        return linear_models.predictions(linear_models.ridge())

    return _get_test_predictions(
        read_holdout(spark, data_dir).for_regression(),
        fit_predict_ridge,
        *_REGRESSION_COLUMNS,
    )


def random_forest_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log spend for the test set using a random forest."""
    dataset = read_holdout(spark, data_dir).for_regression()
    return _get_test_predictions(
        dataset, _make_fit_predict(Forest), *_REGRESSION_COLUMNS
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's feature importances."""
    return Forest.fit(read_holdout(spark, data_dir).for_regression()).importances(
        spark, MODEL_FEATURES
    )


def gradient_boosting_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log spend for the test set using gradient-boosted trees."""
    dataset = read_holdout(spark, data_dir).for_regression()
    return _get_test_predictions(
        dataset, _make_fit_predict(BoostedTrees), *_REGRESSION_COLUMNS
    )


def regression_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four regressors on test RMSE, test R2 and cross-validated R2."""
    return metrics.regression_metrics(
        compare_regressors(read_holdout(spark, data_dir)).log
    )


def svm_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test customers using a support vector machine (SVM) with an RBF kernel."""
    dataset = read_holdout(spark, data_dir).for_classification()
    return _get_test_predictions(
        dataset,
        _make_fit_predict(KernelSvm),
        _CLASS_LABEL_EXPR,
        "margin",
        _CLASS_PREDICTION_EXPR,
    )


def svm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the SVM's test margins to probabilities calibrated on out-of-fold margins."""
    dataset = read_holdout(spark, data_dir).for_classification(FOLDS)
    return _get_test_predictions(
        dataset,
        _make_fit_predict(CalibratedSvm),
        _CLASS_LABEL_EXPR,
        "margin",
        _PROBABILITY_EXPR,
    )


def mlp_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test customers using a small multilayer perceptron."""
    dataset = read_holdout(spark, data_dir).for_classification()
    return _get_test_predictions(
        dataset,
        _make_fit_predict(Network),
        _CLASS_LABEL_EXPR,
        _PROBABILITY_EXPR,
        _CLASS_PREDICTION_EXPR,
    )


def knn_high_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test customers, classified by the vote of their five nearest training customers."""
    dataset = read_holdout(spark, data_dir).for_classification()
    predictions = NearestVoters.fit(dataset).predictions(dataset.test)
    return predictions.selectExpr(
        "customer_id", _CLASS_LABEL_EXPR, _PROBABILITY_EXPR, _CLASS_PREDICTION_EXPR
    )


_MODEL_DISTANCE_SQL = (
    f"sqrt({' + '.join(f'pow(a.z_{name} - b.z_{name}, 2)' for name in MODEL_FEATURES)})"
)
_KNN_PREDICTIONS_SQL_TEMPLATE = f"""
    WITH points AS MATERIALIZED (
        SELECT scaled.*, customer_segmented.high_value, fold FROM ({STANDARDIZE_HOLDOUT_SQL}) scaled
        JOIN customer_segmented USING (customer_id) LEFT JOIN ({STRATIFIED_KFOLD_ASSIGNMENT_SQL}) USING (customer_id)
    ),
    votes AS (
        SELECT a.customer_id, a.fold, a.high_value AS label, b.high_value AS vote
        FROM points a, points b WHERE {{asked}} AND NOT b.is_test AND a.fold IS DISTINCT FROM b.fold
        QUALIFY row_number() OVER (PARTITION BY a.customer_id ORDER BY {_MODEL_DISTANCE_SQL}, b.customer_id) <= 5
    )
    SELECT customer_id, fold, label, avg(vote) AS probability, (avg(vote) > 0.5)::INT AS prediction
    FROM votes GROUP BY ALL
"""
KNN_HIGH_VALUE_SQL = f"SELECT * EXCLUDE (fold) FROM ({_KNN_PREDICTIONS_SQL_TEMPLATE.format(asked='a.is_test')})"


def knn_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-nearest neighbors classifier's accuracy on each stratified fold."""
    dataset = read_holdout(spark, data_dir).for_classification(FOLDS)
    return metrics.fold_accuracies(
        NearestVoters.fit(dataset).predictions(dataset.train.rows)
    )


KNN_CROSS_VALIDATION_SQL = f"""
    SELECT fold, count(*) AS customers, count(*) FILTER (prediction = label) AS correct, correct / customers AS accuracy
    FROM ({_KNN_PREDICTIONS_SQL_TEMPLATE.format(asked="NOT a.is_test")}) GROUP BY fold
"""


def classification_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on test accuracy and cross-validated accuracy."""
    return metrics.classification_metrics(
        compare_classifiers(read_holdout(spark, data_dir)).log
    )


def backtest_spend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the spend model by training at one quarterly cutoff and evaluating at the next."""
    return forecast.backtest(read_sales(spark, data_dir))


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend for every known customer from the full purchase history."""
    return forecast.forecast_spend(read_sales(spark, data_dir))


def _make_fit_predict(model_cls: type) -> Callable[[TrainTestData], DataFrame]:
    return lambda dataset: model_cls.fit(dataset).predictions(dataset.test)


def _get_test_predictions(
    dataset: TrainTestData,
    fit_predict: Callable[[TrainTestData], DataFrame],
    *columns: str,
) -> DataFrame:
    """Select the given columns from the test predictions. Skip fitting if the dataset is empty."""
    if dataset.train.count == 0 and dataset.test.isEmpty():
        predictions = dataset.test.selectExpr(
            "id AS customer_id", "*", "0D AS prediction", "0D AS margin", "0D AS score"
        )
    else:
        predictions = fit_predict(dataset).filter("fold IS NULL")
    return predictions.selectExpr("customer_id", *columns)
