"""Model comparison: fit all regressors or all classifiers on the same train/test split and folds."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillwise import defaults
from tillwise.models.boosting import BoostedTrees
from tillwise.models.forest import Forest
from tillwise.models.holdout import Holdout, Model
from tillwise.models.knn import NearestVoters
from tillwise.models.linear import LinearFits, LinearPredictor
from tillwise.models.mlp import Network
from tillwise.models.svm import CalibratedSvm
from tillwise.operators.metrics import CLASSIFICATION, REGRESSION
from tillwise.runtime import run_concurrently
from tillwise.schemas import PREDICTION_LOG


@dataclass(frozen=True)
class ComparisonResults:
    """The fitted models by name, and their test and out-of-fold predictions as a prediction log."""

    models: Mapping[str, Model]
    log: DataFrame


@dataclass(frozen=True)
class RegressionResults(ComparisonResults):
    penalty_search: DataFrame
    lasso_selection: DataFrame
    importances: DataFrame


def compare_regressors(
    holdout: Holdout, num_folds: int = defaults.FOLDS
) -> RegressionResults:
    """Fit the four spend regressors and return them with predictions, lasso diagnostics and feature importances."""
    spark = holdout.customers.sparkSession
    features = holdout.scaler.features
    seed = holdout.seed
    dataset = holdout.for_regression(num_folds)
    linear, forest, boosted = run_concurrently(
        spark,
        lambda: LinearFits(dataset),
        lambda: Forest.fit(dataset, seed=seed),
        lambda: BoostedTrees.fit(dataset, seed=seed),
    )
    search = linear.search_lasso()
    models = {
        "lasso": LinearPredictor.of(linear.lasso(search.best_alpha)),
        "ridge": LinearPredictor.of(linear.ridge()),
        "random_forest": forest,
        "gradient_boosting": boosted,
    }
    return RegressionResults(
        models,
        _build_prediction_log(REGRESSION, models, dataset.unseen()),
        search.table(spark),
        linear.lasso_selection(search.best_alpha, features),
        forest.importances(spark, features),
    )


def compare_classifiers(
    holdout: Holdout, num_folds: int = defaults.FOLDS
) -> ComparisonResults:
    """Fit the three high-value classifiers and return them with their predictions."""
    dataset = holdout.for_classification(num_folds)
    eval_df = dataset.unseen()
    svm, mlp = run_concurrently(
        eval_df.sparkSession,
        lambda: CalibratedSvm.fit(dataset, seed=holdout.seed),
        lambda: Network.fit(dataset, seed=holdout.seed),
    )
    models = {"svm_rbf": svm, "knn": NearestVoters.fit(dataset), "mlp": mlp}
    return ComparisonResults(
        models, _build_prediction_log(CLASSIFICATION, models, eval_df)
    )


def _build_prediction_log(
    task: str, models: Mapping[str, Model], eval_df: DataFrame
) -> DataFrame:
    common_columns = {"task": lit(task)} | (
        {"score": lit(None).cast("double")} if task == REGRESSION else {}
    )
    logs = [
        model.predictions(eval_df)
        .withColumns(common_columns | {"model": lit(name)})
        .select(*PREDICTION_LOG.names)
        for name, model in models.items()
    ]
    return reduce(DataFrame.union, logs)
