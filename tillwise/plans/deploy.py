"""Model deployment as two separate jobs: one selects and saves the best models, the other scores customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from tillwise import defaults
from tillwise.models.contest import compare_classifiers, compare_regressors
from tillwise.models.deployment import Deployment
from tillwise.models.holdout import Holdout
from tillwise.operators.metrics import CLASSIFICATION, REGRESSION, model_scores
from tillwise.operators.segments import SegmentCenters
from tillwise.plans.layout import OutputLayout
from tillwise.runtime import checkpoint, run_concurrently
from tillwise.schemas import (
    CUSTOMER_MATRIX,
    CUSTOMER_SCORES,
    PURCHASE_FEATURES,
    SEGMENTED_CUSTOMERS,
)
from tillwise.sources.stage_tables import MissingInputError, read_input, write_output

# Scores equal to this many decimals count as tied, so floating-point summation order cannot affect model selection.
_TIE_DECIMALS = 12

_SCORING_INPUT_SCHEMA = StructType(
    [CUSTOMER_MATRIX[name] for name in ("customer_id", *PURCHASE_FEATURES)]
)


def select_models(
    spark: SparkSession,
    customers_path: str,
    layout: OutputLayout,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Compare all seven models on labelled customers, save the best one per task and return the saved ranking."""
    customers = read_input(spark, customers_path, SEGMENTED_CUSTOMERS)
    holdout = Holdout.of(customers, seed=seed)
    if holdout.scaler.rows < 2:
        raise MissingInputError(
            f"The table at {customers_path} has too few training customers to compare models."
        )
    segment_centers, regressors, classifiers = run_concurrently(
        spark,
        lambda: SegmentCenters.fit(customers),
        lambda: compare_regressors(holdout),
        lambda: compare_classifiers(holdout),
    )
    ranking = checkpoint(flag_best_models(regressors.log.union(classifiers.log)))
    best_by_task = dict(ranking.filter("is_winner").select("task", "model").collect())
    regressor_name = best_by_task[REGRESSION]
    classifier_name = best_by_task[CLASSIFICATION]
    deployment = Deployment(
        segment_centers,
        holdout.scaler,
        regressor_name,
        regressors.models[regressor_name],
        classifier_name,
        classifiers.models[classifier_name],
    )
    deployment.save(spark, layout.models)
    layout.write_reports(spark, model_choice=lambda: ranking)
    return ranking


def flag_best_models(predictions: DataFrame) -> DataFrame:
    """Return cross-validation scores, flagging the highest mean per task. Ties are broken by model name."""
    scores = model_scores(predictions.filter("fold IS NOT NULL")).select(
        "model", "task", "cv_mean", "cv_std"
    )
    ranking_window = Window.partitionBy("task").orderBy(
        F.round("cv_mean", _TIE_DECIMALS).desc(), "model"
    )
    return scores.withColumn("is_winner", row_number().over(ranking_window) == 1)


def score_customers(
    spark: SparkSession, models_path: str, customers_path: str, layout: OutputLayout
) -> DataFrame:
    """Score customers with the saved models, overwrite the scores table and return it. Uses only purchase features."""
    deployment = Deployment.load(spark, models_path)
    write_output(
        deployment.score(read_input(spark, customers_path, _SCORING_INPUT_SCHEMA)),
        layout.customer_scores,
    )
    return read_input(spark, layout.customer_scores, CUSTOMER_SCORES)
