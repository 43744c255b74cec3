"""Retention job: predict whether each customer purchases again, which the spend models assume."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, log1p

from tillwise import defaults
from tillwise.models.holdout import Holdout
from tillwise.models.logistic import LogisticModel
from tillwise.operators.cleaning import clean_sales
from tillwise.operators.features import customer_histories
from tillwise.operators.metrics import CLASSIFICATION, accuracy
from tillwise.operators.roc import roc_auc
from tillwise.plans.layout import OutputLayout
from tillwise.runtime import checkpoint, create_local_dataframe
from tillwise.schemas import INVOICE_LINES, PURCHASE_FEATURES, RETURN_PROBABILITIES
from tillwise.sources.stage_tables import read_input, write_output

HISTORY_FEATURES = (*PURCHASE_FEATURES, "days_since_last", "days_since_first")

# These features are heavily skewed, so the model also uses their log transforms.
_LOG_SCALED_FEATURES = (
    "frequency",
    "total_spent",
    "unique_products",
    "days_since_last",
)


def predict_returns(
    spark: SparkSession,
    ledger_path: str,
    layout: OutputLayout,
    cutoff: date = defaults.CUTOFF,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Overwrite the return probabilities table and its test set report, and return the saved table."""
    sales = clean_sales(read_input(spark, ledger_path, INVOICE_LINES))
    write_output(
        return_probabilities(checkpoint(customer_histories(sales, cutoff)), seed),
        layout.return_probabilities,
    )
    probabilities = read_input(spark, layout.return_probabilities, RETURN_PROBABILITIES)
    layout.write_reports(spark, return_model=lambda: return_report(probabilities))
    return probabilities


def return_probabilities(histories: DataFrame, seed: int = defaults.SEED) -> DataFrame:
    """Score all customers with a model of the training customers. Fewer than two leave nobody to train on: no rows."""
    log_features = {f"log_{name}": log1p(name) for name in _LOG_SCALED_FEATURES}
    holdout = Holdout.of(
        histories.withColumns(log_features),
        (*HISTORY_FEATURES, *log_features),
        seed=seed,
    )
    if holdout.scaler.rows == 0:
        return create_local_dataframe(histories.sparkSession, [], RETURN_PROBABILITIES)
    model = LogisticModel.fit(holdout.for_classification(target="returned"))
    points = holdout.customers.withColumn("point", holdout.scaler.point())
    return points.withColumn("return_probability", model.probability()).select(
        *RETURN_PROBABILITIES.names
    )


def return_report(probabilities: DataFrame) -> DataFrame:
    """Compute the row count, customer return rate, accuracy and ROC AUC on the test set."""
    predictions = probabilities.filter("is_test").selectExpr(
        "'logistic' AS model",
        f"'{CLASSIFICATION}' AS task",
        "int(NULL) AS fold",
        "returned AS label",
        "return_probability AS score",
        "int(return_probability > 0.5) AS prediction",
    )
    metrics = [
        count("*").alias("test_rows"),
        avg("label").alias("return_rate"),
        accuracy().alias("accuracy"),
    ]
    return (
        predictions.groupBy("model")
        .agg(*metrics)
        .join(roc_auc(predictions).select("model", "auc"), "model")
    )
