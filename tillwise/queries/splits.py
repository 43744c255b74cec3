"""Train/test split, cross-validation folds and feature scaling for the labelled customers."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.holdout import Holdout
from tillwise.operators.splits import with_folds, with_test_flag
from tillwise.schemas import MODEL_FEATURES
from tillwise.sources.tables import read_table

SHUFFLED_SQL = """
    SELECT *, md5('42:' || customer_id) AS digest,
           row_number() OVER (ORDER BY md5('42:' || customer_id)) <= (count(*) OVER () + 4) // 5 AS is_test
    FROM customer_segmented
"""


def read_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    """Read the labelled customers and return their train/test split with a fitted scaler."""
    return Holdout.of(read_table(spark, data_dir, "customer_segmented"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag exactly 20% of customers (rounded up) as the test set and include both target columns."""
    split_df = with_test_flag(read_table(spark, data_dir, "customer_segmented"))
    return split_df.select("customer_id", "is_test", "log_future_spent", "high_value")


TRAIN_TEST_SPLIT_SQL = (
    f"SELECT customer_id, is_test, log_future_spent, high_value FROM ({SHUFFLED_SQL})"
)


def standardize_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven model features, scaled by the training customers' statistics."""
    holdout = read_holdout(spark, data_dir)
    return holdout.customers.select("customer_id", "is_test", *holdout.scaler.columns())


_Z_SCORES_SQL = ", ".join(
    f"""({name} - coalesce(avg({name}) FILTER (NOT is_test) OVER (), 0))
        / coalesce(nullif(stddev_pop({name}) FILTER (NOT is_test) OVER (), 0), 1) AS z_{name}"""
    for name in MODEL_FEATURES
)
STANDARDIZE_HOLDOUT_SQL = (
    f"SELECT customer_id, is_test, {_Z_SCORES_SQL} FROM ({SHUFFLED_SQL})"
)


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training customers in five shuffled folds of equal size."""
    return with_folds(
        train_test_split(spark, data_dir).filter("NOT is_test").select("customer_id")
    )


KFOLD_ASSIGNMENT_SQL = f"""
    SELECT customer_id, ((row_number() OVER (ORDER BY digest) - 1) % 5)::INT AS fold
    FROM ({SHUFFLED_SQL}) WHERE NOT is_test
"""


def stratified_kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training customers in five folds that keep the share of high-value customers."""
    train_df = (
        train_test_split(spark, data_dir)
        .filter("NOT is_test")
        .select("customer_id", "high_value")
    )
    return with_folds(train_df, stratify_by="high_value")


STRATIFIED_KFOLD_ASSIGNMENT_SQL = f"""
    SELECT customer_id, high_value, ((row_number() OVER (ORDER BY high_value, digest) - 1) % 5)::INT AS fold
    FROM ({SHUFFLED_SQL}) WHERE NOT is_test
"""
