"""Batch jobs and intermediate stage tables for a data directory. Outputs go to a new shared scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import defaults
from tillwise.models.holdout import CLASS_TARGET, SPEND_TARGET
from tillwise.plans.deploy import select_models, score_customers
from tillwise.plans.layout import OutputLayout
from tillwise.plans.prepare import control_totals, write_tables
from tillwise.plans.retain import predict_returns
from tillwise.plans.train import train_and_evaluate
from tillwise.plans.workflow import run_stages, segmented_predictions
from tillwise.queries.customers import CUSTOMER_MATRIX_SQL
from tillwise.queries.ledger import SALES_SQL, read_sales
from tillwise.runtime import ensure_min_partitions, new_scratch_path
from tillwise.schemas import MODEL_FEATURES, SALES_LINES, SEGMENTED_CUSTOMERS
from tillwise.sources.stage_tables import read_stage_table, write_stage_table
from tillwise.sources.tables import read_table, table_path

OUTDATED_CUTOFF = date(2011, 1, 1)


def write_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid sales lines to CSV with a header and read them back."""
    output_dir = new_scratch_path(spark, "clean-lines")
    write_stage_table(ensure_min_partitions(read_sales(spark, data_dir)), output_dir)
    return read_stage_table(spark, output_dir, SALES_LINES)


WRITE_CLEAN_LINES_SQL = f"""
    SELECT * REPLACE (
        nullif(invoice, '') AS invoice, nullif(stock_code, '') AS stock_code,
        nullif(description, '') AS description, nullif(country, '') AS country
    )
    FROM ({SALES_SQL})
"""


def reload_stage_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled customers' model features and targets after a CSV round trip."""
    output_dir = new_scratch_path(spark, "segmented-customers")
    write_stage_table(read_table(spark, data_dir, "customer_segmented"), output_dir)
    reloaded = read_stage_table(spark, output_dir, SEGMENTED_CUSTOMERS)
    return reloaded.select("customer_id", *MODEL_FEATURES, SPEND_TARGET, CLASS_TARGET)


RELOAD_STAGE_TABLE_SQL = f"""
    SELECT customer_id, {", ".join(MODEL_FEATURES)}, log_future_spent, high_value FROM customer_segmented
"""


def rerun_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a job restart: return control totals after an outdated run, an interrupted run and a full rerun."""
    lines = read_table(spark, data_dir, "invoice_lines")
    layout = OutputLayout(new_scratch_path(spark, "restart"))
    line_count = lines.count()
    list(write_tables(lines, layout, OUTDATED_CUTOFF, line_count))
    next(write_tables(lines, layout, defaults.CUTOFF, line_count))
    list(write_tables(lines, layout, defaults.CUTOFF, line_count))
    return control_totals(spark, layout)


CONTROL_TOTALS_SQL = f"""
    SELECT 'clean_lines' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           coalesce(sum(line_total), 0) AS control_total
    FROM ({SALES_SQL})
    UNION ALL
    SELECT 'customer_matrix', count(*), count(DISTINCT customer_id), coalesce(sum(future_spent), 0)
    FROM ({CUSTOMER_MATRIX_SQL})
"""


def train_and_evaluate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stage three (training and evaluation) on the labelled customers and return all seven models' metrics."""
    layout = OutputLayout(new_scratch_path(spark, "train"))
    return train_and_evaluate(spark, table_path(data_dir, "customer_segmented"), layout)


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three stages on the raw ledger and return the test predictions of all seven models."""
    layout = OutputLayout(new_scratch_path(spark, "stages"), parquet=True)
    run_stages(spark, table_path(data_dir, "invoice_lines"), layout)
    return segmented_predictions(spark, layout)


def deploy_best_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and save the best two models on the labelled customers, then score another store's customers."""
    layout = OutputLayout(new_scratch_path(spark, "deploy"), parquet=True)
    select_models(spark, table_path(data_dir, "customer_segmented"), layout)
    return score_customers(
        spark, layout.models, table_path(data_dir, "customer_baseline"), layout
    )


def predict_return_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the retention job on the raw ledger and return each existing customer's repeat purchase probability."""
    layout = OutputLayout(new_scratch_path(spark, "retain"), parquet=True)
    return predict_returns(spark, table_path(data_dir, "invoice_lines"), layout)
