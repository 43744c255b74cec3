"""Stage one: build a data profile, clean sales lines and the customer matrix from raw invoice lines."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from tillwise import defaults
from tillwise.functions.lines import is_sale
from tillwise.operators import exploration, features, profiling
from tillwise.operators.cleaning import clean_sales, cleaning_funnel
from tillwise.plans.layout import OutputLayout
from tillwise.runtime import ensure_min_partitions, checkpoint, run_concurrently
from tillwise.schemas import CUSTOMER_MATRIX, INVOICE_LINES, SALES_LINES
from tillwise.sources.exports import ingest_exports
from tillwise.sources.stage_tables import (
    ROWS_PER_FILE,
    is_parquet,
    read_input,
    write_output,
)


def prepare_customers(
    spark: SparkSession,
    source: str,
    layout: OutputLayout,
    cutoff: date = defaults.CUTOFF,
) -> DataFrame:
    """Run the stage and return the saved customer matrix.

    ``source`` is a Parquet ledger or a directory of raw CSV exports. Malformed CSV records are quarantined.
    """
    if is_parquet(source):
        lines = read_input(spark, source, INVOICE_LINES)
    else:
        lines = ingest_exports(spark, source, layout.root).drop("file")
    run_concurrently(
        spark,
        lambda: list(write_tables(lines, layout, cutoff)),
        lambda: _write_profile_reports(lines, layout, cutoff),
    )
    matrix = read_input(spark, layout.customer_matrix, CUSTOMER_MATRIX)
    layout.write_reports(
        spark, first_customers=lambda: profiling.first_customers(matrix)
    )
    return matrix


def write_tables(
    lines: DataFrame, layout: OutputLayout, cutoff: date, line_count: int | None = None
) -> Iterator[str]:
    """Overwrite the stage's two tables in sequence, yielding each path once its write completes.

    Both derive only from the raw lines, so a run never depends on partial output from an interrupted one. Clean
    lines are compressed when the ledger spans multiple files, as plain text would be many times the ledger's size.
    Pass ``line_count``, the number of raw lines, to avoid an extra scan when it is already known.
    """
    sales = clean_sales(lines)
    line_count = lines.count() if line_count is None else line_count
    write_output(
        ensure_min_partitions(sales),
        layout.clean_lines,
        compressed=line_count > ROWS_PER_FILE,
    )
    yield layout.clean_lines
    write_output(features.customer_matrix(sales, cutoff), layout.customer_matrix)
    yield layout.customer_matrix


def control_totals(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Return the row count, customer count and total amount of both saved tables, for reconciling runs."""

    def compute_totals(table_name: str, df: DataFrame, amount_column: str) -> DataFrame:
        return df.agg(
            lit(table_name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("customer_id").alias("customers"),
            coalesce(F.sum(amount_column), lit(0.0)).alias("control_total"),
        )

    lines = read_input(spark, layout.clean_lines, SALES_LINES)
    matrix = read_input(spark, layout.customer_matrix, CUSTOMER_MATRIX)
    return compute_totals("clean_lines", lines, "line_total").union(
        compute_totals("customer_matrix", matrix, "future_spent")
    )


def _write_profile_reports(
    lines: DataFrame, layout: OutputLayout, cutoff: date
) -> None:
    sales = clean_sales(lines)
    aggregated_lines = checkpoint(profiling.preaggregate_lines(lines))
    aggregated_sales = aggregated_lines.filter(is_sale())
    layout.write_reports(
        lines.sparkSession,
        column_profile=lambda: profiling.profile_columns(
            aggregated_lines, lines.columns, "lines"
        ),
        cleaning_funnel=lambda: cleaning_funnel(aggregated_lines, "lines"),
        sales_summary=lambda: profiling.sales_summary(sales),
        period_ranges=lambda: profiling.period_ranges(
            aggregated_sales, cutoff, "lines"
        ),
        value_histogram=lambda: exploration.value_histogram(sales),
        top_countries=lambda: exploration.top_countries(aggregated_sales),
        monthly_revenue=lambda: exploration.monthly_revenue(aggregated_sales),
        price_quantity_sample=lambda: exploration.price_quantity_sample(sales),
        retention=lambda: profiling.round_float_columns(
            features.retention_summary(sales, cutoff), 2
        ),
    )
