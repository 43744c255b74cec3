"""Single-scan data profiling summaries for a ledger."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    count,
    count_distinct,
    inline,
    isnan,
    isnull,
    left,
    lit,
    signum,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructField

from tillwise import defaults
from tillwise.functions.lines import (
    CANCELLATION_PREFIX,
    is_before,
    is_cancellation,
    is_dated,
    line_count,
)


def preaggregate_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate a ledger in one scan into a small table that gives the same results for several reports.

    Each line is coarsened to its country, day, missing values and cleaning rule violations. Matching lines are
    then grouped into one row, with their count as ``lines`` and their summed ``line_total``.
    """
    coarse_columns = {
        "invoice": when(is_cancellation(), CANCELLATION_PREFIX).otherwise(
            left("invoice", lit(0))
        ),
        "stock_code": left("stock_code", lit(0)),
        "description": left("description", lit(0)),
        "quantity": signum("quantity").cast("long"),
        "invoice_date": col("invoice_date").cast("date").cast("timestamp_ntz"),
        "price": signum("price"),
        "customer_id": col("customer_id") * 0,
    }
    coarse_df = lines.withColumn(
        "line_total", col("quantity") * col("price")
    ).withColumns(coarse_columns)
    return coarse_df.groupBy(*lines.columns).agg(
        count("*").alias("lines"), F.sum("line_total").alias("line_total")
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str] = (), weight_col: str | None = None
) -> DataFrame:
    """Return the position, data type and null or NaN count of each of ``columns`` (all columns by default)."""
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(position).alias("column_no"),
            lit(field.dataType.simpleString()).alias("data_type"),
            line_count(weight_col).alias("row_count"),
            line_count(weight_col, _is_missing(field)).alias("missing"),
        )
        for position, field in enumerate(
            df.select(*columns).schema if columns else df.schema, start=1
        )
    ]
    profile_df = df.agg(array(*profiles).alias("columns")).select(inline("columns"))
    return profile_df.withColumn(
        "missing_percent", try_divide(col("missing") * 100.0, "row_count")
    )


def sales_summary(sales: DataFrame) -> DataFrame:
    """Return one row with the line count, date range and distinct customer count."""
    return sales.agg(
        count("*").alias("valid_lines"),
        *_date_range(),
        count_distinct("customer_id").alias("customers")
    )


def period_ranges(
    sales: DataFrame, cutoff: date = defaults.CUTOFF, weight_col: str | None = None
) -> DataFrame:
    """Return the date range and line count before the cutoff ('history') and on or after it ('future')."""
    period = when(is_before(cutoff), "history").otherwise("future").alias("period")
    return (
        sales.filter(is_dated())
        .groupBy(period)
        .agg(*_date_range(), line_count(weight_col).alias("line_count"))
    )


def first_customers(
    customers: DataFrame, limit: int = defaults.PREVIEW_ROWS
) -> DataFrame:
    """Return the rows with the lowest customer ids as a preview."""
    return customers.orderBy("customer_id").limit(limit)


def round_float_columns(report: DataFrame, decimals: int) -> DataFrame:
    """Round all floating-point columns for display, using half-even rounding."""
    return report.withColumns(
        {f.name: bround(f.name, decimals) for f in report.schema if _is_floating(f)}
    )


def _date_range() -> list[Column]:
    return [
        F.min("invoice_date").cast("date").alias("first_date"),
        F.max("invoice_date").cast("date").alias("last_date"),
    ]


def _is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def _is_missing(field: StructField) -> Column:
    return (
        isnull(field.name) | isnan(field.name)
        if _is_floating(field)
        else isnull(field.name)
    )
