"""Filter raw invoice lines to valid sales lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tillwise.functions.exact import rounded_percent
from tillwise.functions.lines import has_customer, is_cancellation, is_sale, line_count


def clean_sales(lines: DataFrame) -> DataFrame:
    """Keep non-cancellation lines with a customer and a positive quantity and price, and add ``line_total``.

    Rows are not deduplicated, and a cancellation does not remove the original sale.
    """
    return lines.filter(is_sale()).withColumn(
        "line_total", col("quantity") * col("price")
    )


def cleaning_funnel(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Return a one-row summary that counts each raw line under the first cleaning rule it fails, or as valid."""
    counts = lines.agg(
        line_count(weight).alias("raw_lines"),
        line_count(weight, ~has_customer()).alias("missing_customer"),
        line_count(weight, has_customer() & is_cancellation()).alias("cancelled_lines"),
        line_count(weight, is_sale()).alias("valid_lines"),
    )
    return counts.select(
        "raw_lines",
        "missing_customer",
        "cancelled_lines",
        expr("raw_lines - missing_customer - cancelled_lines - valid_lines").alias(
            "not_positive"
        ),
        "valid_lines",
        rounded_percent(col("missing_customer"), col("raw_lines")).alias(
            "missing_percent"
        ),
    )
