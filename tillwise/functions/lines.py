"""Column expressions for classifying invoice lines by type (sale or cancellation) and date."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnan, last_day, lit, when

CANCELLATION_PREFIX = "C"


def has_customer() -> Column:
    return col("customer_id").isNotNull()


def is_cancellation() -> Column:
    return col("invoice").isNotNull() & col("invoice").startswith(CANCELLATION_PREFIX)


def is_positive() -> Column:
    """Check that quantity and price are positive. NaN is excluded explicitly, as Spark orders it above all numbers."""
    return (col("quantity") > 0) & (col("price") > 0) & ~isnan("price")


def is_sale() -> Column:
    return has_customer() & ~is_cancellation() & is_positive()


def is_dated() -> Column:
    return col("invoice_date").isNotNull()


def is_before(cutoff: date) -> Column:
    """Check whether the invoice date is before ``cutoff`` in store-local time. Returns null if the date is null."""
    return col("invoice_date") < lit(cutoff.isoformat()).cast("timestamp_ntz")


def month_end() -> Column:
    return last_day(col("invoice_date").cast("date")).alias("month_end")


def line_count(weight_col: str | None, condition: Column | None = None) -> Column:
    """Count invoice lines, optionally filtered by ``condition`` and weighted by ``weight_col``."""
    condition = lit(True) if condition is None else condition
    return (
        coalesce(F.sum(when(condition, col(weight_col))), lit(0))
        if weight_col
        else count_if(condition)
    )
