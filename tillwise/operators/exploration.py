"""Aggregations for the exploratory charts: line value histogram, revenue by country and month, and a price sample."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    log10,
    map_from_entries,
    percentile_approx,
    struct,
)

from tillwise import defaults
from tillwise.functions.lines import is_dated, month_end
from tillwise.operators.ordering import top_ranked
from tillwise.operators.sampling import sample_rows
from tillwise.runtime import create_local_dataframe

_BIN_SCHEMA = "bin_no int, low_edge double, high_edge double"

# 2**14 HLL registers give distinct counts a standard error of 0.8%; quantile rank error is at most 0.1%.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 1000


def value_histogram(sales: DataFrame, bins: int = defaults.HISTOGRAM_BINS) -> DataFrame:
    """Count lines in bins of equal log10 width, including empty bins. Only the last bin includes its upper edge."""
    spark = sales.sparkSession
    min_total, max_total = sales.agg(F.min("line_total"), F.max("line_total")).first()
    if min_total is None:
        return create_local_dataframe(spark, [], f"{_BIN_SCHEMA}, line_count bigint")
    low, high = math.log10(min_total), math.log10(max_total)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / bins

    raw_bin_no = floor((log10("line_total") - low) / width) + 1
    bin_no = greatest(lit(1), least(lit(bins), raw_bin_no)).cast("int").alias("bin_no")
    counts = sales.groupBy(bin_no).agg(count("*").alias("line_count"))
    edges = [
        (n + 1, 10 ** (low + n * width), 10 ** (low + (n + 1) * width))
        for n in range(bins)
    ]
    return (
        create_local_dataframe(spark, edges, _BIN_SCHEMA)
        .join(counts, "bin_no", "left")
        .fillna(0, "line_count")
    )


def country_revenue(sales: DataFrame) -> DataFrame:
    """Aggregate line count and revenue by country, excluding lines with a null country."""
    return (
        sales.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(count("*").alias("line_count"), F.sum("line_total").alias("revenue"))
    )


def top_countries(sales: DataFrame, limit: int = defaults.TOP_COUNTRIES) -> DataFrame:
    """Return the top countries by revenue, compared at six decimals so summation order cannot affect the ranking."""
    sort_keys = [F.round("revenue", 6).desc(), "country"]
    return top_ranked(country_revenue(sales), sort_keys, limit).select(
        "country", "rank", "revenue"
    )


def month_totals(sales: DataFrame) -> DataFrame:
    """Aggregate line count and revenue for each month with sales. Also supports streaming DataFrames."""
    return (
        sales.filter(is_dated())
        .groupBy(month_end())
        .agg(count("*").alias("line_count"), F.sum("line_total").alias("revenue"))
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Return revenue for every month from the first sale to the last, filling months without sales with 0."""
    calendar = month_totals(sales).agg(
        expr(
            "sequence(trunc(min(month_end), 'MM'), max(month_end), INTERVAL 1 MONTH)"
        ).alias("starts"),
        map_from_entries(collect_list(struct("month_end", "revenue"))).alias(
            "revenues"
        ),
    )
    last_day = F.last_day("start")
    return calendar.select(explode("starts").alias("start"), "revenues").select(
        last_day.alias("month_end"),
        coalesce(col("revenues")[last_day], lit(0.0)).alias("revenue"),
    )


def monthly_sketch(sales: DataFrame) -> DataFrame:
    """Estimate distinct counts and line value quantiles per month. Only fixed-size sketches are shuffled."""
    distinct_columns = {
        "customers": "customer_id",
        "invoices": "invoice",
        "products": "stock_code",
    }
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(column, _DISTINCT_SKETCH_BITS)).alias(name)
        for name, column in distinct_columns.items()
    ]
    quantiles = percentile_approx("line_total", [0.5, 0.95], _QUANTILE_ACCURACY)
    return (
        sales.filter(is_dated())
        .groupBy(month_end())
        .agg(
            count("*").alias("line_count"),
            *estimates,
            quantiles[0].alias("median_value"),
            quantiles[1].alias("p95_value"),
        )
    )


def price_quantity_sample(
    sales: DataFrame, size: int = defaults.SAMPLE_LINES, seed: int = defaults.SEED
) -> DataFrame:
    """Return a uniform sample of lines, small enough to plot price against quantity."""
    return sample_rows(
        sales.select("invoice", "stock_code", "invoice_date", "price", "quantity"),
        size,
        seed,
    )
