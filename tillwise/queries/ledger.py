"""Data profiling and exploratory queries for the invoice ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import cleaning, exploration, profiling
from tillwise.schemas import INVOICE_LINES
from tillwise.sources.tables import read_table


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sales lines from the ledger and add their line totals."""
    return cleaning.clean_sales(read_table(spark, data_dir, "invoice_lines"))


# Parquet statistics exclude NaN, so DuckDB may incorrectly infer that isnan() is always false.
_IS_NAN_SQL = "contains(price::VARCHAR, 'nan')"
IS_SALE_SQL = f"""
    customer_id IS NOT NULL AND NOT starts_with(invoice, 'C') AND quantity > 0 AND price > 0 AND NOT {_IS_NAN_SQL}
"""
SALES_SQL = (
    f"SELECT *, quantity * price AS line_total FROM invoice_lines WHERE {IS_SALE_SQL}"
)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, row count and missing values for each raw ledger column."""
    return profiling.profile_columns(read_table(spark, data_dir, "invoice_lines"))


PROFILE_RAW_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_no, '{field.dataType.simpleString()}' AS data_type,
           count(*) AS row_count, count(*) - count({field.name}) AS missing,
           100.0 * missing / nullif(row_count, 0) AS missing_percent
    FROM (SELECT * REPLACE (if({_IS_NAN_SQL}, NULL, price) AS price) FROM invoice_lines)
    """ for position, field in enumerate(INVOICE_LINES, start=1))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines dropped by each cleaning rule and the valid lines remaining."""
    return cleaning.cleaning_funnel(read_table(spark, data_dir, "invoice_lines"))


CLEANING_FUNNEL_SQL = f"""
    SELECT count(*) AS raw_lines,
           count(*) FILTER (fate = 1) AS missing_customer,
           count(*) FILTER (fate = 2) AS cancelled_lines,
           count(*) FILTER (fate = 3) AS not_positive,
           count(*) FILTER (fate = 4) AS valid_lines,
           round_even(1000 * missing_customer / nullif(raw_lines, 0), 0) / 10 AS missing_percent
    FROM (
        SELECT CASE WHEN customer_id IS NULL THEN 1 WHEN starts_with(invoice, 'C') THEN 2
                    WHEN {IS_SALE_SQL} THEN 4 ELSE 3 END AS fate
        FROM invoice_lines
    )
"""


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and distinct customer count of the valid sales lines."""
    return profiling.sales_summary(read_sales(spark, data_dir))


SALES_SUMMARY_SQL = f"""
    SELECT count(*) AS valid_lines, min(invoice_date)::DATE AS first_date, max(invoice_date)::DATE AS last_date,
           count(DISTINCT customer_id) AS customers
    FROM ({SALES_SQL})
"""


def period_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges and line counts of the feature and target periods."""
    return profiling.period_ranges(read_sales(spark, data_dir))


PERIOD_RANGES_SQL = f"""
    SELECT CASE WHEN invoice_date < '2011-06-01' THEN 'history' ELSE 'future' END AS period,
           min(invoice_date)::DATE AS first_date, max(invoice_date)::DATE AS last_date, count(*) AS line_count
    FROM ({SALES_SQL}) WHERE invoice_date IS NOT NULL GROUP BY period
"""


def line_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of line totals with 100 log-spaced bins."""
    return exploration.value_histogram(read_sales(spark, data_dir))


LINE_VALUE_HISTOGRAM_SQL = f"""
    WITH logs AS (SELECT log10(line_total) AS x FROM ({SALES_SQL})),
    span AS (
        SELECT if(min(x) = max(x), 0.5, 0) AS pad, min(x) - pad AS low, (max(x) + pad - low) / 100 AS width
        FROM logs HAVING count(*) > 0
    ),
    bins AS (SELECT unnest(range(1, 101))::INT AS bin_no, low, width FROM span),
    counts AS (
        SELECT least(floor((x - (SELECT low FROM span)) / (SELECT width FROM span)) + 1, 100) AS bin_no, count(*) AS n
        FROM logs GROUP BY 1
    )
    SELECT bins.bin_no, pow(10, low + (bins.bin_no - 1) * width) AS low_edge,
           pow(10, low + bins.bin_no * width) AS high_edge, coalesce(n, 0) AS line_count
    FROM bins LEFT JOIN counts USING (bin_no)
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count and revenue by country."""
    return exploration.country_revenue(read_sales(spark, data_dir))


REVENUE_BY_COUNTRY_SQL = f"""
    SELECT country, count(*) AS line_count, sum(line_total) AS revenue
    FROM ({SALES_SQL}) WHERE country IS NOT NULL GROUP BY country
"""


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by revenue."""
    return exploration.top_countries(read_sales(spark, data_dir))


TOP_COUNTRIES_SQL = f"""
    SELECT country, row_number() OVER (ORDER BY round(revenue, 6) DESC, country)::INT AS rank, revenue
    FROM ({REVENUE_BY_COUNTRY_SQL}) QUALIFY rank <= 10
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue per calendar month, filling missing months with zero."""
    return exploration.monthly_revenue(read_sales(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
    WITH months AS (
        SELECT date_trunc('month', invoice_date) AS month, sum(line_total) AS revenue FROM ({SALES_SQL}) GROUP BY 1
    ),
    calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM months)
    SELECT last_day(month) AS month_end, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN months USING (month)
"""


def sample_price_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 5,000 sales lines."""
    return exploration.price_quantity_sample(read_sales(spark, data_dir))


def approx_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and typical line totals per month using sketches."""
    return exploration.monthly_sketch(read_sales(spark, data_dir))
