"""Customer features, targets and training tables, built from the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from tillwise import defaults
from tillwise.operators import features, profiling
from tillwise.operators.baskets import top_products_by_label
from tillwise.plans.refresh import MatrixStore
from tillwise.queries.ledger import IS_SALE_SQL, SALES_SQL, read_sales
from tillwise.runtime import new_scratch_path
from tillwise.sources.tables import read_table

SECOND_INCREMENT_START_DATE = date(2012, 1, 1)

FEATURES_SQL_TEMPLATE = """
    SELECT customer_id, count(DISTINCT invoice) AS frequency, sum(quantity)::BIGINT AS total_quantity,
           sum(line_total) AS total_spent, avg(line_total) AS avg_order_value, avg(price) AS avg_price,
           coalesce(stddev_samp(price), 0) AS std_price, count(DISTINCT stock_code) AS unique_products,
           total_quantity / frequency AS avg_quantity_per_order, total_spent / frequency AS spent_per_transaction,
           unique_products / frequency AS products_per_transaction
    FROM ({sales}) WHERE invoice_date < '{cutoff}' GROUP BY customer_id
"""
MATRIX_SQL_TEMPLATE = f"""
    SELECT *, ln(1 + future_spent) AS log_future_spent,
           (future_spent - median(future_spent) OVER () > 1e-6)::INT AS high_value
    FROM ({FEATURES_SQL_TEMPLATE}) JOIN (
        SELECT customer_id, sum(line_total) AS future_spent FROM ({{sales}})
        WHERE invoice_date >= '{{cutoff}}' AND invoice_date < {{end}} GROUP BY customer_id
    ) USING (customer_id)
"""


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten features per customer from purchases before the cutoff."""
    return features.customer_features(read_sales(spark, data_dir))


CUSTOMER_FEATURES_SQL = FEATURES_SQL_TEMPLATE.format(
    sales=SALES_SQL, cutoff="2011-06-01"
)


def future_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum spend per customer on or after the cutoff, including new customers."""
    return features.future_spend(read_sales(spark, data_dir))


FUTURE_SPEND_SQL = f"""
    SELECT customer_id, sum(line_total) AS future_spent
    FROM ({SALES_SQL}) WHERE invoice_date >= '2011-06-01' GROUP BY customer_id
"""


def customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table of historical features and future spend for customers active in both periods."""
    return features.customer_matrix(read_sales(spark, data_dir))


CUSTOMER_MATRIX_SQL = MATRIX_SQL_TEMPLATE.format(
    sales=SALES_SQL, cutoff="2011-06-01", end="'infinity'"
)


def preview_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the training table by customer ID."""
    return profiling.first_customers(customer_matrix(spark, data_dir))


PREVIEW_CUSTOMERS_SQL = (
    f"SELECT * FROM ({CUSTOMER_MATRIX_SQL}) ORDER BY customer_id LIMIT 5"
)


def customer_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training table's included and excluded customer counts and its median future spend."""
    return features.retention_summary(read_sales(spark, data_dir))


CUSTOMER_MATRIX_SUMMARY_SQL = f"""
    SELECT count(*) AS customers,
           (SELECT count(*) FROM ({CUSTOMER_FEATURES_SQL})) - count(*) AS history_only,
           (SELECT count(*) FROM ({FUTURE_SPEND_SQL})) - count(*) AS future_only,
           median(future_spent) AS median_future_spent
    FROM ({CUSTOMER_MATRIX_SQL})
"""


def approx_high_value_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label high-value customers using the approximate median of future spend as the threshold."""
    return features.label_by_estimated_median(
        features.returning_spend(read_sales(spark, data_dir))
    )


def rolling_cutoff_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table at four quarterly cutoffs, each with a three-month target window."""
    return features.rolling_matrices(read_sales(spark, data_dir))


ROLLING_CUTOFF_MATRICES_SQL = " UNION ALL ".join(f"""
    SELECT DATE '{cutoff}' AS cutoff, *
    FROM ({MATRIX_SQL_TEMPLATE.format(sales=SALES_SQL, cutoff=cutoff, end=f"DATE '{cutoff}' + INTERVAL 3 MONTH")})
    """ for cutoff in defaults.BACKTEST_CUTOFFS)


def high_value_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top products bought before the cutoff, grouped by the customers' high-value label."""
    sales = read_sales(spark, data_dir)
    return top_products_by_label(
        sales, features.label_high_value(features.returning_spend(sales))
    )


HIGH_VALUE_TOP_PRODUCTS_SQL = f"""
    SELECT high_value, stock_code,
           row_number() OVER (PARTITION BY high_value ORDER BY count(*) DESC, stock_code)::INT AS rank,
           count(*) AS line_count, count(DISTINCT customer_id) AS buyers, sum(line_total) AS revenue
    FROM ({SALES_SQL}) JOIN ({CUSTOMER_MATRIX_SQL}) USING (customer_id)
    WHERE invoice_date < '2011-06-01' AND stock_code IS NOT NULL
    GROUP BY high_value, stock_code QUALIFY rank <= 50
"""


def refresh_customer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored customer matrix after applying the feed in two increments and replaying the second."""
    store = MatrixStore(spark, new_scratch_path(spark, "matrix"))
    store.create(read_table(spark, data_dir, "invoice_lines"))
    feed = read_table(spark, data_dir, "invoice_feed")
    is_first_increment = to_date("sent_at") < SECOND_INCREMENT_START_DATE
    for increment_filter in (
        is_first_increment,
        ~is_first_increment,
        ~is_first_increment,
    ):
        store.apply(feed.filter(increment_filter))
    return store.read()


_SALES_WITH_FEED_SQL = f"""
    {SALES_SQL} UNION ALL BY NAME
    SELECT DISTINCT *, quantity * price AS line_total FROM invoice_feed WHERE {IS_SALE_SQL}
"""
REFRESH_CUSTOMER_MATRIX_SQL = f"""
    SELECT *, customer_id NOT IN (SELECT customer_id FROM ({CUSTOMER_MATRIX_SQL})) AS is_new
    FROM ({MATRIX_SQL_TEMPLATE.format(sales=_SALES_WITH_FEED_SQL, cutoff="2011-06-01", end="'infinity'")})
"""
