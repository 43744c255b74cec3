"""Test cleaning, exploration and customer features on a dataset small enough to verify by hand."""

from datetime import date, datetime

import numpy as np
import pytest

from tests.helpers import assert_same_rows, to_sorted_pandas
from tillwise.operators import exploration, features, profiling
from tillwise.operators.cleaning import clean_sales, cleaning_funnel
from tillwise.queries import customers, ledger
from tillwise.runtime import create_local_dataframe
from tillwise.schemas import INVOICE_LINES

LEDGER = [
    ("1001", "A", None, 2, datetime(2011, 1, 10, 9), 5.0, 1, "North"),
    ("1001", "B", None, 1, datetime(2011, 1, 10, 9), 10.0, 1, "North"),
    ("1002", "A", None, 4, datetime(2011, 3, 31, 23, 59), 6.0, 1, "North"),
    ("1003", "A", None, 1, datetime(2011, 5, 31, 23, 59, 59), 8.0, 2, "West"),
    ("1004", "B", None, 3, datetime(2011, 6, 1), 10.0, 1, "North"),
    ("1005", "A", None, 2, datetime(2011, 7, 4, 12), 5.0, 2, "West"),
    ("1006", "B", None, 5, datetime(2011, 1, 20, 10), 2.0, 3, "South"),
    ("1007", "A", None, 1, datetime(2011, 7, 5, 10), 7.0, 4, "North"),
    ("1008", "B", None, 2, datetime(2011, 3, 2, 10), 4.0, 5, "South"),
    ("1008", "B", None, 2, datetime(2011, 3, 2, 10), 4.0, 5, "South"),
    ("1009", "A", None, 4, datetime(2011, 6, 15, 10), 5.0, 5, "South"),
    ("C1010", "A", None, -1, datetime(2011, 3, 5, 10), 5.0, 1, "North"),
    ("C1011", "A", None, -1, datetime(2011, 3, 6, 10), 5.0, None, "North"),
    ("1012", "B", None, 1, datetime(2011, 3, 7, 10), float("nan"), 2, "West"),
    ("1013", "B", None, 0, datetime(2011, 3, 8, 10), 3.0, 2, "West"),
]


@pytest.fixture
def lines(spark):
    """Yield the invoice lines with a non-UTC session time zone to expose unintended date shifts."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield create_local_dataframe(spark, LEDGER, INVOICE_LINES)
    spark.conf.unset("spark.sql.session.timeZone")


def test_cleaning_funnel_counts_rejected_lines_under_first_failed_rule(lines):
    assert cleaning_funnel(lines).first() == (15, 1, 1, 2, 11, 6.7)


def test_months_without_sales_have_zero_revenue(lines):
    months = to_sorted_pandas(exploration.monthly_revenue(clean_sales(lines)))
    assert months.revenue.tolist() == [30, 0, 40, 0, 8, 50, 17]
    assert months.month_end[1] == date(2011, 2, 28)


def test_customer_matrix_keeps_returning_customers_and_flags_only_spend_above_median(
    lines,
):
    matrix_df = features.customer_matrix(clean_sales(lines))
    expected = [
        (1, 2, 7, 44.0, 44 / 3, 7.0, 7**0.5, 2, 3.5, 22.0, 1.0, 30.0, np.log(31), 1),
        (2, 1, 1, 8.0, 8.0, 8.0, 0.0, 1, 1.0, 8.0, 1.0, 10.0, np.log(11), 0),
        (5, 1, 4, 16.0, 8.0, 4.0, 0.0, 1, 4.0, 16.0, 1.0, 20.0, np.log(21), 0),
    ]
    assert_same_rows(matrix_df.collect(), expected)


def test_identical_prices_have_exactly_zero_stddev(spark):
    constant_price_df = create_local_dataframe(
        spark,
        [("1", None, None, 1, datetime(2011, 1, 1), 0.1, 1, None)] * 47,
        INVOICE_LINES,
    )
    row = features.customer_features(
        clean_sales(constant_price_df).repartition(7)
    ).first()
    assert (row.std_price, row.unique_products) == (0, 0)


def test_single_value_histogram_spans_one_order_of_magnitude(lines):
    bins = to_sorted_pandas(
        exploration.value_histogram(clean_sales(lines).where("line_total = 10"))
    )
    assert len(bins) == 100 and bins.line_count.sum() == bins.line_count.max() == 4
    assert (bins.low_edge.min(), bins.high_edge.max()) == pytest.approx(
        (10**0.5, 10**1.5)
    )


def test_round_float_columns_rounds_half_to_even(spark):
    report_df = create_local_dataframe(
        spark, [("a", 3, 0.125, 0.375)], "name string, n int, x double, y double"
    )
    assert profiling.round_float_columns(report_df, 2).first() == ("a", 3, 0.12, 0.38)
