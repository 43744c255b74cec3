"""Per-customer purchase features, future-spend targets and the training table that joins them.

Features are derived from *totals*: sums, price moments and distinct counts that can be merged across periods
or increments. Sums are partially aggregated in each task, and invoices and products are deduplicated on the
key (customer, value), so even a customer with a third of all lines does not cause partition skew.
"""

import calendar
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    log1p,
    percentile_approx,
    try_divide,
    var_pop,
    when,
)

from tillwise import defaults
from tillwise.functions.lines import is_before, is_dated
from tillwise.operators.quantiles import exact_median
from tillwise.runtime import checkpoint, checkpoint_and_count, run_concurrently

# Amounts within this tolerance are treated as equal, so that summation order cannot flip a label.
SPEND_TOLERANCE = 1e-6

_MEDIAN_SKETCH_ACCURACY = 1000


def line_aggregates(condition: Column | None = None) -> list[Column]:
    """Build aggregates for the totals other than distinct counts, optionally filtered by ``condition``."""
    quantity, line_total, price = (
        col(name) if condition is None else when(condition, col(name))
        for name in ("quantity", "line_total", "price")
    )
    return [
        F.count(price).alias("lines"),
        F.sum(quantity).alias("total_quantity"),
        F.sum(line_total).alias("total_spent"),
        avg(price).alias("avg_price"),
        (var_pop(price) * F.count(price)).alias("price_scatter"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ]


def purchase_keys(sales: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Unpivot each line's invoice and product into (customer_id, is_invoice, value) rows for distinct counting."""
    keys = expr("stack(2, true, invoice, false, stock_code) AS (is_invoice, value)")
    return sales.select("customer_id", keys, *extra_columns).filter(
        col("value").isNotNull()
    )


def distinct_count_aggregates() -> list[Column]:
    """Build the distinct invoice and product count aggregates. Purchase keys must already be deduplicated."""
    return [
        count_if(col("is_invoice")).alias("frequency"),
        count_if(~col("is_invoice")).alias("unique_products"),
    ]


def future_total(cutoff: date) -> Column:
    """Build the aggregate for spend on or after the cutoff; null for a customer who did not return."""
    return F.sum(when(~is_before(cutoff), col("line_total"))).alias("future_spent")


def merge_totals(partial_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge a few rows of partial totals per key. Each invoice or product must be counted in only one of them."""
    window = Window.partitionBy(*keys)
    lines = col("lines")
    price = col("avg_price")
    weighted_mean = try_divide(
        F.sum(lines * price).over(window), F.sum(lines).over(window)
    )
    additive_columns = (
        "lines",
        "total_quantity",
        "total_spent",
        "frequency",
        "unique_products",
        "future_spent",
    )
    return (
        partial_totals.withColumn("merged_price", weighted_mean)
        .groupBy(*keys)
        .agg(
            *[F.sum(name).alias(name) for name in additive_columns],
            F.max("merged_price").alias("avg_price"),
            F.sum(
                col("price_scatter") + lines * (price - col("merged_price")) ** 2
            ).alias("price_scatter"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )


def feature_columns() -> list[Column]:
    """Return the expressions that derive the ten purchase features from a row of totals.

    ``avg_order_value`` is the mean value of a line; the mean per invoice is ``spent_per_transaction``.
    """
    expressions = (
        "frequency",
        "total_quantity",
        "total_spent",
        "total_spent / lines AS avg_order_value",
        "avg_price",
        "IF(min_price = max_price, 0D, sqrt(price_scatter / (lines - 1))) AS std_price",
        "unique_products",
        "total_quantity / frequency AS avg_quantity_per_order",
        "total_spent / frequency AS spent_per_transaction",
        "unique_products / frequency AS products_per_transaction",
    )
    return [expr(expression) for expression in expressions]


def customer_features(
    sales: DataFrame, cutoff: date | None = defaults.CUTOFF
) -> DataFrame:
    """Compute each customer's features from lines before the cutoff, or from all dated lines if it is None."""
    history = sales.filter(is_dated() if cutoff is None else is_before(cutoff))
    totals = history.groupBy("customer_id").agg(
        *line_aggregates(), count_distinct("invoice").alias("frequency")
    )
    return totals.join(_product_counts(history), "customer_id").select(
        "customer_id", *feature_columns()
    )


def future_spend(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Sum each customer's spend on or after the cutoff."""
    return (
        sales.filter(~is_before(cutoff))
        .groupBy("customer_id")
        .agg(future_total(cutoff))
    )


def returning_customers(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Return features, ``future_spent`` and its log1p for customers with purchases in both periods."""
    return returning_from_totals(_period_totals(sales, cutoff))


def customer_histories(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Return features, days since last and first purchase, and ``returned`` for customers active before the cutoff."""
    days_ago = when(
        is_before(cutoff), datediff(lit(cutoff), col("invoice_date").cast("date"))
    )
    recency_aggs = {
        "days_since_last": F.min(days_ago),
        "days_since_first": F.max(days_ago),
    }
    totals = _period_totals(
        sales, cutoff, *[agg.alias(name) for name, agg in recency_aggs.items()]
    )
    returned = isnotnull("future_spent").cast("int").alias("returned")
    return totals.filter("lines > 0").select(
        "customer_id", *feature_columns(), *recency_aggs, returned
    )


def _period_totals(sales: DataFrame, cutoff: date, *extra_aggs: Column) -> DataFrame:
    """Compute each customer's pre-cutoff totals and future spend, plus ``extra_aggs`` over all dated lines."""
    before_cutoff = is_before(cutoff)
    frequency = count_distinct(when(before_cutoff, col("invoice"))).alias("frequency")
    by_customer = sales.filter(is_dated()).groupBy("customer_id")
    totals = by_customer.agg(
        *line_aggregates(before_cutoff), frequency, future_total(cutoff), *extra_aggs
    )
    return totals.join(_product_counts(sales.filter(before_cutoff)), "customer_id")


def returning_from_totals(
    totals: DataFrame, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Build the ``returning_customers`` output from precomputed totals."""
    targets = ["future_spent", log1p("future_spent").alias("log_future_spent")]
    return totals.filter("lines > 0 AND future_spent IS NOT NULL").select(
        *keys, *feature_columns(), *targets
    )


def label_high_value(customers: DataFrame) -> DataFrame:
    """Add ``high_value``: 1 where ``future_spent`` is above the exact median of these rows, else 0."""
    checkpointed, count = checkpoint_and_count(customers)
    return checkpointed.withColumn(
        "high_value", _spend_exceeds(exact_median(checkpointed, "future_spent", count))
    )


def customer_matrix(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Build the training table of features and targets for customers with purchases before and after the cutoff.

    Customers who did not return are excluded, so models learn spend *conditional on* the customer returning.
    """
    return label_high_value(returning_customers(sales, cutoff))


def returning_spend(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Return only ``future_spent`` for the customers in ``customer_matrix``, avoiding the distinct counts."""
    return (
        _activity(sales, cutoff)
        .filter("has_history AND future_spent IS NOT NULL")
        .drop("has_history")
    )


def retention_summary(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Return one row of retained, history-only and future-only customer counts, and median retained future spend."""
    is_retained = expr("has_history AND future_spent IS NOT NULL")
    activity, count = checkpoint_and_count(_activity(sales, cutoff), is_retained)
    median = exact_median(activity.filter(is_retained), "future_spent", count)
    return activity.agg(
        count_if(is_retained).alias("customers"),
        count_if(isnull("future_spent")).alias("history_only"),
        count_if(~col("has_history")).alias("future_only"),
        lit(median).cast("double").alias("median_future_spent"),
    )


def label_by_estimated_median(spend: DataFrame) -> DataFrame:
    """Add an approximate median ``threshold`` (rank error at most 0.1%) and a ``high_value`` label based on it."""
    checkpointed = checkpoint(spend)
    median = checkpointed.agg(
        percentile_approx("future_spent", 0.5, _MEDIAN_SKETCH_ACCURACY)
    ).first()[0]
    return checkpointed.withColumns(
        {"threshold": lit(median).cast("double"), "high_value": _spend_exceeds(median)}
    )


def totals_by_cutoff(sales: DataFrame, end_dates: Mapping[date, date]) -> DataFrame:
    """Compute each customer's totals at each ``cutoff``, with ``future_spent`` up to that cutoff's end date.

    Lines are aggregated once per period between consecutive dates, counting each invoice and product in the
    period of its first purchase. Only those totals, not the lines, are replicated for each cutoff.
    """
    bounds = sorted({*end_dates, *end_dates.values()})
    lines = sales.filter(is_before(bounds[-1])).withColumn(
        "period", sum((~is_before(b)).cast("int") for b in bounds)
    )
    first_purchases = (
        purchase_keys(lines.filter(is_before(max(end_dates))), "period")
        .groupBy("customer_id", "is_invoice", "value")
        .agg(F.min("period").alias("period"))
    )
    keys = ["customer_id", "period"]
    sums = lines.groupBy(*keys).agg(*line_aggregates())
    counts = first_purchases.groupBy(*keys).agg(*distinct_count_aggregates())
    totals = sums.unionByName(counts, allowMissingColumns=True).repartition(
        "customer_id"
    )

    windows = [
        f"DATE '{cutoff}', {bounds.index(cutoff)}, {bounds.index(end)}"
        for cutoff, end in end_dates.items()
    ]
    stack_expr = f"stack({len(windows)}, {', '.join(windows)}) AS (cutoff, last_past, last_future)"
    replicated = totals.selectExpr("*", stack_expr).filter("period <= last_future")
    partial_totals = replicated.selectExpr(
        "cutoff",
        "customer_id",
        "IF(period > last_past, total_spent, NULL) AS future_spent",
        *[
            f"IF(period <= last_past, {name}, NULL) AS {name}"
            for name in totals.columns
            if name not in keys
        ],
    )
    return merge_totals(partial_totals, ["customer_id", "cutoff"])


def rolling_customers(
    sales: DataFrame,
    cutoffs: Sequence[date] = defaults.BACKTEST_CUTOFFS,
    months: int = defaults.BACKTEST_MONTHS,
) -> DataFrame:
    """Compute ``returning_customers`` at each ``cutoff``, with a target horizon of ``months`` months."""
    totals = totals_by_cutoff(
        sales, {cutoff: _add_months(cutoff, months) for cutoff in cutoffs}
    )
    return returning_from_totals(totals, ["cutoff", "customer_id"])


def rolling_matrices(
    sales: DataFrame,
    cutoffs: Sequence[date] = defaults.BACKTEST_CUTOFFS,
    months: int = defaults.BACKTEST_MONTHS,
) -> DataFrame:
    """Build the training table at several cutoffs, each labelled against its own median."""
    customers = checkpoint(rolling_customers(sales, cutoffs, months))
    counts = dict(customers.groupBy("cutoff").count().collect())
    filters = {day: col("cutoff") == day for day in cutoffs}
    medians = run_concurrently(
        sales.sparkSession,
        *[
            partial(
                exact_median,
                customers.filter(filters[day]),
                "future_spent",
                counts.get(day, 0),
            )
            for day in filters
        ],
    )
    labels = [
        when(filters[day], _spend_exceeds(median))
        for day, median in zip(filters, medians)
    ]
    return customers.withColumn("high_value", coalesce(*labels))


def _product_counts(history: DataFrame) -> DataFrame:
    # Count products separately from invoices: two distinct counts in one aggregate would triple the shuffled rows.
    return history.groupBy("customer_id").agg(
        count_distinct("stock_code").alias("unique_products")
    )


def _activity(sales: DataFrame, cutoff: date) -> DataFrame:
    dated = sales.filter(is_dated())
    return dated.groupBy("customer_id").agg(
        bool_or(is_before(cutoff)).alias("has_history"), future_total(cutoff)
    )


def _spend_exceeds(threshold: float | None) -> Column:
    return (col("future_spent") - lit(threshold).cast("double") > SPEND_TOLERANCE).cast(
        "int"
    )


def _add_months(day: date, months: int) -> date:
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return day.replace(
        year=year,
        month=month + 1,
        day=min(day.day, calendar.monthrange(year, month + 1)[1]),
    )
