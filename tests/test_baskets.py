"""Tests for frequent itemsets, association rules and product rankings on baskets with known results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows
from tillwise.operators.baskets import Assortment, estimated_top_products
from tillwise.operators.pairs import pair_rules
from tillwise.operators.rules import mine_top_products, rule_stability, suggest_products
from tillwise.queries import baskets
from tillwise.runtime import create_local_dataframe


def make_sales(
    spark, transactions: list[str], invoice_date: datetime = datetime(2011, 1, 1)
):
    """Create a sales DataFrame with one invoice per string and one line item per character."""
    lines = [
        (f"{invoice_date:%Y}-{i}", code, invoice_date)
        for i, codes in enumerate(transactions)
        for code in codes
    ]
    return create_local_dataframe(
        spark, lines, "invoice string, stock_code string, invoice_date timestamp_ntz"
    )


def test_antecedent_and_consequent_can_contain_multiple_products(spark):
    itemsets = mine_top_products(
        make_sales(spark, ["abc", "cabba", "d", "d"]), min_support=0.3
    )
    rules = itemsets.rules().collect()
    assert itemsets.sizes().first() == (8, 12)
    assert {rule.lift for rule in rules} == {2} and (["a"], ["b", "c"]) in [
        rule[:2] for rule in rules
    ]


def test_support_and_lift_thresholds_are_inclusive(spark):
    transactions = ["ab"] * 3 + ["a"] * 7 + ["b"] * 17 + ["c"] * 73
    expected = [(["a"], ["b"], 3, 0.03, 0.3, 1.5), (["b"], ["a"], 3, 0.03, 0.15, 1.5)]
    assert_same_rows(
        mine_top_products(make_sales(spark, transactions)).rules().collect(), expected
    )
    assert (
        mine_top_products(make_sales(spark, [*transactions, "c"])).rules().collect()
        == []
    )


def test_bitmask_supports_up_to_63_products(spark):
    codes = [chr(ord("0") + i) for i in range(63)]
    sales = make_sales(spark, codes + [codes[0] + codes[-1]] * 9)
    itemsets = mine_top_products(sales, products=63)
    suggestions = suggest_products(
        itemsets.assortment.baskets(sales), itemsets
    ).collect()
    assert sorted(row[:2] for row in suggestions) == [
        ("2011-0", codes[-1]),
        ("2011-62", codes[0]),
    ]
    with pytest.raises(ValueError, match="at most 63"):
        Assortment.most_popular(sales, 64)


def test_future_lift_is_null_when_product_has_no_future_sales(spark):
    sales = make_sales(spark, ["ab", "c"]).union(
        make_sales(spark, ["a", "c", "z"], datetime(2012, 1, 1))
    )
    expected = [
        (["a"], ["b"], 0.5, 2.0, 0, 0.0, 0.0, None),
        (["b"], ["a"], 0.5, 2.0, 0, 0.0, None, None),
    ]
    assert_same_rows(rule_stability(sales).collect(), expected)


def test_locally_infrequent_pair_is_counted_across_all_chunks(spark):
    transactions = (
        ["ab"] * 40 + ["cd"] * 38 + ["e"] * 321 + ["abcdefghijklmnopqrstuvwxyz" * 10]
    )
    rules = pair_rules(make_sales(spark, transactions), min_support=0.1).collect()
    assert sorted(rule[:3] for rule in rules) == [("a", "b", 41), ("b", "a", 41)]


def test_estimated_top_products_returns_full_list_for_uniform_sales(spark):
    sales = spark.range(100_000).select(col("id").cast("string").alias("stock_code"))
    assert estimated_top_products(sales).select("stock_code").distinct().count() == 50
