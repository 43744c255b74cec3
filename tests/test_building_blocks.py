"""Tests for exact ratios, medians, ranks, sampling, splits and aggregation, with size limits lowered for test data."""

import hashlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit

from tests.helpers import as_points, to_sorted_pandas
from tillwise.functions.exact import (
    rounded_percent,
    ratio_at_least,
    ratio_sort_key,
    wide_product,
)
from tillwise.operators.ordering import add_row_numbers
from tillwise.operators.points import Shards
from tillwise.operators.quantiles import exact_median
from tillwise.operators.sampling import sample_rows
from tillwise.operators.scaling import Scaler
from tillwise.operators.splits import with_folds, with_test_flag
from tillwise.queries.segments import sample_customers
from tillwise.runtime import run_concurrently, create_local_dataframe


def test_percentages_round_half_to_even(spark):
    cases = [(1, 2000), (3, 2000), (7, 2000), (1, 16), (3, 16), (2, 3), (0, 5), (5, 5)]
    df = create_local_dataframe(spark, [*cases, (0, 0)], "part bigint, whole bigint")
    actual = [row[0] for row in df.select(rounded_percent(df.part, df.whole)).collect()]
    assert actual == [
        *(float(round(Fraction(100 * part, whole), 1)) for part, whole in cases),
        None,
    ]


def test_ratios_of_large_counts_compare_exactly(spark):
    large_count = 10**12
    rows = [
        (1, large_count, large_count),
        (0, large_count - 1, large_count + 1),
        (2, large_count, large_count + 1),
    ]
    df = create_local_dataframe(spark, rows, "place int, a bigint, b bigint")
    ratio = wide_product("a", "b") * 3, wide_product(
        lit(large_count), lit(2 * large_count)
    )
    assert [
        row.place for row in df.orderBy(ratio_sort_key(*ratio), desc("place")).collect()
    ] == [0, 1, 2]
    assert [row.place for row in df.where(ratio_at_least(*ratio, 1.5)).collect()] == [
        1,
        2,
    ]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    values=st.lists(
        st.none() | st.sampled_from([0.0, 2.5]) | st.floats(-1e6, 1e6), max_size=30
    )
)
def test_median_matches_numpy_on_small_inputs(spark, values):
    non_null_values = [value for value in values if value is not None]
    df = create_local_dataframe(spark, zip(values), "x double")
    for max_sorted in (2, 100):
        assert exact_median(df, "x", max_sorted=max_sorted) == (
            np.median(non_null_values) if non_null_values else None
        )


@pytest.mark.parametrize(
    "expression",
    ["pow(id, 3)", "IF(id % 3 = 0, 7, id)", "IF(id % 3 = 0, 1e5, id)", "id % 2"],
)
def test_median_matches_numpy_on_large_inputs(spark, expression):
    df = spark.range(200_000).selectExpr(f"double({expression}) AS x")
    assert exact_median(df, "x", max_sorted=10) == np.median(df.toArrow()["x"])


def test_numbers_rows_of_skewed_group_across_partitions(spark):
    df = spark.range(3000).selectExpr("IF(id % 3 = 0, -1, id % 40) AS team", "id")
    actual = to_sorted_pandas(
        add_row_numbers(df, [desc("id")], "number", by=["team"]), "id"
    )
    assert (
        actual.number.tolist()
        == actual.groupby("team").id.rank(ascending=False).tolist()
    )


def test_sampling_treats_duplicates_as_separate_rows_and_ignores_order(spark):
    df = spark.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 - id div 12 ELSE id END AS x"
    )
    sample_counts = Counter(row.x for row in sample_rows(df, 3000).collect())
    assert sample_counts == Counter(
        row.x for row in sample_rows(df.repartition(5), 3000).collect()
    )
    assert sample_counts.total() == 3000 and sample_counts[None] == pytest.approx(
        1000, abs=90
    )
    assert sum(
        count for x, count in sample_counts.items() if x and x < 0
    ) == pytest.approx(1000, abs=90)
    assert sample_rows(df.limit(40), 3000).count() == 40


@pytest.mark.parametrize("count", [1, 5, 6, 15, 20_000])
def test_split_holds_out_first_fifth_in_hash_order(spark, count):
    keys_in_hash_order = sorted(
        range(count), key=lambda key: hashlib.md5(f"42:{key}".encode()).hexdigest()
    )
    flagged_df = with_test_flag(spark.range(count), "id", max_sorted=1)
    assert {row.id for row in flagged_df.where("is_test").collect()} == set(
        keys_in_hash_order[: -(-count // 5)]
    )


def test_stratified_folds_are_balanced_within_each_class(spark):
    df = spark.range(1003).selectExpr("id", "int(id % 17 = 0) AS label")
    sizes = (
        to_sorted_pandas(with_folds(df, "id", stratify_by="label"))
        .value_counts(["label", "fold"])
        .unstack()
    )
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1 and np.ptp(sizes.sum()) <= 1


def test_results_join_back_to_all_duplicate_points_under_skew(spark):
    coordinates = np.where(np.arange(300) % 3 == 0, -1, np.arange(300) // 2)
    points = as_points(spark, coordinates[:, None])
    distinct = points.distinct()
    actual = to_sorted_pandas(
        points.share(distinct.rows.select("point", "weight"), distinct, crowd_rows=10)
    )
    assert actual.weight.tolist() == [
        np.sum(coordinates == value) for value in coordinates
    ]


@pytest.mark.parametrize("value", [None, float("nan"), float("inf")])
def test_scaler_error_names_the_null_or_non_finite_feature(spark, value):
    df = create_local_dataframe(
        spark, [(1.0, 2.0), (3.0, value)], "good double, bad double"
    )
    with pytest.raises(ValueError, match="feature bad"):
        Scaler.fit(df, df.columns)


def test_tree_aggregation_sums_across_shards(spark):
    shards = Shards(spark.range(7).repartition(12), 12)
    assert shards.total(
        lambda chunk: np.array([[chunk.num_rows, np.sum(chunk["id"])]]), fan_in=3
    ).tolist() == [[7, 21]]


def test_concurrent_jobs_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
