"""Spend forecasting with ridge regression: backtests, forecasts and a model bundle for scoring new customers."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise import defaults
from tillwise.models.holdout import FULL_FIT, SPEND_TARGET, Holdout
from tillwise.models.linear import LinearFits, LinearModel, Moments, fit_ridge
from tillwise.operators.features import (
    feature_columns,
    returning_from_totals,
    rolling_customers,
    totals_by_cutoff,
)
from tillwise.operators.scaling import Scaler
from tillwise.operators.segments import SegmentCenters
from tillwise.runtime import checkpoint, run_concurrently, create_local_dataframe
from tillwise.schemas import PURCHASE_FEATURES
from tillwise.sources.files import read_marker, write_marker
from tillwise.sources.stage_tables import MissingInputError


def backtest(
    sales: DataFrame,
    cutoffs: Sequence[date] = defaults.BACKTEST_CUTOFFS,
    months: int = defaults.BACKTEST_MONTHS,
) -> DataFrame:
    """Train on the customers at each cutoff and evaluate on those at the next. Return one row per test cutoff."""
    customers = checkpoint(rolling_customers(sales, cutoffs, months))
    # This scaling only keeps the sums well conditioned; each fit standardizes by its own training rows.
    examples = _examples(customers, Scaler.fit(customers, PURCHASE_FEATURES))
    moments = Moments.by_group(examples, "cutoff", len(PURCHASE_FEATURES))
    rows = []
    for train_cutoff, test_cutoff in pairwise(sorted(cutoffs)):
        if train_cutoff in moments and test_cutoff in moments:
            train = moments[train_cutoff]
            test = moments[test_cutoff]
            model = fit_ridge(train, standardize=True)
            rows.append(
                (
                    test_cutoff,
                    train.rows,
                    test.rows,
                    test.mean_squared_error(model) ** 0.5,
                    test.r2(model),
                )
            )
    schema = "cutoff date, train_rows bigint, test_rows bigint, rmse double, r2 double"
    return create_local_dataframe(sales.sparkSession, rows, schema)


def forecast_spend(sales: DataFrame, cutoff: date = defaults.CUTOFF) -> DataFrame:
    """Train at the cutoff, then predict each customer's log spend from all purchases to date, given they buy again."""
    totals = checkpoint(totals_by_cutoff(sales, {cutoff: date.max, date.max: date.max}))
    train_df = returning_from_totals(totals.filter(col("cutoff") == cutoff))
    current_features = totals.filter(col("cutoff") != cutoff).select(
        "customer_id", *feature_columns()
    )
    scaler = Scaler.fit(train_df, PURCHASE_FEATURES)
    if scaler.rows == 0:
        return train_df.selectExpr(
            "customer_id", "true AS in_training", "0D AS predicted_log_spend"
        )
    (moments,) = Moments.by_group(
        _examples(train_df, scaler), lit("all"), len(PURCHASE_FEATURES)
    ).values()
    return (
        current_features.select("customer_id", scaler.point())
        .select(
            "customer_id", fit_ridge(moments).prediction().alias("predicted_log_spend")
        )
        .join(
            train_df.selectExpr("customer_id", "true AS in_training"),
            "customer_id",
            "left",
        )
        .selectExpr(
            "customer_id",
            "in_training IS NOT NULL AS in_training",
            "predicted_log_spend",
        )
    )


@dataclass(frozen=True)
class CustomerScorer:
    """Model bundle that assigns new customers to segments and predicts their spend."""

    segments: SegmentCenters
    scaler: Scaler
    model: LinearModel

    @classmethod
    def fit(cls, segmented: DataFrame) -> "CustomerScorer":
        segments, holdout = run_concurrently(
            segmented.sparkSession,
            lambda: SegmentCenters.fit(segmented),
            lambda: Holdout.of(segmented),
        )
        return cls(
            segments,
            holdout.scaler,
            LinearFits(holdout.for_regression()).ridge()[FULL_FIT],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CustomerScorer":
        if not (text := read_marker(spark, path)):
            raise MissingInputError(f"There is no saved scorer at {path}.")
        payload = json.loads(text)
        segments = SegmentCenters(
            **payload["segments"] | {"scaler": Scaler(**payload["segments"]["scaler"])}
        )
        return cls(
            segments, Scaler(**payload["scaler"]), LinearModel(**payload["model"])
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_marker(spark, path, json.dumps(asdict(self)))

    def score(self, customers: DataFrame) -> DataFrame:
        """Return each customer's segment and predicted log spend. Scoring is row-wise, so it supports streaming."""
        segmented = self.segments.assign(customers).select(
            "customer_id", self.segments.label, self.scaler.point()
        )
        return segmented.withColumn(
            "predicted_log_spend", self.model.prediction()
        ).drop("point")


def _examples(customers: DataFrame, scaler: Scaler) -> DataFrame:
    return customers.withColumns({"point": scaler.point(), "label": col(SPEND_TARGET)})
