"""Split and scaled customers, in the form that all models train on.

Cross-validation does not repeat a model's jobs. A model trains several *fits* in the same passes: fit ``f``
leaves out fold ``f``, and the last fit, FULL, uses every training row. A row's ``fold`` thus names the fit that
has never seen it, and test rows carry FULL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, nullif

from tillwise import defaults
from tillwise.functions.arrays import to_matrix, to_vector
from tillwise.operators.points import Points, Shards
from tillwise.operators.scaling import Scaler
from tillwise.operators.splits import with_folds, with_test_flag
from tillwise.schemas import MODEL_FEATURES

FULL_FIT = -1

SPEND_TARGET = "log_future_spent"
CLASS_TARGET = "high_value"


class Model(Protocol):
    def predictions(self, rows: DataFrame) -> DataFrame:
        """Score rows like those of ``Examples``, each by the fit that its fold names."""


@dataclass(frozen=True)
class TrainTestData:
    """Training and test rows, each with ``id``, ``point``, ``label`` and ``fold``."""

    train: Points
    test: DataFrame
    folds: int = 0

    @property
    def fits(self) -> np.ndarray:
        return np.array([*range(self.folds), FULL_FIT])

    @cached_property
    def shards(self) -> Shards:
        if self.train.count == 0:
            raise ValueError("A model cannot be fitted without training customers.")
        return self.train.sharded()

    def unseen(self) -> DataFrame:
        """The rows that some fit has not seen: the test rows and, with folds, the training rows too."""
        return self.test.unionByName(self.shards.rows) if self.folds else self.test


@dataclass(frozen=True)
class Holdout:
    """Customers with ``is_test``, and a scaler that has seen the training customers only."""

    customers: DataFrame
    scaler: Scaler
    seed: int

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        features: Sequence[str] = MODEL_FEATURES,
        test_share: float = defaults.TEST_FRACTION,
        seed: int = defaults.SEED,
    ) -> "Holdout":
        flagged = with_test_flag(customers, test_share=test_share, seed=seed)
        return cls(flagged, Scaler.fit(flagged.filter("NOT is_test"), features), seed)

    def for_regression(
        self, folds: int = 0, target: str = SPEND_TARGET
    ) -> TrainTestData:
        return self._examples(target, folds, stratify_by=None)

    def for_classification(
        self, folds: int = 0, target: str = CLASS_TARGET
    ) -> TrainTestData:
        return self._examples(target, folds, stratify_by="label")

    def _examples(
        self, target: str, folds: int, stratify_by: str | None
    ) -> TrainTestData:
        columns = [
            col("customer_id").alias("id"),
            self.scaler.point(),
            col(target).cast("double").alias("label"),
        ]
        train = self.customers.filter("NOT is_test").select(*columns)
        train = (
            with_folds(train, "id", folds, stratify_by, self.seed)
            if folds
            else train.withColumn("fold", lit(0))
        )
        test = self.customers.filter("is_test").select(
            *columns, lit(FULL_FIT).alias("fold")
        )
        return TrainTestData(
            Points(train, self.scaler.rows, len(self.scaler.features)), test, folds
        )


def predict_by_fold(predict: Callable[[np.ndarray, int], np.ndarray]) -> Column:
    """A column of ``predict(points, fit)``, each row being scored by the fit that its fold names."""

    def score(points: pa.Array, folds: pa.Array) -> pa.Array:
        coords = to_matrix(points)
        fits = to_vector(folds)
        values = np.empty(len(points))
        for fit in np.unique(fits):
            values[fits == fit] = predict(coords[fits == fit], fit)
        return pa.array(values)

    return arrow_udf(score, "double")("point", "fold")


def to_prediction_log(rows: DataFrame, *outputs: Column | str) -> DataFrame:
    """Scored rows under the names of a prediction log, in which test rows have no fold."""
    return rows.select(
        col("id").alias("customer_id"),
        nullif("fold", lit(FULL_FIT)).alias("fold"),
        "label",
        *outputs
    )
