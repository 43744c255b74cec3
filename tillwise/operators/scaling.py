"""Z-score standardization, so that all features contribute equally to distances and penalties."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class Scaler:
    """Standardizes features by their mean and population standard deviation. Constant features use a scale of 1."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]
    rows: int

    @classmethod
    def fit(cls, rows: DataFrame, features: Sequence[str]) -> "Scaler":
        # Detect constant columns by min and max, because rounding error can make their standard deviation nonzero.
        means = ", ".join(
            f"IF(min(`{c}`) < max(`{c}`), avg(`{c}`), nvl(min(`{c}`), 0D))"
            for c in features
        )
        stddevs = ", ".join(
            f"IF(min(`{c}`) < max(`{c}`), stddev_pop(`{c}`), 1D)" for c in features
        )
        counts = ", ".join(f"count(`{c}`)" for c in features)
        stats = rows.selectExpr(
            f"array({means}) AS means",
            f"array({stddevs}) AS spreads",
            f"array({counts}) AS filled",
            "count(*) AS n",
        ).first()
        for name, mean, non_null_count in zip(features, stats.means, stats.filled):
            if non_null_count < stats.n or not math.isfinite(mean):
                raise ValueError(
                    f"The feature {name} holds null, NaN or infinite values."
                )
        return cls(
            tuple(features),
            tuple(stats.means),
            tuple(stddev or 1.0 for stddev in stats.spreads),
            stats.n,
        )

    def columns(self) -> list[Column]:
        """Return the scaled features as columns named ``z_<feature>``."""
        return [
            expr(f"{score} AS `z_{name}`")
            for name, score in zip(self.features, self._scores())
        ]

    def point(self) -> Column:
        """Return the scaled features as a single array column named ``point``."""
        return expr(f"array({', '.join(self._scores())})").alias("point")

    def _scores(self) -> list[str]:
        stats = zip(self.features, self.means, self.deviations)
        return [
            f"(`{name}` - ({mean!r}D)) / {stddev!r}D" for name, mean, stddev in stats
        ]
