"""Segmentation reports and assignment of new customers to existing segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from tillwise.functions.exact import rounded_percent
from tillwise.functions.vectors import distances_to, array_argmin
from tillwise.operators.scaling import Scaler
from tillwise.schemas import NOISE_LABEL, SEGMENT_FEATURES, SEGMENT_LABEL_COLUMNS

MAX_SEGMENTS = 1000

COMPARED_METHODS = ("kmeans", "dbscan", "hier")
COMPARED_FEATURES = ("frequency", "total_spent")


def cluster_profiles(
    customers: DataFrame,
    labels: Mapping[str, str] = SEGMENT_LABEL_COLUMNS,
    features: Sequence[str] = SEGMENT_FEATURES,
) -> DataFrame:
    """Return the customer count and unscaled feature means per method and cluster, excluding DBSCAN noise."""
    return (
        customers.select(_unpivot_labels(labels), *features)
        .filter((col("method") != "dbscan") | (col("cluster_id") != NOISE_LABEL))
        .groupBy("method", "cluster_id")
        .agg(
            count("*").alias("customers"),
            *[avg(name).alias(f"mean_{name}") for name in features],
        )
    )


def noise_summary(customers: DataFrame, label: str = "dbscan_cluster") -> DataFrame:
    """Return a single row with the DBSCAN cluster count and the number and percentage of noise customers."""
    is_noise = col(label) == NOISE_LABEL
    return customers.agg(
        count("*").alias("customers"),
        count_distinct(when(~is_noise, col(label))).alias("clusters"),
        count_if(is_noise).alias("noise_customers"),
    ).withColumn(
        "noise_percent", rounded_percent(col("noise_customers"), col("customers"))
    )


def cluster_comparison(
    customers: DataFrame,
    methods: Sequence[str] = COMPARED_METHODS,
    features: Sequence[str] = COMPARED_FEATURES,
) -> DataFrame:
    """Return one row per customer and method, with the cluster label and scaled features for plotting."""
    labels = _unpivot_labels(
        {method: SEGMENT_LABEL_COLUMNS[method] for method in methods}
    )
    return customers.select(
        "customer_id", labels, *Scaler.fit(customers, features).columns()
    )


def segment_agreement(
    customers: DataFrame, labels: Mapping[str, str] = SEGMENT_LABEL_COLUMNS
) -> DataFrame:
    """Build a contingency table for each pair of methods, with each cell's share of the first method's cluster."""
    pairs = [
        f"'{a}', '{b}', {labels[a]}, {labels[b]}"
        for a, b in combinations(sorted(labels), 2)
    ]
    row_keys = ["method_a", "method_b", "cluster_a"]
    cell_keys = ["method_a", "method_b", "cluster_a", "cluster_b"]
    cell_counts = (
        customers.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS ({', '.join(cell_keys)})"
        )
        .groupBy(*cell_keys)
        .agg(count("*").alias("customers"))
    )
    row_totals = cell_counts.groupBy(*row_keys).agg(F.sum("customers").alias("size_a"))
    return cell_counts.join(row_totals, row_keys).selectExpr(
        *cell_keys, "customers", "customers / size_a AS share_of_a"
    )


@dataclass(frozen=True)
class SegmentCenters:
    """Segment centroids in scaled feature space, in ascending label order."""

    scaler: Scaler
    label: str
    labels: tuple[int, ...]
    centers: tuple[tuple[float, ...], ...]

    @classmethod
    def fit(
        cls,
        customers: DataFrame,
        label: str = "kmeans_cluster",
        features: Sequence[str] = SEGMENT_FEATURES,
    ) -> "SegmentCenters":
        scaler = Scaler.fit(customers, features)
        scaled = customers.select(label, *scaler.columns())
        means = (
            scaled.groupBy(label)
            .avg(*scaled.columns[1:])
            .orderBy(label)
            .limit(MAX_SEGMENTS + 1)
            .collect()
        )
        if len(means) > MAX_SEGMENTS:
            raise ValueError(
                f"{label} has over {MAX_SEGMENTS} values; match against so many with NeighborSearch."
            )
        return cls(
            scaler,
            label,
            tuple(row[0] for row in means),
            tuple(row[1:] for row in means),
        )

    def assign(self, customers: DataFrame) -> DataFrame:
        """Add the nearest centroid's label and ``distance``. Stateless, so it also works on streaming DataFrames."""
        if not self.labels:
            return customers.filter(lit(False)).withColumns(
                {self.label: lit(0), "distance": lit(0.0)}
            )
        distances = customers.withColumn("point", self.scaler.point()).withColumn(
            "gaps", distances_to(self.centers)
        )
        nearest = {
            self.label: lit(list(self.labels))[array_argmin("gaps")],
            "distance": array_min("gaps"),
        }
        return distances.withColumns(nearest).drop("point", "gaps")


def _unpivot_labels(labels: Mapping[str, str]) -> Column:
    pairs = ", ".join(f"'{method}', {column}" for method, column in labels.items())
    return expr(f"stack({len(labels)}, {pairs}) AS (method, cluster_id)")
