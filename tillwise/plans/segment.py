"""Stage two: segment customers with four clustering methods, profile the segments and mine association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from tillwise import defaults
from tillwise.operators import segments
from tillwise.operators.dbscan import dbscan
from tillwise.operators.kmeans import kmeans, kmeans_sweep
from tillwise.operators.kmedoids import kmedoids
from tillwise.operators.neighbors import k_distance_curve
from tillwise.operators.points import Points
from tillwise.operators.profiling import round_float_columns
from tillwise.operators.rules import mine_top_products
from tillwise.operators.ward import WardTree
from tillwise.plans.layout import OutputLayout
from tillwise.runtime import run_concurrently
from tillwise.schemas import (
    CUSTOMER_MATRIX,
    SALES_LINES,
    SEGMENT_LABEL_COLUMNS,
    SEGMENTED_CUSTOMERS,
)
from tillwise.sources.stage_tables import read_input, write_output


def segment_and_mine(
    spark: SparkSession,
    matrix_path: str,
    sales_path: str,
    layout: OutputLayout,
    k: int = defaults.SEGMENTS,
    radius: float = defaults.DBSCAN_RADIUS,
) -> DataFrame:
    """Run the stage and return the saved customers with their four cluster labels.

    The k-means sweep and k-distance curve are diagnostics for tuning ``k`` and ``radius`` manually; they set neither.
    """
    matrix = read_input(spark, matrix_path, CUSTOMER_MATRIX)
    sales = read_input(spark, sales_path, SALES_LINES)
    scaled = Points.standardized(matrix)
    points = scaled.saved(scaled.rows)

    def write_tuning_reports() -> None:
        layout.write_reports(
            spark,
            kmeans_sweep=lambda: kmeans_sweep(points).drop("centers"),
            k_distance_curve=lambda: k_distance_curve(points),
        )

    segmented, *_ = run_concurrently(
        spark,
        lambda: _segment_customers(matrix, points, layout, k, radius),
        write_tuning_reports,
        lambda: _mine_rules(sales, layout),
    )
    return segmented


def _segment_customers(
    matrix: DataFrame, points: Points, layout: OutputLayout, k: int, radius: float
) -> DataFrame:
    spark = matrix.sparkSession

    def run_ward() -> DataFrame:
        tree = WardTree.build(points)
        layout.write_reports(spark, dendrogram=tree.top_levels)
        return tree.segments(k)

    methods = {
        "kmeans": lambda: kmeans(points, k),
        "kmedoids": lambda: kmedoids(points, k),
        "dbscan": lambda: dbscan(points, radius),
        "hier": run_ward,
    }
    for method, labels in zip(methods, run_concurrently(spark, *methods.values())):
        matrix = matrix.join(
            labels.select("id", "cluster").toDF(
                "customer_id", SEGMENT_LABEL_COLUMNS[method]
            ),
            "customer_id",
        )
    write_output(matrix, layout.segmented_customers)

    segmented = read_input(spark, layout.segmented_customers, SEGMENTED_CUSTOMERS)
    layout.write_reports(
        spark,
        cluster_profiles=lambda: round_float_columns(
            segments.cluster_profiles(segmented), 2
        ),
        noise_summary=lambda: segments.noise_summary(segmented),
        cluster_comparison=lambda: segments.cluster_comparison(segmented),
    )
    return segmented


def _mine_rules(sales: DataFrame, layout: OutputLayout) -> None:
    itemsets = mine_top_products(sales)
    json_columns = {name: to_json(name) for name in ("antecedent", "consequent")}
    layout.write_reports(
        sales.sparkSession,
        rule_counts=itemsets.sizes,
        basket_rules=lambda: itemsets.rules().withColumns(json_columns),
        top_rules=lambda: itemsets.top_rules().withColumns(json_columns),
    )
