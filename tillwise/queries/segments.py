"""Customer clustering queries and reports on the labelled customers' precomputed segments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from tillwise import defaults
from tillwise.operators import dbscan, kmeans, kmedoids, segments, ward
from tillwise.operators.points import Points
from tillwise.operators.sampling import sample_by_key
from tillwise.operators.silhouette import Silhouettes
from tillwise.queries.neighbors import (
    ALL_DISTANCES_SQL,
    DISTANCE_SQL,
    Z_SCORES_SQL,
    read_points,
)
from tillwise.schemas import SEGMENT_FEATURES, SEGMENT_LABEL_COLUMNS
from tillwise.sources.tables import read_table

MEMBERSHIPS_SQL = f"""
    SELECT *, unnest(['kmeans', 'kmedoids', 'dbscan', 'hier']) AS method,
           unnest([kmeans_cluster, kmedoids_cluster, dbscan_cluster, hier_cluster]) AS cluster_id
    FROM (SELECT *, {Z_SCORES_SQL} FROM customer_segmented)
"""


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with k-means (k=4), keeping the best of ten initializations."""
    return kmeans.kmeans(read_points(spark, data_dir)).toDF(
        "customer_id", "kmeans_cluster", "distance"
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute k-means inertia and silhouette scores for 2 to 10 clusters."""
    return kmeans.kmeans_sweep(read_points(spark, data_dir))


def kmedoids_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with k-medoids (k=4), minimizing total distance to the medoids."""
    assignments = kmedoids.kmedoids(read_points(spark, data_dir))
    return assignments.toDF("customer_id", "kmedoids_cluster", "medoid_id", "distance")


def dbscan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with DBSCAN, labelling those outside any cluster as noise."""
    return dbscan.dbscan(read_points(spark, data_dir)).toDF(
        "customer_id", "dbscan_cluster", "is_core"
    )


DBSCAN_SEGMENTS_SQL = f"""
    WITH RECURSIVE near AS MATERIALIZED (SELECT * FROM ({ALL_DISTANCES_SQL}) WHERE distance <= 0.8),
    cores AS MATERIALIZED (SELECT customer_id FROM near GROUP BY customer_id HAVING count(*) >= 5),
    lowest (core_id, root) USING KEY (core_id) AS (
        SELECT customer_id, customer_id FROM cores
        UNION ALL
        SELECT known.core_id, min(changed.root)
        FROM lowest changed
        JOIN near ON near.customer_id = changed.core_id
        JOIN recurring.lowest known ON known.core_id = near.neighbor_id AND changed.root < known.root
        GROUP BY known.core_id
    ),
    numbered AS (SELECT core_id AS neighbor_id, dense_rank() OVER (ORDER BY root) - 1 AS number FROM lowest)
    SELECT customer_id, coalesce(min(number), -1)::INT AS dbscan_cluster, count(*) >= 5 AS is_core
    FROM near LEFT JOIN numbered USING (neighbor_id) GROUP BY customer_id
"""


def approx_dbscan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with approximate DBSCAN, allowing a 10% tolerance on the neighborhood radius."""
    return dbscan.approx_dbscan(read_points(spark, data_dir)).toDF(
        "customer_id", "dbscan_cluster"
    )


def ward_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full linkage table from Ward hierarchical clustering."""
    return ward.WardTree.build(read_points(spark, data_dir)).linkage()


def ward_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut the Ward dendrogram into at most four clusters."""
    return (
        ward.WardTree.build(read_points(spark, data_dir))
        .segments()
        .toDF("customer_id", "hier_cluster")
    )


def approx_ward_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate Ward clustering with nested assignments to two, three and four clusters."""
    return ward.nested_segments(read_points(spark, data_dir)).withColumnRenamed(
        "id", "customer_id"
    )


def dendrogram_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top six levels of the Ward dendrogram, grouping nodes below height 15."""
    return ward.WardTree.build(read_points(spark, data_dir)).top_levels()


def sample_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of 500 customers, small enough to plot an untruncated dendrogram."""
    customers = read_table(spark, data_dir, "customer_baseline")
    return sample_by_key(
        customers, "customer_id", defaults.DENDROGRAM_SAMPLE, customers.count()
    )


def silhouette_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact silhouette score of each precomputed segmentation."""
    return _with_method_names(_build_segment_silhouettes(spark, data_dir).exact())


SILHOUETTE_SCORES_SQL = f"""
    WITH members AS MATERIALIZED ({MEMBERSHIPS_SQL}),
    means AS (
        SELECT a.method, a.customer_id, a.cluster_id, a.cluster_id = b.cluster_id AS is_own,
               avg({DISTANCE_SQL}) FILTER (a.customer_id != b.customer_id) AS mean
        FROM members a JOIN members b USING (method) GROUP BY a.method, a.customer_id, a.cluster_id, b.cluster_id
    ),
    sides AS (
        SELECT method, customer_id, cluster_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b
        FROM means GROUP BY ALL
    )
    SELECT method, count(DISTINCT cluster_id) AS clusters,
           if(clusters > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette
    FROM sides GROUP BY method
"""


def approx_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the silhouette score of each cluster."""
    estimates = _build_segment_silhouettes(spark, data_dir).estimated_per_cluster(
        len(SEGMENT_LABEL_COLUMNS)
    )
    return _with_method_names(estimates).withColumnRenamed("cluster", "cluster_id")


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster sizes and feature means for each clustering method."""
    return segments.cluster_profiles(read_table(spark, data_dir, "customer_segmented"))


CLUSTER_PROFILES_SQL = f"""
    SELECT method, cluster_id, count(*) AS customers,
           {", ".join(f"avg({name}) AS mean_{name}" for name in SEGMENT_FEATURES)}
    FROM ({MEMBERSHIPS_SQL}) WHERE NOT (method = 'dbscan' AND cluster_id = -1) GROUP BY method, cluster_id
"""


def noise_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count DBSCAN clusters and customers labelled as noise."""
    return segments.noise_summary(read_table(spark, data_dir, "customer_segmented"))


NOISE_SUMMARY_SQL = """
    SELECT count(*) AS customers, count(DISTINCT nullif(dbscan_cluster, -1)) AS clusters,
           count(*) FILTER (dbscan_cluster = -1) AS noise_customers,
           round_even(1000 * noise_customers / nullif(customers, 0), 0) / 10 AS noise_percent
    FROM customer_segmented
"""


def cluster_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized frequency and spend with the k-means, DBSCAN and hierarchical cluster labels."""
    return segments.cluster_comparison(
        read_table(spark, data_dir, "customer_segmented")
    )


CLUSTER_COMPARISON_SQL = f"""
    SELECT customer_id, method, cluster_id, z_frequency, z_total_spent FROM ({MEMBERSHIPS_SQL})
    WHERE method != 'kmedoids'
"""


def segment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contingency tables of cluster assignments for each pair of clustering methods."""
    return segments.segment_agreement(read_table(spark, data_dir, "customer_segmented"))


SEGMENT_AGREEMENT_SQL = f"""
    WITH members AS ({MEMBERSHIPS_SQL}),
    cells AS (
        SELECT a.method AS method_a, b.method AS method_b, a.cluster_id AS cluster_a, b.cluster_id AS cluster_b,
               count(*) AS customers
        FROM members a JOIN members b ON a.customer_id = b.customer_id AND a.method < b.method GROUP BY ALL
    )
    SELECT *, customers / sum(customers) OVER (PARTITION BY method_a, method_b, cluster_a) AS share_of_a FROM cells
"""


def assign_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new customers to the nearest existing k-means centroid."""
    centers = segments.SegmentCenters.fit(
        read_table(spark, data_dir, "customer_segmented")
    )
    assignments = centers.assign(read_table(spark, data_dir, "customer_baseline"))
    return assignments.select("customer_id", centers.label, "distance")


_SCALED_SQUARED_DISTANCE_SQL = " + ".join(
    f"pow((a.{name} - b.{name}) / (SELECT coalesce(nullif(stddev_pop({name}), 0), 1) FROM customer_segmented), 2)"
    for name in SEGMENT_FEATURES
)
ASSIGN_TO_SEGMENTS_SQL = f"""
    WITH centers AS (
        SELECT kmeans_cluster, {", ".join(f"avg({name}) AS {name}" for name in SEGMENT_FEATURES)}
        FROM customer_segmented GROUP BY kmeans_cluster
    )
    SELECT customer_id, kmeans_cluster, sqrt({_SCALED_SQUARED_DISTANCE_SQL}) AS distance FROM customer_baseline a, centers b
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY distance, kmeans_cluster) = 1
"""


def _build_segment_silhouettes(spark: SparkSession, data_dir: str) -> Silhouettes:
    labels = array(*SEGMENT_LABEL_COLUMNS.values()).alias("labels")
    return Silhouettes(
        Points.standardized(
            read_table(spark, data_dir, "customer_segmented"), carry=[labels]
        )
    )


def _with_method_names(scores: DataFrame) -> DataFrame:
    return scores.withColumn("method", lit(list(SEGMENT_LABEL_COLUMNS))[col("method")])
