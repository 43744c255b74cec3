"""Test the four clustering algorithms and their metrics against NumPy reference implementations."""

import numpy as np
import pytest

from tests import textbook
from tests.helpers import (
    as_points,
    assert_same_rows,
    to_sorted_pandas,
    get_data_dir,
    read_pandas,
)
from tests.made_up import make_point_clouds
from tillwise.operators.components import connected_components
from tillwise.operators.dbscan import dbscan, approx_dbscan
from tillwise.operators.kmeans import kmeans, kmeans_sweep
from tillwise.operators.kmedoids import kmedoids
from tillwise.operators.ward import WardTree, nested_segments
from tillwise.queries import segments
from tillwise.runtime import run_concurrently, create_local_dataframe
from tillwise.schemas import SEGMENT_FEATURES, SEGMENT_LABEL_COLUMNS

CLOUDS = make_point_clouds()


@pytest.mark.parametrize("deviations", [1e5, 1e7, 1e8, 1e9, 1e10])
def test_clustering_is_robust_to_extreme_outlier(spark, deviations):
    raw_features = read_pandas(get_data_dir("sf0.1"), "customer_baseline")[
        list(SEGMENT_FEATURES)
    ].to_numpy(float, copy=True)
    raw_features[0] = deviations * raw_features.std(axis=0)
    cloud = textbook.z_scores(raw_features)
    points = as_points(spark, cloud)
    methods = (
        kmeans,
        kmeans_sweep,
        nested_segments,
        lambda points: WardTree.build(points).segments(4),
    )
    kmeans_pdf, sweep_pdf, nested_pdf, ward_pdf = run_concurrently(
        spark,
        *[lambda method=method: to_sorted_pandas(method(points)) for method in methods],
    )

    assert (
        kmeans_pdf.cluster.nunique() == nested_pdf.cluster_4.nunique() == 4
        and sweep_pdf.k.tolist() == list(range(2, 11))
    )
    assert textbook.inertia(cloud, kmeans_pdf.cluster) <= 1.1 * textbook.best_inertia(
        cloud, 4
    )
    assert sweep_pdf.inertia.iloc[-1] <= 1.15 * textbook.best_inertia(cloud, 10)
    assert textbook.inertia(cloud, nested_pdf.cluster_4) <= 1.3 * textbook.inertia(
        cloud, ward_pdf.cluster
    )


def test_sampled_silhouette_scores_are_within_tolerance_on_large_input(spark):
    data_dir = get_data_dir("sf0.1")
    cloud = textbook.scale_customer_features(read_pandas(data_dir, "customer_baseline"))
    sweep = segments.kmeans_sweep(spark, data_dir).collect()
    labels = [
        textbook.distances(cloud, np.array(row.centers)).argmin(axis=1) for row in sweep
    ]
    exact_scores = textbook.batched_silhouette_scores(cloud, labels)
    np.testing.assert_allclose(
        [row.silhouette for row in sweep], np.mean(exact_scores, axis=1), atol=0.02
    )

    customers = read_pandas(data_dir, "customer_segmented").sort_values("customer_id")
    labels = [customers[column].to_numpy() for column in SEGMENT_LABEL_COLUMNS.values()]
    exact_scores = textbook.batched_silhouette_scores(
        textbook.scale_customer_features(customers), labels
    )
    actual = to_sorted_pandas(segments.approx_silhouette(spark, data_dir), "cluster_id")
    assert min(len(cloud), actual.customers.max()) > 10_000
    for method, method_labels, scores in zip(
        SEGMENT_LABEL_COLUMNS, labels, exact_scores
    ):
        expected_means = [
            scores[method_labels == cluster].mean()
            for cluster in np.unique(method_labels)
        ]
        np.testing.assert_allclose(
            actual.silhouette[actual.method == method], expected_means, atol=0.02
        )


def test_kmeans_sweep_limits_k_to_below_distinct_point_count(spark):
    assert [
        row.k
        for row in kmeans_sweep(as_points(spark, np.tile(np.eye(4), (5, 1)))).collect()
    ] == [2, 3]
    assert kmeans_sweep(as_points(spark, CLOUDS["three"])).collect() == []


@pytest.mark.parametrize(
    ("name", "radius", "tile_rows"),
    [
        ("crowded", 0.45, 10),
        ("heavy tail", 0.4, 100),
        ("lattice", 0.5, 8),
        ("chain", 0.6, 5),
        ("three", 0.8, 100),
        ("all equal", 0.8, 100),
    ],
)
def test_dbscan_is_exact_across_tiles(spark, name, radius, tile_rows):
    actual = to_sorted_pandas(
        dbscan(as_points(spark, CLOUDS[name]), radius, tile_rows=tile_rows)
    )
    labels, is_core = textbook.dbscan(CLOUDS[name], radius)
    assert actual.is_core.tolist() == is_core.tolist()
    assert actual.cluster.tolist() == labels.tolist()


def test_dbscan_border_point_gets_lowest_cluster_id_without_merging_clusters(spark):
    points_1d = np.array([[0.0], [1.0], *[[1.5]] * 4, [-1.0], *[[-1.5]] * 4, [9.0]])
    actual = to_sorted_pandas(dbscan(as_points(spark, points_1d), radius=1.0))
    assert actual.cluster.tolist() == [0] * 6 + [1] * 5 + [-1]


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = np.random.default_rng(0).permutation(np.arange(100, 400)).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(700, leaf) for leaf in range(500, 650)],
        (-3, -3),
        (-1, -2),
        (-2, -1),
    ]
    actual = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint"), max_task_edges=40
    )
    expected = [
        *[(n, 100) for n in chain],
        *[(n, 500) for n in (700, *range(500, 650))],
        (-3, -3),
        (-2, -2),
        (-1, -2),
    ]
    assert_same_rows(actual.collect(), expected)


def test_ward_breaks_ties_by_lowest_id_and_tied_cut_returns_fewer_segments(spark):
    points_1d = np.array([[2.0], [0.0], [1.0], [3.0], [40.0], [41.0], [42.0], [43.0]])
    tree = WardTree.build(as_points(spark, points_1d))
    expected_linkage = textbook.ward_linkage(points_1d)
    assert_same_rows(tree.linkage().collect(), expected_linkage)
    assert to_sorted_pandas(tree.segments(7)).cluster.tolist() == [
        1,
        2,
        1,
        3,
        4,
        4,
        5,
        5,
    ]


def test_ward_handles_lattice_with_tied_distances(spark):
    cloud = CLOUDS["lattice"]
    linkage = to_sorted_pandas(
        WardTree.build(as_points(spark, cloud), tile_rows=40).linkage()
    )
    assert linkage.right_id.tolist() == list(
        range(1, len(cloud))
    ) and linkage.customers.max() == len(cloud)
    assert (linkage.height**2).sum() / 2 == pytest.approx(
        cloud.var(axis=0).sum() * len(cloud)
    )
