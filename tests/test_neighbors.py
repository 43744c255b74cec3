"""Test distance joins against brute force, using small tiles and blocks to exercise their boundaries."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import textbook
from tests.helpers import as_points, to_sorted_pandas
from tests.made_up import make_point_clouds
from tillwise.operators.neighbors import NeighborSearch, k_distance_curve, radius_counts
from tillwise.operators.points import Points
from tillwise.operators.tiling import Tiling

CLOUDS = make_point_clouds()


@pytest.mark.parametrize("name", CLOUDS)
def test_nearest_neighbors_break_ties_by_id(spark, name):
    points = as_points(spark, CLOUDS[name])
    distances = textbook.distances(CLOUDS[name])
    actual = to_sorted_pandas(
        NeighborSearch(7, tile_rows=20, max_visitors=60).join(points, points),
        "id",
        "rank",
    )
    assert (
        actual.neighbor_id.tolist()
        == np.argsort(distances, axis=1, kind="stable")[:, :7].ravel().tolist()
    )
    assert (
        actual.distance.tolist() == np.sort(distances, axis=1)[:, :7].ravel().tolist()
    )


def test_neighbors_come_from_other_folds_even_in_single_fold_tiles(spark):
    cloud = CLOUDS["crowded"]
    folds = (cloud[:, 0] > 3.5).astype(int)
    points = Points(
        as_points(spark, cloud).rows.withColumn("fold", expr("int(point[0] > 3.5)")),
        *cloud.shape,
    )
    actual = to_sorted_pandas(
        NeighborSearch(3, apart="fold", tile_rows=30).join(points, points), "id", "rank"
    )
    distances = np.where(folds[:, None] == folds, np.inf, textbook.distances(cloud))
    assert (
        actual.neighbor_id.tolist()
        == np.argsort(distances, axis=1, kind="stable")[:, :3].ravel().tolist()
    )


def test_approximate_search_stays_within_error_bound(spark):
    points = as_points(spark, CLOUDS["heavy tail"])
    distances = textbook.distances(CLOUDS["heavy tail"])
    actual = to_sorted_pandas(
        NeighborSearch(5, reach=0.5, tile_rows=20).join(points, points), "id", "rank"
    )
    assert (actual.distance <= np.sort(distances, axis=1)[:, :5].ravel() / 0.5).all()


def test_k_distance_curve_is_empty_with_too_few_points(spark):
    assert k_distance_curve(as_points(spark, CLOUDS["three"])).collect() == []


@pytest.mark.parametrize("name", CLOUDS)
def test_radius_counts_include_boundary_points_and_duplicates(spark, name):
    actual = to_sorted_pandas(
        radius_counts(
            as_points(spark, CLOUDS[name]), 2.5, tile_rows=12, max_visitors=60
        )
    )
    assert (
        actual.neighbors.tolist()
        == (textbook.distances(CLOUDS[name]) <= 2.5).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("name", ["crowded", "heavy tail"])
def test_radius_counts_are_exact_when_tiles_are_split_into_boxes(spark, name):
    actual = to_sorted_pandas(
        radius_counts(as_points(spark, CLOUDS[name]), 2.5, box_rows=4)
    )
    assert (
        actual.neighbors.tolist()
        == (textbook.distances(CLOUDS[name]) <= 2.5).sum(axis=1).tolist()
    )


@pytest.mark.parametrize("radius", [0, 1, 2.5, 1e12])
@pytest.mark.parametrize("name", CLOUDS)
def test_box_is_pruned_only_if_fully_inside_or_outside_radius(name, radius):
    cloud = np.asarray(CLOUDS[name], float)
    within_radius = textbook.distances(cloud) <= radius
    seen = []
    for members, enclosing, intersecting in Tiling.fit(cloud, 1).sub_boxes(
        cloud, cloud, radius, 3
    ):
        assert within_radius[enclosing][:, members].all()
        assert not np.delete(
            within_radius, np.concatenate([enclosing, intersecting]), axis=0
        )[:, members].any()
        seen += members.tolist()
    assert sorted(seen) == list(range(len(cloud)))


def test_tiles_are_balanced_on_skewed_data(spark):
    rng = np.random.default_rng(0)
    cloud = np.column_stack(
        [rng.geometric(0.8, 20_000), rng.lognormal(0, 3, (20_000, 2))]
    )
    tile_sizes = np.bincount(Tiling.of(as_points(spark, cloud), 700).locate(cloud))
    assert len(tile_sizes) >= 32 and tile_sizes.max() < 1.5 * tile_sizes.mean()
