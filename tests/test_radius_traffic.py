"""Test the shuffle volume of radius counts and check that each pair is counted exactly once."""

import numpy as np
import pytest

from tests import textbook
from tests.helpers import as_points, assert_same_rows, to_sorted_pandas
from tillwise import runtime
from tillwise.operators import neighbors
from tillwise.operators.points import Points
from tillwise.operators.tiling import visit_tiles
from tillwise.runtime import create_local_dataframe


@pytest.fixture
def shipped(monkeypatch) -> list:
    """Record the query rows routed by each radius count, with their source tile in the ``home`` column."""
    routed_dfs = []

    def spy_visit_tiles(query_df, reference_df, *args):
        routed_dfs.append(
            query_df.join(reference_df.selectExpr("id", "tile AS home"), "id")
        )
        return visit_tiles(query_df, reference_df, *args)

    monkeypatch.setattr(neighbors, "visit_tiles", spy_visit_tiles)
    return routed_dfs


def test_rows_are_shuffled_in_one_direction_per_tile_pair(spark, shipped):
    cloud = np.random.default_rng(0).normal(size=(800, 4))
    neighbors.radius_counts(as_points(spark, cloud), 2.5, tile_rows=50)
    routes = {
        tuple(row)
        for row in shipped[0].where("home != tile").select("home", "tile").collect()
    }
    assert routes and not routes & {(target, source) for source, target in routes}


def test_tile_count_only_doubles_with_4x_points(spark, shipped, monkeypatch):
    monkeypatch.setattr(runtime, "parallelism", lambda _: 1)
    for num_points in (33_000, 132_000):
        neighbors.radius_counts(
            Points(
                spark.range(num_points).selectExpr("id", "array(sqrt(id)) AS point"),
                num_points,
                1,
            )
        )
    num_tiles_small, num_tiles_large = (
        routed_df.select("home").distinct().count() for routed_df in shipped
    )
    assert num_tiles_large == 2 * num_tiles_small


@pytest.mark.parametrize("radius", [0, 0.3, 0.9, 5])
def test_duplicates_are_counted_on_both_query_and_reference_sides(spark, radius):
    rng = np.random.default_rng(1)
    cloud = np.repeat(rng.random((600, 2)), [300, *rng.integers(1, 4, 599)], axis=0)
    actual = to_sorted_pandas(
        neighbors.radius_counts(
            as_points(spark, cloud), radius, tile_rows=20, max_visitors=90, box_rows=5
        )
    )
    assert (
        actual.neighbors.tolist()
        == (textbook.distances(cloud) <= radius).sum(axis=1).tolist()
    )


def test_points_with_null_or_duplicate_ids_count_as_neighbors(spark):
    rows = [(1, [0.0]), (1, [0.0]), (None, [0.5]), (2, [1.0]), (3, [1.5]), (3, [9.0])]
    points = Points(
        create_local_dataframe(spark, rows, "id bigint, point array<double>"),
        len(rows),
        1,
    )
    assert_same_rows(
        neighbors.radius_counts(points).collect(),
        [(1, 3), (1, 3), (None, None), (2, 3), (3, 3), (3, 3)],
    )
