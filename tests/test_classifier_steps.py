"""Tests that performance optimizations in cross-validated classifiers do not change their results."""

import numpy as np
import pyarrow as pa
import pytest

from tests import textbook
from tests.made_up import make_point_clouds
from tillwise.functions.arrays import with_columns
from tillwise.models import mlp
from tillwise.operators.boxes import Boxes
from tillwise.operators.neighbors import NeighborSearch

CLOUDS = make_point_clouds()


@pytest.mark.parametrize("apart", [None, "fold"])
@pytest.mark.parametrize("name", CLOUDS)
def test_bounding_box_search_within_tile_returns_exact_neighbors(name, apart):
    points = np.asarray(CLOUDS[name], float)
    ids = np.arange(len(points))
    search = NeighborSearch(2, apart=apart, box_rows=2)
    candidates = with_columns(
        pa.table({"id": ids, "fold": ids % 3, "tile": 0 * ids}), point=points
    )
    actual = search._closest(
        with_columns(candidates, bound=search._bounds(candidates, candidates)),
        candidates,
    )
    distances = np.where(
        bool(apart) & (ids[:, None] % 3 == ids % 3), np.inf, textbook.distances(points)
    )
    expected = np.argsort(distances, axis=1, kind="stable")[:, :2]
    assert actual.sort_by("id")["neighbor_id"].to_pylist() == expected.ravel().tolist()


def test_radius_search_prunes_most_bounding_boxes():
    points = np.random.default_rng(0).normal(size=(4096, 3))
    candidate_groups = Boxes.of(points, 32).within(points, np.full(len(points), 0.2))
    assert (
        sum(len(members) * len(nearby) for members, nearby in candidate_groups)
        < len(points) ** 2 / 10
    )


def test_training_networks_jointly_matches_training_them_separately():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 8, 4, 1)
    points = rng.normal(size=(500, 3))
    initial_weights = mlp._initialize_weights(layer_sizes, rng)
    labels = (points[:, 0] > 0).astype(float)
    states = np.tile(
        [initial_weights, 0 * initial_weights, 0 * initial_weights], (3, 1, 1)
    )
    row_orders = [rng.permutation(500)[:num_rows] for num_rows in (301, 400, 500)]
    trained_states = mlp._run_local_epoch(
        layer_sizes, states, points, labels, row_orders, 0.01, 4, 2
    )
    for state, row_order in zip(trained_states, row_orders):
        np.testing.assert_allclose(
            state,
            mlp._run_local_epoch(
                layer_sizes, states[:1], points, labels, [row_order], 0.01, 4, 2
            )[0],
        )
        assert (
            np.mean(
                (
                    mlp._forward_pass(
                        mlp._unpack_layers(layer_sizes, state[0]), points
                    )[-1][:, 0]
                    > 0
                )
                == labels
            )
            > 0.9
        )
