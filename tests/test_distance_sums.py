"""Test the inner loop used to compute exact distance sums."""

import numpy as np
import pyarrow as pa
import pytest

from tests import textbook
from tests.made_up import make_point_clouds
from tillwise.functions import geometry

ANGLES = np.arange(900)
CLOUDS = make_point_clouds() | {
    "circle": np.column_stack([np.cos(ANGLES), np.sin(ANGLES)]),
    "alone": [[1.5, -2.0]],
}


@pytest.fixture
def searched(monkeypatch) -> list[int]:
    """Record the number of point pairs in each matrix product on which ``max`` is called."""
    original_empty, sizes = np.empty, []

    class SpyArray(np.ndarray):
        def max(self, *args, **kwargs):
            sizes.append(self.size)
            return np.asarray(self).max(*args, **kwargs)

    monkeypatch.setattr(
        np,
        "empty",
        lambda *args, **kwargs: original_empty(*args, **kwargs).view(SpyArray),
    )
    return sizes


def test_distance_blocks_are_exact_and_cache_line_aligned():
    points = np.random.default_rng(0).normal(size=(700, 6))
    points[650] = points[3]
    actual = np.full((700, 700), np.nan)
    for rows, columns, block in geometry.DistancePrefilter(points).distances(points):
        actual[rows, columns] = block
    np.testing.assert_allclose(actual, textbook.distances(points), rtol=1e-11, atol=0)
    blocks = [
        next(geometry.DistancePrefilter(points).distances(points))[-1]
        for _ in range(20)
    ]
    assert all(block.ctypes.data % 64 == 0 for block in blocks)


@pytest.mark.parametrize("name", CLOUDS)
def test_farthest_distances_match_brute_force(name):
    cloud = np.asarray(CLOUDS[name], float)
    expected = textbook.distances(cloud)[:, ::2].max(axis=1)
    np.testing.assert_allclose(
        geometry.farthest_distances(cloud, cloud[::2]), expected, rtol=1e-12, atol=0
    )
