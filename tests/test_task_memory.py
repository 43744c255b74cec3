"""Test the memory usage of segmentation tasks."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tillwise.operators.tiling import Tiling


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_routing_points_to_all_tiles_uses_bounded_memory():
    cloud = np.random.default_rng(0).normal(size=(4000, 6))
    tiling = Tiling.fit(cloud, 256)
    route_counts = np.zeros((4000, 256), np.int8)

    def route_points() -> None:
        for rows, tiles, _ in tiling.reach(
            cloud, lambda rows, nodes, distances: distances < np.inf
        ):
            np.add.at(route_counts, (rows, tiles), 1)

    assert measure_peak_memory(route_points) < 20e6 and (route_counts == 1).all()
