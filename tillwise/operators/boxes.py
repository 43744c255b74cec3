"""A bounding-box index over one tile's points, used to prune candidates outside a query's search radius."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillwise.functions.arrays import group_indices_by_value
from tillwise.operators.tiling import Tiling

# Tolerance applied to every search radius, well above the rounding error from rotating a point.
_MARGIN = 1e-10


@dataclass(frozen=True)
class Boxes:
    """A tiling with tight bounding boxes around the indexed points, and the indices of the points in each box."""

    tiling: Tiling
    members: list[np.ndarray]

    @classmethod
    def of(cls, points: np.ndarray, box_rows: int) -> "Boxes":
        tiling = Tiling.fit(points, -(-len(points) // box_rows))
        members = group_indices_by_value(tiling.locate(points), tiling.size)
        rotated = tiling.turn(points)
        nonempty = np.flatnonzero([len(point_idx) for point_idx in members])
        low = tiling.roll_up(
            nonempty,
            np.array([rotated[members[box]].min(axis=0) for box in nonempty]),
            np.minimum,
            np.inf,
        )
        high = tiling.roll_up(
            nonempty,
            np.array([rotated[members[box]].max(axis=0) for box in nonempty]),
            np.maximum,
            -np.inf,
        )
        return cls(replace(tiling, low=low, high=high), members)

    def order(self, queries: np.ndarray) -> np.ndarray:
        """Return the indices that sort the queries by box."""
        return np.argsort(self.tiling.locate(queries), kind="stable")

    def around(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, query indices) for each box that at least one query is assigned to."""
        queries_by_box = group_indices_by_value(
            self.tiling.locate(queries), self.tiling.size
        )
        return (
            (members, query_idx)
            for members, query_idx in zip(self.members, queries_by_box)
            if len(query_idx)
        )

    def within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (point indices, query indices) for each box that may lie within those queries' ``radii``."""
        rotated = np.ascontiguousarray(self.tiling.turn(queries).T)
        num_boxes = self.tiling.size
        squared_radii = (
            radii + _MARGIN * (1 + radii + np.abs(rotated).max(axis=0))
        ) ** 2
        stack = [(1, np.arange(len(queries)), rotated)]
        while stack:
            node, query_idx, coords = stack.pop()
            deltas = coords.clip(
                self.tiling.low[node, :, None], self.tiling.high[node, :, None]
            )
            deltas -= coords
            in_range = np.flatnonzero(
                np.einsum("ij,ij->j", deltas, deltas) <= squared_radii[query_idx]
            )
            if len(in_range) and node < num_boxes:
                query_idx = query_idx[in_range]
                coords = coords.take(in_range, axis=1)
                stack += [
                    (2 * node, query_idx, coords),
                    (2 * node + 1, query_idx, coords),
                ]
            elif len(in_range) and len(self.members[node - num_boxes]):
                yield self.members[node - num_boxes], query_idx[in_range]
