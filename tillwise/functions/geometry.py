"""Euclidean distances between the two bounded blocks of points that meet in a task."""

from collections.abc import Iterator

import numpy as np

from tillwise.functions.arrays import chunk_slices

# Distance matrices are produced in pieces of this side squared, which stay in the processor's cache.
TILE_SIZE = 256

_CENTER_POINTS = 64
_CACHE_LINE = 64


def paired_squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between corresponding rows, from coordinate differences; exactly 0 for equal points."""
    return sum(
        (left[..., axis] - right[..., axis]) ** 2 for axis in range(left.shape[-1])
    )


class DistancePrefilter:
    """Squared distances to a fixed set of points, by one matrix product.

    The product is fast but loses a few digits, so it is biased to never exceed the true value. Callers that
    compare distances use it to discard clear misses, and settle the rest with ``squared_gaps``.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        # Digits are lost with distance from the center, and one far outlier would drag a mean away from all others.
        self._center = np.median(points[:: len(points) // _CENTER_POINTS + 1], axis=0)
        self._error = 4 * (points.shape[1] + 4) * np.finfo(float).eps
        shifted = points - self._center
        norms = np.einsum("ij,ij->i", shifted, shifted) * (1 - self._error)
        self._lifted = np.vstack([-2 * shifted.T, np.ones(len(points)), norms])

    def blocks(self, queries: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """For consecutive runs of queries, lower bounds on their squared distances to all points.

        All blocks share one buffer, so each is valid only until the next is asked for.
        """
        lifted = self._lift(queries)
        step = max(8, TILE_SIZE**2 // len(self.points))
        buffer = np.empty((min(step, len(queries)), len(self.points)))
        for run in chunk_slices(len(queries), step):
            yield run, np.matmul(
                lifted[run], self._lifted, out=buffer[: run.stop - run.start]
            )

    def distances(
        self, queries: np.ndarray, upper_half: bool = False
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Square pieces of the unsquared distance matrix, or only those from its diagonal upward.

        The values are accurate enough to be summed, and exactly 0 for equal points. Pieces share one buffer.
        """
        lifted = self._lift(queries)
        buffer = _allocate_aligned(TILE_SIZE**2)
        for columns in chunk_slices(len(self.points), TILE_SIZE):
            points = np.ascontiguousarray(self._lifted[:, columns])
            for rows in chunk_slices(
                columns.stop if upper_half else len(queries), TILE_SIZE
            ):
                piece = buffer[: (rows.stop - rows.start) * points.shape[1]].reshape(
                    -1, points.shape[1]
                )
                if np.matmul(lifted[rows], points, out=piece).min() < 0:
                    np.clip(piece, 0, np.inf, out=piece)
                yield rows, columns, np.sqrt(piece, out=piece)

    def slack(self, queries: np.ndarray, squared: np.ndarray | float) -> np.ndarray:
        """Per query, by how much a lower bound of about ``squared`` may fall short of the true value."""
        shifted = queries - self._center
        return (
            8
            * self._error
            * (np.einsum("ij,ij->i", shifted, shifted) + np.abs(squared))
        )

    def near(
        self, queries: np.ndarray, radius: float
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """For consecutive runs of queries, exactly which points lie at distance ``radius`` or less."""
        slack = self.slack(queries, radius**2).max(initial=0)
        for run, block in self.blocks(queries):
            inside = block <= radius**2 - slack
            possible = block <= radius**2 + slack
            if np.count_nonzero(inside) != np.count_nonzero(possible):
                rows, columns = nonzero_indices(possible & ~inside)
                inside[rows, columns] = (
                    np.sqrt(
                        paired_squared_distances(
                            queries[run][rows], self.points[columns]
                        )
                    )
                    <= radius
                )
            yield run, inside

    def _lift(self, queries: np.ndarray) -> np.ndarray:
        shifted = queries - self._center
        norms = np.einsum("ij,ij->i", shifted, shifted) * (1 - self._error)
        return np.column_stack([shifted, norms, np.ones(len(queries))])


def _allocate_aligned(size: int) -> np.ndarray:
    """A buffer that starts on a cache line, so that no vector instruction has to touch two of them."""
    spare = np.empty(size + _CACHE_LINE)
    return spare[-spare.ctypes.data % _CACHE_LINE // spare.itemsize :][:size]


def farthest_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Each query's distance to the farthest of the points.

    Points are tried from the outside in. By the triangle inequality, a query is settled once its own distance from the
    center and that of the next point add up to no more than it has found.
    """
    center = np.median(points, axis=0)
    own, radii = (
        np.sqrt(paired_squared_distances(side, center)) for side in (queries, points)
    )
    order, found, asking = (
        np.argsort(-radii),
        np.zeros(len(queries)),
        np.arange(len(queries)),
    )
    for run in chunk_slices(len(order), TILE_SIZE):
        is_settled = own[asking] + radii[order[run.start]] <= found[asking]
        if not len(asking := asking[~is_settled]):
            break
        squared = [
            block.max(axis=1, initial=0)
            for _, block in DistancePrefilter(points[order[run]]).blocks(
                queries[asking]
            )
        ]
        found[asking] = np.maximum(found[asking], np.sqrt(np.concatenate(squared)))
    return found


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the true cells; several times faster than ``np.nonzero`` on a sparse matrix."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def distance_matrix(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact distances from each query to a handful of points."""
    return np.sqrt(paired_squared_distances(queries[:, None, :], points[None, :, :]))
