"""Summarize points as a bounded number of cells, each with a weight and a centroid.

Unlike a sample, the summary preserves distant outliers, which strongly influence squared-error clustering. Unlike a
grid, it is adaptive: each pass splits the cells with the highest sum of squared errors (SSE) at their means. Dense
regions are therefore resolved no matter how far away the other points are.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillwise.functions.arrays import sizes_to_offsets, to_matrix
from tillwise.operators.points import Shards

SUMMARY_CELLS = 4096

# Maximum number of axes to split a cell on at once. Each needs at least a quarter of the cell's largest per-axis SSE.
_MAX_CUT_AXES = 3
# Each pass splits only cells with at least this fraction of the largest cell SSE.
_MIN_SCATTER_FRACTION = 1 / 256

# Indices into the first dimension of a moments array, whose shape is (statistic, cell, axis).
_COUNT, _MEAN, _SCATTER, _LOW, _HIGH = range(5)


@dataclass(frozen=True)
class _Tree:
    """Stores each node's split axes, thresholds (infinity if unused) and first child index (0 for a leaf)."""

    axes: np.ndarray
    cuts: np.ndarray
    first_child: np.ndarray

    def locate(self, coords: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(coords), np.int64)
        rows = np.arange(len(coords))
        while len(rows := rows[self.first_child[nodes[rows]] > 0]):
            parents = nodes[rows]
            is_above = coords[rows[:, None], self.axes[parents]] > self.cuts[parents]
            nodes[rows] = self.first_child[parents] + is_above @ (
                1 << np.arange(self.axes.shape[1])
            )
        return nodes

    def cut(self, leaves: np.ndarray, axes: np.ndarray, splits: np.ndarray) -> "_Tree":
        offsets = sizes_to_offsets(_count_children(splits))
        padding = ((0, offsets[-1]), (0, 0))
        tree = _Tree(
            np.pad(self.axes, padding),
            np.pad(self.cuts, padding),
            np.pad(self.first_child, padding[0]),
        )
        tree.axes[leaves], tree.cuts[leaves], tree.first_child[leaves] = (
            axes,
            splits,
            len(self.cuts) + offsets[:-1],
        )
        return tree


@dataclass(frozen=True)
class CellSummary:
    cells: np.ndarray
    means: np.ndarray
    weights: np.ndarray
    _tree: _Tree

    @classmethod
    def of(
        cls,
        shards: Shards,
        dimensions: int,
        max_cells: int = SUMMARY_CELLS,
        at_least: int = 1,
    ) -> "CellSummary":
        """Summarize non-empty shards in up to roughly ``max_cells`` cells.

        ``at_least`` is the minimum number of cells, unless there are fewer distinct points.
        """
        num_axes = min(dimensions, _MAX_CUT_AXES)
        tree = _Tree(
            np.zeros((1, num_axes), int), np.zeros((1, num_axes)), np.zeros(1, int)
        )
        first_new = 0
        cells = np.zeros(0, int)
        moments = np.zeros((5, 0, dimensions))
        while True:
            new_moments = shards.total(
                partial(_compute_moments, tree, first_new), combine=_merge_moments
            )
            non_empty = np.flatnonzero(new_moments[_COUNT, :, 0])
            cells = np.append(cells, first_new + non_empty)
            moments = np.hstack([moments, new_moments[:, non_empty]])
            sse = np.where(
                moments[_HIGH] > moments[_LOW],
                np.maximum(moments[_SCATTER], np.finfo(float).tiny),
                0,
            )
            if len(cells) >= max(max_cells // 2, at_least) or not sse.any():
                return cls(
                    cells, moments[_MEAN], moments[_COUNT, :, 0].astype(np.int64), tree
                )

            axes, splits = _propose_cuts(moments, sse, num_axes)
            order = np.argsort(-(cell_sse := sse.sum(axis=1)), kind="stable")
            order = order[cell_sse[order] >= _MIN_SCATTER_FRACTION * cell_sse.max()]
            selected = order[
                : max(
                    1,
                    np.searchsorted(
                        np.cumsum(_count_children(splits[order]) - 1),
                        max_cells - len(cells),
                    ),
                )
            ]
            first_new = len(tree.cuts)
            tree = tree.cut(cells[selected], axes[selected], splits[selected])
            cells = np.delete(cells, selected)
            moments = np.delete(moments, selected, axis=1)

    def cell_of_point(self) -> Column:
        tree = self._tree

        def locate_cells(points: pa.Array) -> pa.Array:
            return pa.array(tree.locate(to_matrix(points)))

        return arrow_udf(locate_cells, "bigint")("point").alias("cell")


def _count_children(splits: np.ndarray) -> np.ndarray:
    return 1 << np.isfinite(splits).sum(axis=1)


def _propose_cuts(
    moments: np.ndarray, sse: np.ndarray, num_axes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's highest-SSE axes and split thresholds, kept below the maximum so neither side is empty."""
    axes = np.argsort(-sse, axis=1, kind="stable")[:, :num_axes]
    thresholds = np.minimum(moments[_MEAN], np.nextafter(moments[_HIGH], -np.inf))
    thresholds[4 * sse < sse.max(axis=1, keepdims=True)] = np.inf
    return axes, np.take_along_axis(thresholds, axes, axis=1)


def _compute_moments(tree: _Tree, first: int, chunk: pa.Table) -> np.ndarray:
    """Compute the moments of the chunk's points for each node with index ``first`` or higher."""
    coords = to_matrix(chunk["point"])
    nodes = tree.locate(coords) - first
    order = np.argsort(nodes, kind="stable")[np.count_nonzero(nodes < 0) :]
    coords, (nodes, starts, counts) = coords[order], np.unique(
        nodes[order], return_index=True, return_counts=True
    )
    low = np.minimum.reduceat(coords, starts)
    high = np.maximum.reduceat(coords, starts)
    means = (np.add.reduceat(coords, starts) / counts[:, None]).clip(low, high)
    sse = np.add.reduceat((coords - means.repeat(counts, axis=0)) ** 2, starts)

    moments = np.zeros((5, len(tree.cuts) - first, coords.shape[1]))
    moments[_LOW], moments[_HIGH] = np.inf, -np.inf
    moments[:, nodes] = np.broadcast_arrays(counts[:, None], means, sse, low, high)
    return moments


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the moments of two point sets without catastrophic cancellation (Chan, Golub and LeVeque, 1983)."""
    count = left[_COUNT] + right[_COUNT]
    delta = right[_MEAN] - left[_MEAN]
    right_fraction = right[_COUNT] / np.maximum(count, 1)
    sse = left[_SCATTER] + right[_SCATTER] + delta**2 * left[_COUNT] * right_fraction
    low = np.minimum(left[_LOW], right[_LOW])
    high = np.maximum(left[_HIGH], right[_HIGH])
    return np.array([count, left[_MEAN] + delta * right_fraction, sse, low, high])
