"""Balanced spatial partitioning that turns distance joins into equi-joins.

A k-d tree splits space recursively at the medians of a bounded sample, so tiles hold similar numbers of points
regardless of density. Each *reference* point belongs to one tile, and each *query* point is routed to every tile
that may contain a match. The sample only affects load balancing: results are exact for any tiling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, expr
from pyspark.sql.types import StructType

from tillwise.functions.arrays import (
    group_indices_by_value,
    chunk_slices,
    to_matrix,
    to_vector,
)
from tillwise.functions.vectors import dot
from tillwise.operators.points import Points
from tillwise.operators.sampling import hash_uniform
from tillwise.runtime import checkpoint, create_local_dataframe, compute_num_tasks

# Caps the tiling at a few megabytes and its sample at two million points. Past this limit, tiles get larger instead.
MAX_TILES = 2**16
MAX_TILE_QUERIES = 500_000

_MIN_TILE_ROWS = 128
_SAMPLE_PER_TILE = 128
_MAX_SAMPLE = 2**21
_TASK_ROWS = 1_000_000

# Tolerance applied to every distance bound, well above the rounding error of rotating a point.
_MARGIN = 1e-11

# Limits the number of (point, tile) pairs held in memory at once during routing.
_ROUTED_PAIRS = 2**16

# Query points are tested against bounding boxes in batches that fit in the CPU cache.
_QUERY_BATCH_ROWS = 2**13

RoutePredicate = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def tile_count(points: Points, rows_per_tile: int) -> int:
    """Return a tile count that uses all cores and keeps tiles to roughly ``rows_per_tile`` points or fewer."""
    return compute_num_tasks(
        points.rows.sparkSession, points.count, _MIN_TILE_ROWS, rows_per_tile
    )


def tiling_sample(points: Points, num_tiles: int, seed: int = 0) -> pa.Table:
    """Sample non-empty ``points``. The target sample size depends only on the number of tiles."""
    size = min(_SAMPLE_PER_TILE * num_tiles, _MAX_SAMPLE)
    return (
        points.rows.filter(hash_uniform("id", seed=seed) < size / points.count)
        .toArrow()
        .sort_by("id")
    )


@dataclass(frozen=True)
class Tiling:
    """A complete k-d tree of bounding boxes in rotated coordinates. Node ``n`` has children ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    split_axis: np.ndarray
    split_at: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, points: Points, rows_per_tile: int) -> "Tiling":
        num_tiles = tile_count(points, rows_per_tile)
        return cls.fit(to_matrix(tiling_sample(points, num_tiles)["point"]), num_tiles)

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_tiles: int, axes: np.ndarray | None = None
    ) -> "Tiling":
        """Build the tree by splitting along the orthonormal ``axes``, by default the sample's principal axes."""
        size = min(1 << (num_tiles - 1).bit_length(), MAX_TILES)
        dimensions = sample.shape[1]
        if axes is None:
            centered = sample - sample.mean(axis=0)
            axes = np.linalg.eigh(centered.T @ centered).eigenvectors
        split_axis = np.zeros(size, int)
        split_at = np.zeros(size)
        low = np.full((2 * size, dimensions), -np.inf)
        high = np.full((2 * size, dimensions), np.inf)
        points_by_node = {1: sample @ axes}
        for node in range(1, size):
            node_points = points_by_node.pop(node)
            if count := len(node_points):
                # The axis with the widest 30th-70th percentile range leaves the fewest points near the split.
                ordered = np.sort(node_points, axis=0)
                split_axis[node] = np.argmax(
                    ordered[count * 7 // 10] - ordered[count * 3 // 10]
                )
                split_at[node] = ordered[
                    [max(count // 2 - 1, 0), count // 2], split_axis[node]
                ].mean()
            axis = split_axis[node]
            left = 2 * node
            right = 2 * node + 1
            split_at[node] = np.clip(split_at[node], low[node, axis], high[node, axis])
            low[[left, right]], high[[left, right]] = low[node], high[node]
            high[left, axis] = low[right, axis] = split_at[node]
            is_right = node_points[:, axis] >= split_at[node]
            points_by_node[left], points_by_node[right] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, split_axis, split_at, low, high)

    @property
    def size(self) -> int:
        return len(self.split_at)

    def with_tile(self, df: DataFrame) -> DataFrame:
        """Add a ``tile`` column with the ID of the tile containing each point."""
        tile_udf = arrow_udf(
            lambda points: pa.array(self.locate(to_matrix(points))), "int"
        )
        return df.withColumn("tile", tile_udf("point"))

    def tightened(self, references: DataFrame) -> tuple["Tiling", np.ndarray]:
        """Return the tiling with bounding boxes shrunk to fit the reference points, and each node's total weight."""
        rotated = [dot(axis) for axis in self.axes.T]
        boxes = references.groupBy("tile").agg(
            array(*map(F.min, rotated)).alias("low"),
            array(*map(F.max, rotated)).alias("high"),
            F.sum("weight").alias("weight"),
        )
        tile_stats = boxes.toArrow()
        tiles = to_vector(tile_stats["tile"])
        low = self.roll_up(tiles, to_matrix(tile_stats["low"]), np.minimum, np.inf)
        high = self.roll_up(tiles, to_matrix(tile_stats["high"]), np.maximum, -np.inf)
        return replace(self, low=low, high=high), self.roll_up(
            tiles, to_vector(tile_stats["weight"]), np.add, 0
        )

    def roll_up(
        self,
        tiles: np.ndarray,
        values: np.ndarray,
        combine: np.ufunc,
        fill_value: float,
    ) -> np.ndarray:
        """Aggregate per-tile values bottom-up into one value per node."""
        nodes = np.full((2 * self.size, *values.shape[1:]), fill_value, values.dtype)
        nodes[self.size + tiles] = values
        width = self.size
        while width > 1:
            nodes[width // 2 : width] = combine(
                nodes[width : 2 * width : 2], nodes[width + 1 : 2 * width : 2]
            )
            width //= 2
        return nodes

    def turn(self, points: np.ndarray) -> np.ndarray:
        """Rotate the points into the tiling's coordinate system."""
        # Avoid matrix multiplication, whose rounding can depend on which batch a point is in.
        rotated = np.empty((len(points), len(self.axes)))
        for batch in chunk_slices(len(points), _QUERY_BATCH_ROWS):
            rotated[batch] = sum(
                points[batch, axis, None] * self.axes[axis]
                for axis in range(len(self.axes))
            )
        return rotated

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the tile containing each point."""
        rotated = self.turn(points)
        rows = np.arange(len(points))
        nodes = np.ones(len(points), np.int32)
        for _ in range(self.size.bit_length() - 1):
            nodes = 2 * nodes + (
                rotated[rows, self.split_axis[nodes]] >= self.split_at[nodes]
            )
        return nodes - self.size

    def depth_inside(self, points: np.ndarray, tile: int) -> np.ndarray:
        """Return a lower bound on each point's distance to any point outside the tile."""
        rotated = self.turn(points)
        node = self.size + tile
        boundary_dists = np.minimum(
            rotated - self.low[node], self.high[node] - rotated
        ).min(axis=1)
        return np.maximum(boundary_dists - _margin(rotated), 0)

    def farthest(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each point's distance to any point in its node's bounding box."""
        rotated = self.turn(points)
        far_offsets = np.maximum(
            np.abs(rotated - self.low[nodes]), np.abs(self.high[nodes] - rotated)
        )
        return np.linalg.norm(far_offsets, axis=1) + _margin(rotated)

    def covers(self, nodes: np.ndarray, tiles: np.ndarray) -> np.ndarray:
        """Return whether each tile is in its node's subtree. All nodes must be at the same depth."""
        return (tiles + self.size) >> (
            self.size.bit_length() - int(nodes[0]).bit_length()
        ) == nodes

    def reach(
        self,
        points: np.ndarray,
        predicate: RoutePredicate,
        skip: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Route points to tiles, yielding batches of (row index, tile, lower bound on the distance to the tile).

        ``predicate(rows, nodes, min_dists)`` selects which points descend into which nodes. ``skip`` gives one tile
        to exclude per point.
        """
        rotated = self.turn(points)
        margin = _margin(rotated)
        all_rows = np.arange(len(points))
        roots = np.ones(len(points), np.int32)
        stack = [
            (all_rows[batch], roots[batch])
            for batch in chunk_slices(len(points), _ROUTED_PAIRS)
        ]
        while stack:
            rows, nodes = stack.pop()
            min_dists = np.maximum(self._gaps(rotated, rows, nodes) - margin[rows], 0)
            mask = predicate(rows, nodes, min_dists)
            if skip is not None:
                mask &= nodes != skip[rows] + self.size
            rows, nodes = rows[mask], nodes[mask]
            if len(rows) and nodes[0] >= self.size:
                yield rows, nodes - self.size, min_dists[mask]
            elif 2 * len(rows) > _ROUTED_PAIRS:
                stack += [(rows, 2 * nodes), (rows, 2 * nodes + 1)]
            elif len(rows):
                stack.append(
                    (np.tile(rows, 2), np.concatenate([2 * nodes, 2 * nodes + 1]))
                )

    def _gaps(
        self, rotated: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each point in ``rotated[rows]`` to its node's bounding box."""
        sq_dists = np.empty(len(rows))
        for batch in chunk_slices(len(rows), _QUERY_BATCH_ROWS):
            coords = rotated.take(rows[batch], axis=0)
            offsets = np.maximum(
                self.low.take(nodes[batch], axis=0) - coords,
                coords - self.high.take(nodes[batch], axis=0),
            )
            np.maximum(offsets, 0, out=offsets)
            sq_dists[batch] = np.einsum("ij,ij->i", offsets, offsets)
        return np.sqrt(sq_dists)

    def sub_boxes(
        self,
        queries: np.ndarray,
        references: np.ndarray,
        radius: float,
        rows_per_box: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Partition one tile's reference points into bounding boxes of roughly ``rows_per_box`` points or fewer.

        Yield three index arrays per box: its reference points, the queries that have the whole box within ``radius``,
        and the remaining queries that may have part of it within ``radius``.
        """
        subtiling = Tiling.fit(
            references, -(-len(references) // rows_per_box), self.axes
        )
        ref_coords = self.turn(references)
        query_coords = np.asfortranarray(self.turn(queries))
        margin = _margin(query_coords)
        inner_radius_sq = np.maximum(radius - margin, 0) ** 2
        outer_radius_sq = (radius + margin) ** 2
        min_sq_dists, max_sq_dists = np.empty((2, len(queries)))
        for ref_rows in filter(
            len, group_indices_by_value(subtiling.locate(references), subtiling.size)
        ):
            low = ref_coords[ref_rows].min(axis=0)
            high = ref_coords[ref_rows].max(axis=0)
            for batch in chunk_slices(len(queries), _QUERY_BATCH_ROWS):
                below = low - query_coords[batch]
                above = query_coords[batch] - high
                far_offsets = np.minimum(below, above)
                near_offsets = np.maximum(below, above).clip(min=0)
                max_sq_dists[batch] = np.einsum("ij,ij->i", far_offsets, far_offsets)
                min_sq_dists[batch] = np.einsum("ij,ij->i", near_offsets, near_offsets)
            encloses = max_sq_dists < inner_radius_sq
            yield ref_rows, np.flatnonzero(encloses), np.flatnonzero(
                (min_sq_dists <= outer_radius_sq) & ~encloses
            )


def repartition_by_tile(df: DataFrame, num_tiles: int, num_rows: int) -> DataFrame:
    """Distribute tiles evenly across partitions, as they need far more compute than their size in bytes suggests."""
    return df.repartitionById(
        min(num_tiles, compute_num_tasks(df.sparkSession, num_rows, 1, _TASK_ROWS)),
        "tile",
    )


def visit_tiles(
    queries: DataFrame,
    references: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    tiling: Tiling,
    num_queries: int,
    max_tile_queries: int = MAX_TILE_QUERIES,
) -> DataFrame:
    """Cogroup by tile and apply ``func(queries, references)`` wherever both sides are non-empty.

    ``num_queries`` is an upper bound on the queries routed to any one tile. If it exceeds ``max_tile_queries``,
    queries are counted per tile and hot tiles are salted: each replica of a tile handles a share of its queries.
    """
    num_groups, num_rows = tiling.size, num_queries
    if num_queries > max_tile_queries:
        queries = checkpoint(queries)
        tile_counts = sorted(queries.groupBy("tile").count().collect())
        replicas = [-(-count // max_tile_queries) for _, count in tile_counts]
        ranges = zip(
            [tile for tile, _ in tile_counts],
            np.cumsum([0, *replicas]).tolist(),
            replicas,
        )
        salts = broadcast(
            create_local_dataframe(
                queries.sparkSession, ranges, "tile int, first_copy int, copies int"
            )
        )
        hashed_replica = expr("int(first_copy + pmod(xxhash64(id), copies))")
        all_replicas = expr("explode(sequence(first_copy, first_copy + copies - 1))")
        queries = (
            queries.join(salts, "tile")
            .withColumn("tile", hashed_replica)
            .select(*queries.columns)
        )
        references = (
            references.join(salts, "tile")
            .withColumn("tile", all_replicas)
            .select(*references.columns)
        )
        num_groups, num_rows = max(1, sum(replicas)), max(
            num_queries, sum(count for _, count in tile_counts)
        )

    def apply_if_non_empty(query_table: pa.Table, ref_table: pa.Table) -> pa.Table:
        return (
            func(query_table, ref_table)
            if query_table.num_rows and ref_table.num_rows
            else pa.table({})
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    query_df, ref_df = (
        repartition_by_tile(df.toDF(*df.columns), num_groups, num_rows)
        for df in (queries, references)
    )
    return (
        query_df.groupBy("tile")
        .cogroup(ref_df.groupBy("tile"))
        .applyInArrow(apply_if_non_empty, schema)
    )


def _margin(rotated: np.ndarray) -> np.ndarray:
    return _MARGIN * (1 + np.abs(rotated).max(axis=1))
