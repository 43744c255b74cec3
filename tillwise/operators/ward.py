"""Distributed construction of the exact Ward linkage tree, with flat cuts and dendrogram levels.

Reciprocal nearest neighbors merge in the exact tree regardless of merge order (Murtagh, 1983).
Each tile therefore merges such pairs independently, provided no cluster outside the tile can be nearer to either.
The remaining clusters are repartitioned along different axes until they fit in a single tile.

A cluster is identified by its lowest id. The *cost* of a merge is its squared height: for clusters of sizes a and b,
``2ab / (a + b)`` times the squared distance between their centroids. Ties are broken by lowest id.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    isnull,
    lit,
    row_number,
)

from tillwise import defaults
from tillwise.functions.arrays import (
    make_partition_mapper,
    extend_schema,
    top_k_indices_per_group,
    to_matrix,
    to_vector,
    with_columns,
)
from tillwise.functions.geometry import (
    DistancePrefilter,
    paired_squared_distances,
    nonzero_indices,
)
from tillwise.operators.components import (
    connected_components,
    local_connected_components,
)
from tillwise.operators.ordering import add_row_numbers
from tillwise.operators.points import Points
from tillwise.operators.summary import SUMMARY_CELLS, CellSummary
from tillwise.operators.tiling import Tiling, repartition_by_tile, tiling_sample
from tillwise.runtime import checkpoint, checkpoint_and_count, create_local_dataframe

TILE_ROWS = 8192

# Tile capacity doubles, up to a limit, after a pass that merges less than this fraction of the clusters.
_MIN_PROGRESS = 0.1
_MAX_TILE_GROWTH = 16
_MAX_PASSES = 500
_MIN_TILES = 4

# A tile's halo holds the outside clusters whose merge cost may be below this multiple of the tile's median cost.
_HALO_FACTOR = 4

# Sentinel in the threat column that marks a tile's local clusters and sorts them before all halo clusters.
_LOCAL_MARKER = -1.0

# Each row is an active cluster or, if left_id is set, a cluster's state when it was merged into left_id.
_MERGE_RESULT_SCHEMA = "id bigint, weight bigint, point array<double>, cost double, left_id bigint, left_size bigint"
_LEVEL_SCHEMA = "right_id bigint, left_id bigint, depth int, height double, customers bigint, group_id bigint"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WardTree:
    """Ward linkage tree of ``points``. ``merges`` covers only ``leaves``, the deduplicated points."""

    points: Points
    leaves: Points
    merges: DataFrame

    @classmethod
    def build(cls, points: Points, tile_rows: int = TILE_ROWS) -> "WardTree":
        leaves = points.distinct()
        clusters = replace(
            leaves, rows=leaves.rows.selectExpr("id", "weight", "point", "0D AS cost")
        )
        pass_results = [
            create_local_dataframe(points.rows.sparkSession, [], _MERGE_RESULT_SCHEMA)
        ]
        capacity = tile_rows
        while clusters.count > 1:
            if len(pass_results) > _MAX_PASSES:
                raise RuntimeError(
                    f"{clusters.count} clusters are left after {_MAX_PASSES} passes; raise tile_rows."
                )
            result, num_remaining = checkpoint_and_count(
                _run_merge_pass(clusters, capacity, len(pass_results)),
                isnull("left_id"),
            )
            if num_remaining > (1 - _MIN_PROGRESS) * clusters.count:
                capacity = min(2 * capacity, _MAX_TILE_GROWTH * tile_rows)
            _log.info(
                "Ward pass %d leaves %d of %d clusters",
                len(pass_results),
                num_remaining,
                clusters.count,
            )
            pass_results.append(result)
            clusters = Points(
                result.filter("left_id IS NULL").drop("left_id", "left_size"),
                num_remaining,
                points.dimensions,
            )
        merged = reduce(DataFrame.union, pass_results).filter("left_id IS NOT NULL")
        columns = (
            "id AS right_id",
            "left_id",
            "sqrt(cost) AS height",
            "left_size + weight AS customers",
            "left_size",
        )
        return cls(points, leaves, merged.selectExpr(*columns))

    def linkage(self) -> DataFrame:
        """Return all n - 1 merges of the n points, including merges of duplicate points at height 0."""
        return self.merges.unionByName(self._copy_merges()).drop("left_size")

    def segments(self, k: int = defaults.SEGMENTS) -> DataFrame:
        """Label each ``id`` at the lowest cut with at most ``k`` clusters, numbered from 1 in order of lowest id."""
        top_merges = self.merges.orderBy(desc("height")).limit(k).collect()
        cut_height = top_merges[-1].height if len(top_merges) == k else 0.0
        cluster_ids = sorted(
            {
                cluster_id
                for merge in top_merges
                if merge.height > cut_height
                for cluster_id in (merge.left_id, merge.right_id)
            }
        )
        if not cluster_ids:
            return self.points.rows.select("id", lit(1).alias("cluster"))
        components = connected_components(
            self.merges.filter(col("height") <= cut_height).select(
                "right_id", "left_id"
            )
        )
        label = array_position(
            lit(cluster_ids).cast("array<bigint>"), coalesce("component", "id")
        ).cast("int")
        leaves = self.leaves.rows.join(components.toDF("id", "component"), "id", "left")
        return self.points.share(
            leaves.select("point", label.alias("cluster")), self.leaves
        )

    def top_levels(
        self,
        depth: int = defaults.DENDROGRAM_DEPTH,
        group_height: float = defaults.DENDROGRAM_GROUP_HEIGHT,
    ) -> DataFrame:
        """Return merges down to ``depth``, with the ``group_id`` of their topmost ancestor below ``group_height``."""
        # Merges of duplicate points require a sort, so add them only if the traversal reaches one.
        merges = checkpoint(self.merges)
        includes_duplicates = False
        rows = []
        # Maps each (cluster id, size) to the group id inherited from its parent.
        frontier = {
            (self.leaves.rows.agg(F.min("id")).first()[0], self.points.count): None
        }
        for level in range(depth + 1):
            frontier = {
                cluster: group_id
                for cluster, group_id in frontier.items()
                if cluster[1] > 1
            }
            if not frontier:
                break
            predicate = " OR ".join(
                f"(left_id = {cluster_id} AND customers = {size})"
                for cluster_id, size in frontier
            )
            level_merges = merges.filter(predicate).collect()
            if len(level_merges) < len(frontier) and not includes_duplicates:
                merges = merges.unionByName(checkpoint(self._copy_merges()))
                includes_duplicates = True
                level_merges = merges.filter(predicate).collect()
            children = {}
            for right_id, left_id, height, customers, left_size in level_merges:
                group_id = frontier[left_id, customers]
                group_id = (
                    left_id if group_id is None and height < group_height else group_id
                )
                rows.append((right_id, left_id, level, height, customers, group_id))
                children |= {
                    (left_id, left_size): group_id,
                    (right_id, customers - left_size): group_id,
                }
            frontier = children
        return create_local_dataframe(merges.sparkSession, rows, _LEVEL_SCHEMA)

    def _copy_merges(self) -> DataFrame:
        """Return the zero-height merges that add duplicate points, one at a time, to the copy with the lowest id."""
        duplicated_leaves = self.leaves.rows.filter("weight > 1").selectExpr(
            "point", "id AS left_id"
        )
        duplicates = (
            self.points.share(duplicated_leaves, self.leaves)
            .filter("id != left_id")
            .withColumnRenamed("id", "right_id")
        )
        numbered = add_row_numbers(
            duplicates, ["right_id"], "left_size", by=["left_id"]
        )
        return numbered.selectExpr(
            "right_id",
            "left_id",
            "0D AS height",
            "left_size + 1 AS customers",
            "left_size",
        )


def nested_segments(
    points: Points, ks: Sequence[int] = (2, 3, 4), max_cells: int = SUMMARY_CELLS
) -> DataFrame:
    """Approximate Ward cuts in linear time by clustering summary cells. Return 1-based ``cluster_<k>`` labels."""
    label_columns = [f"cluster_{k}" for k in ks]
    if points.count == 0:
        return points.rows.select("id", *[lit(1).alias(name) for name in label_columns])
    summary = CellSummary.of(
        points.sharded(), points.dimensions, max_cells, at_least=max(ks)
    )
    num_cells = len(summary.cells)
    result = _merge_reciprocal_neighbors(
        np.arange(num_cells),
        summary.weights,
        summary.means,
        num_cells,
        lambda *_: np.inf,
    )
    merges = result.drop_null().sort_by([("cost", "descending")])
    right = to_vector(merges["id"])
    left = to_vector(merges["left_id"])
    cuts = [
        np.unique(
            local_connected_components(num_cells, right[k - 1 :], left[k - 1 :]),
            return_inverse=True,
        )[1]
        + 1
        for k in ks
    ]
    schema = ", ".join(["cell bigint", *(f"{name} int" for name in label_columns)])
    labels = create_local_dataframe(
        points.rows.sparkSession, zip(summary.cells, *cuts), schema
    )
    return (
        points.rows.select("id", summary.cell_of_point())
        .join(broadcast(labels), "cell")
        .drop("cell")
    )


def _run_merge_pass(clusters: Points, capacity: int, seed: int) -> DataFrame:
    """Partition the clusters into tiles along random axes and apply every merge that can be verified within a tile.

    Each tile also receives a *halo*: outside clusters whose ``threat`` (twice their size times their squared
    distance to the tile) is below the tile's threshold. Halo clusters never merge in that tile, but let it rule out
    cheaper merges with small clusters in neighboring tiles.
    """
    num_tiles = (
        1
        if clusters.count <= capacity
        else max(_MIN_TILES, -(-clusters.count // capacity))
    )
    sample = tiling_sample(clusters, num_tiles, seed)
    axes = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(clusters.dimensions,) * 2)
    ).Q
    tiling = Tiling.fit(to_matrix(sample["point"]), num_tiles, axes)
    sample_costs = pa.table(
        {"tile": tiling.locate(to_matrix(sample["point"])), "cost": sample["cost"]}
    )
    tile_stats = sample_costs.group_by("tile").aggregate(
        [("cost", "approximate_median")]
    )
    medians = to_vector(tile_stats["cost_approximate_median"])
    halo_thresholds = tiling.roll_up(
        to_vector(tile_stats["tile"]), medians * _HALO_FACTOR, np.maximum, 0
    )
    row_limit = 2 * max(capacity, clusters.count // tiling.size)

    def route_to_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coords = to_matrix(batch["point"])
        sizes = to_vector(batch["weight"])
        home_tiles = tiling.locate(coords)
        yield with_columns(
            batch, tile=home_tiles, threat=np.full(len(coords), _LOCAL_MARKER)
        )

        def is_in_halo(
            rows: np.ndarray, nodes: np.ndarray, distances: np.ndarray
        ) -> np.ndarray:
            return 2 * sizes[rows] * distances**2 < halo_thresholds[nodes]

        for rows, neighbor_tiles, distances in tiling.reach(
            coords, is_in_halo, skip=home_tiles
        ):
            yield with_columns(
                batch.take(rows),
                tile=neighbor_tiles,
                threat=2 * sizes[rows] * distances**2,
            )

    def merge_within_tile(key: tuple, rows: pa.Table) -> pa.Table:
        tile = key[0].as_py()
        rows = rows.sort_by("threat")
        halo_costs = to_vector(rows["threat"])
        # If the row limit truncated the halo, lower the threshold to the cost of the last halo cluster retained.
        halo_threshold = (
            halo_thresholds[tiling.size + tile]
            if len(halo_costs) < row_limit
            else max(halo_costs[-1], 0)
        )

        def external_cost_bound(coords: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            """Return a lower bound on the cost of merging with any cluster outside the tile and its halo.

            The worst case is either a very large cluster or a single point.
            """
            boundary_distance = tiling.depth_inside(coords, tile)
            return 2 * np.minimum(
                sizes * boundary_distance**2,
                (boundary_distance + np.sqrt(halo_threshold / 2)) ** 2
                / (1 / sizes + 1),
            )

        ids = to_vector(rows["id"])
        sizes = to_vector(rows["weight"])
        centroids = to_matrix(rows["point"])
        return _merge_reciprocal_neighbors(
            ids,
            sizes,
            centroids,
            np.count_nonzero(halo_costs == _LOCAL_MARKER),
            external_cost_bound,
        )

    routed = clusters.rows.mapInArrow(
        make_partition_mapper(route_to_tiles),
        extend_schema(clusters.rows, "tile int, threat double"),
    )
    rank_in_tile = row_number().over(Window.partitionBy("tile").orderBy("threat"))
    capped = (
        repartition_by_tile(routed, tiling.size, clusters.count)
        .withColumn("arrival", rank_in_tile)
        .filter((col("threat") == _LOCAL_MARKER) | (col("arrival") <= row_limit))
    )
    return capped.groupBy("tile").applyInArrow(merge_within_tile, _MERGE_RESULT_SCHEMA)


def _merge_reciprocal_neighbors(
    ids: np.ndarray,
    sizes: np.ndarray,
    centroids: np.ndarray,
    num_local: int,
    external_cost_bound: Callable[[np.ndarray, np.ndarray], np.ndarray | float],
) -> pa.Table:
    """Merge reciprocal nearest neighbors among the first ``num_local`` clusters until no merge can be verified."""
    sizes = sizes.copy()
    centroids = centroids.copy()
    num_clusters = len(ids)
    is_active = np.ones(num_clusters, bool)
    left_size = np.zeros(num_clusters, np.int64)
    # A local cluster's cached nearest neighbor stays valid until either of the two merges.
    nearest = np.arange(num_clusters)
    cost = np.zeros(num_clusters)
    local = stale = np.arange(num_local)
    while len(stale) and is_active.sum() > 1:
        nearest[stale], cost[stale] = _find_nearest_clusters(
            stale, np.flatnonzero(is_active), ids, sizes, centroids
        )
        is_verified = np.zeros(num_clusters, bool)
        is_verified[local] = cost[local] < external_cost_bound(
            centroids[local], sizes[local]
        )
        neighbors = nearest[local]
        left = local[
            is_verified[local]
            & is_verified[neighbors]
            & (nearest[neighbors] == local)
            & (ids[local] < ids[neighbors])
        ]
        right = nearest[left]
        left_size[right], is_active[right] = sizes[left], False
        sizes[left] += sizes[right]
        centroids[left] += (centroids[right] - centroids[left]) * (
            sizes[right] / sizes[left]
        )[:, None]
        local = local[is_active[local]]
        stale = local[np.isin(nearest[local], [left, right])]
        if not len(left) and num_local == num_clusters and is_verified[local].all():
            # Only rounding in a three-way tie can leave the cache without a reciprocal pair, so recompute it.
            stale = local
    merge_columns = {
        "left_id": np.ma.array(ids[nearest], mask=is_active),
        "left_size": np.ma.array(left_size, mask=is_active),
    }
    return with_columns(
        pa.table({"id": ids}), weight=sizes, point=centroids, cost=cost, **merge_columns
    ).slice(0, num_local)


def _find_nearest_clusters(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    sizes: np.ndarray,
    centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query cluster's lowest-cost neighbor and the merge cost. ``candidates`` must include ``queries``."""
    prefilter = DistancePrefilter(centroids[candidates])
    inv_sizes = 1 / sizes
    self_positions = np.searchsorted(candidates, queries)
    query_inv_sizes = inv_sizes[queries]
    candidate_inv_sizes = inv_sizes[candidates]
    tolerance = prefilter.slack(centroids[queries], 0) * sizes[queries]
    candidate_pairs = []
    for block_rows, block in prefilter.blocks(centroids[queries]):
        block /= query_inv_sizes[block_rows, None] + candidate_inv_sizes
        block[np.arange(len(block)), self_positions[block_rows]] = np.inf
        limit = np.abs(block.min(axis=1)) * (1 + 1e-12) + tolerance[block_rows]
        rows, columns = nonzero_indices(block <= limit[:, None])
        candidate_pairs.append((queries[block_rows][rows], candidates[columns]))
    query_idx, candidate_idx = map(np.concatenate, zip(*candidate_pairs))
    costs = (
        2
        * paired_squared_distances(centroids[query_idx], centroids[candidate_idx])
        / (inv_sizes[query_idx] + inv_sizes[candidate_idx])
    )
    best = top_k_indices_per_group(query_idx, [costs, ids[candidate_idx]])
    return candidate_idx[best], costs[best]
