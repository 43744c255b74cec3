"""Exact DBSCAN that avoids enumerating the neighbors of points in dense regions.

The neighbor graph of a dense region is nearly complete, so it is never materialized:

1. A point is core if its grid cell (whose diagonal is the radius) or, failing that, its nearest neighbors have a
   total weight of at least ``min_points``. For a non-core point, that search returns all of its neighbors.
2. Each tile groups its core points into local clusters, called *patches*.
3. Patches that share a grid cell are merged without computing distances.
4. Points are replicated only to nearby tiles that hold a larger patch, which avoids replicating dense regions.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, transform

from tillwise import defaults
from tillwise.functions.arrays import (
    make_partition_mapper,
    extend_schema,
    iter_chunks,
    to_matrix,
    to_vector,
    with_columns,
)
from tillwise.functions.geometry import DistancePrefilter, nonzero_indices
from tillwise.functions.vectors import grid_cell
from tillwise.operators.components import connected_components
from tillwise.operators.neighbors import SEARCH_TILE_ROWS, NeighborSearch
from tillwise.operators.ordering import add_row_numbers
from tillwise.operators.points import Points
from tillwise.operators.skew import spread_join
from tillwise.operators.tiling import Tiling, repartition_by_tile, visit_tiles
from tillwise.runtime import broadcast_if_small, checkpoint, checkpoint_and_count
from tillwise.schemas import NOISE_LABEL

RADIUS_SLACK = 0.1

# With fewer tiles than this, step 3 costs more than the cross-tile comparisons it saves.
_MIN_TILES_FOR_CELLS = 32

_PRESCREEN_ROWS = 200_000
_FRONTIER_ROWS = 64


def dbscan(
    points: Points,
    radius: float = defaults.DBSCAN_RADIUS,
    min_points: int = defaults.DBSCAN_MIN_POINTS,
    tile_rows: int = SEARCH_TILE_ROWS,
) -> DataFrame:
    """Return the ``cluster`` (or ``NOISE_LABEL``) and ``is_core`` flag for each ``id``.

    Clusters are numbered from 0 by minimum core id. A border point joins the lowest-numbered cluster within ``radius``.
    """
    distinct = points.distinct()
    if distinct.count == 0:
        return points.rows.select(
            "id", lit(NOISE_LABEL).alias("cluster"), lit(False).alias("is_core")
        )
    tiling = Tiling.of(distinct, tile_rows)
    tiled, num_queries = checkpoint_and_count(
        _prescreen_core_points(distinct.rows, tiling, radius, min_points),
        col("in_doubt"),
    )

    queries = tiled.filter("in_doubt").select("id", "point", "tile")
    neighbors = NeighborSearch(min_points, radius).join_tiled(
        queries, tiled.drop("in_doubt"), tiling, num_queries
    )
    with_total_weight = neighbors.withColumn(
        "crowd", F.sum("neighbor_weight").over(Window.partitionBy("id"))
    )
    non_core_neighbors = with_total_weight.filter(col("crowd") < min_points).select(
        "id", "neighbor_id"
    )
    non_core_edges = broadcast_if_small(*checkpoint_and_count(non_core_neighbors))

    cores = repartition_by_tile(
        tiled.join(non_core_edges, "id", "left_anti"), tiling.size, distinct.count
    )
    labeled_cores = _label_cores(cores, tiling, radius, distinct.count)
    borders = (
        labeled_cores.selectExpr("id AS neighbor_id", "cluster")
        .join(non_core_edges, "neighbor_id")
        .groupBy("id")
        .agg(F.min("cluster").alias("cluster"))
        .join(distinct.rows, "id")
        .selectExpr("point", "cluster", "false AS is_core")
    )
    point_labels = labeled_cores.selectExpr(
        "point", "cluster", "true AS is_core"
    ).union(borders)
    return points.share(point_labels, distinct).fillna(
        {"cluster": NOISE_LABEL, "is_core": False}
    )


def approx_dbscan(
    points: Points,
    radius: float = defaults.DBSCAN_RADIUS,
    min_points: int = defaults.DBSCAN_MIN_POINTS,
    slack: float = RADIUS_SLACK,
) -> DataFrame:
    """Return a clustering that lies between the exact results at ``radius`` and at ``radius * (1 + slack)``.

    Points are snapped to the cell centers of a fine grid, so after one aggregation the cost depends on the number
    of occupied cells rather than customers. Snapping changes any distance by at most half the slack.
    """
    width = radius * slack / 2 / points.dimensions**0.5
    center = transform(
        grid_cell(points.dimensions, width), lambda cell: (cell + 0.5) * width
    )
    snapped = replace(points, rows=points.rows.withColumn("point", center))
    return dbscan(snapped, radius * (1 + slack / 2), min_points).drop("is_core")


def _prescreen_core_points(
    distinct: DataFrame, tiling: Tiling, radius: float, min_points: int
) -> DataFrame:
    """Add ``tile`` and ``in_doubt``, which is false if a cell's weight within one chunk proves its points are core."""
    width = _cell_width(radius, len(tiling.axes))

    def prescreen_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _PRESCREEN_ROWS):
            coords = to_matrix(chunk["point"])
            cells = np.unique(np.floor(coords / width), axis=0, return_inverse=True)[
                1
            ].ravel()
            cell_weights = np.bincount(cells, to_vector(chunk["weight"]))[cells]
            yield from with_columns(
                chunk, tile=tiling.locate(coords), in_doubt=cell_weights < min_points
            ).to_batches()

    return distinct.mapInArrow(
        prescreen_partition, extend_schema(distinct, "tile int, in_doubt boolean")
    )


def _cell_width(radius: float, dimensions: int) -> float:
    """Return a grid cell width that guarantees all points in a cell are neighbors."""
    return radius / dimensions**0.5 * (1 - 1e-9)


def _label_cores(
    cores: DataFrame, tiling: Tiling, radius: float, max_rows: int
) -> DataFrame:
    """Add the ``cluster`` id to each core point. ``max_rows`` is an upper bound on the number of core points."""
    cores = _label_local_clusters(cores, radius)
    if tiling.size >= _MIN_TILES_FOR_CELLS:
        cores = checkpoint(
            _relabel_local_clusters(
                cores,
                connected_components(_same_cell_edges(cores, radius, len(tiling.axes))),
            )
        )
    edges = (
        _cross_tile_edges(cores, tiling, radius, max_rows)
        .union(cores.select("patch", "patch"))
        .distinct()
    )
    patches, num_patches = checkpoint_and_count(
        connected_components(edges).toDF("patch", "component")
    )
    roots = patches.filter("patch = component").select("component")
    numbered_roots = add_row_numbers(
        roots, ["component"], "number", at_most=num_patches
    )
    clusters = patches.join(numbered_roots, "component").selectExpr(
        "patch", "int(number - 1) AS cluster"
    )
    return spread_join(cores, clusters, ["patch"], "id", table_rows=num_patches)


def _label_local_clusters(cores: DataFrame, radius: float) -> DataFrame:
    """Add ``patch``: the minimum id in each point's connected component within its tile."""

    def flood_fill(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        coords = to_matrix(tile["point"])
        patch = to_vector(tile["id"]).copy()
        unvisited = np.arange(len(coords))
        while len(unvisited):
            start = unvisited[0]
            frontier = unvisited[:1]
            unvisited = unvisited[1:]
            while len(frontier) and len(unvisited):
                blocks = DistancePrefilter(coords[unvisited]).near(
                    coords[frontier[-_FRONTIER_ROWS:]], radius
                )
                reached = np.any(
                    [in_range.any(axis=0) for _, in_range in blocks], axis=0
                )
                patch[unvisited[reached]] = patch[start]
                frontier = np.concatenate(
                    [frontier[:-_FRONTIER_ROWS], unvisited[reached]]
                )
                unvisited = unvisited[~reached]
        return with_columns(tile, patch=patch)

    rows = cores.select("id", "point", "tile")
    return checkpoint(
        rows.groupBy("tile").applyInArrow(
            flood_fill, extend_schema(rows, "patch bigint")
        )
    )


def _same_cell_edges(cores: DataFrame, radius: float, dimensions: int) -> DataFrame:
    """Return edges connecting patches that have points in the same grid cell."""
    cell_patches = cores.select(
        grid_cell(dimensions, _cell_width(radius, dimensions)).alias("cell"), "patch"
    ).distinct()
    min_patches = cell_patches.groupBy("cell").agg(F.min("patch").alias("hub"))
    return (
        cell_patches.join(min_patches, "cell")
        .filter("patch != hub")
        .select("patch", "hub")
        .distinct()
    )


def _relabel_local_clusters(cores: DataFrame, components: DataFrame) -> DataFrame:
    patch_mapping, num_patches = checkpoint_and_count(
        components.toDF("patch", "component")
    )
    joined = spread_join(cores, patch_mapping, ["patch"], "id", "left", num_patches)
    return joined.selectExpr("id", "point", "tile", "nvl(component, patch) AS patch")


def _cross_tile_edges(
    cores: DataFrame, tiling: Tiling, radius: float, max_rows: int
) -> DataFrame:
    """Return edges between patches that are within ``radius`` of each other across a tile boundary."""
    patch_sizes, num_patches = checkpoint_and_count(
        cores.groupBy("patch").agg(count("*").alias("size"))
    )
    with_sizes = spread_join(
        cores, patch_sizes, ["patch"], "id", "inner", num_patches
    ).select("id", "point", "patch", "size", "tile")
    largest_patches = (
        with_sizes.groupBy("tile")
        .agg(F.max(struct("size", "patch")).alias("top"))
        .select("tile", "top.*")
        .toArrow()
    )
    largest_patches = largest_patches.sort_by(
        [("size", "ascending"), ("patch", "ascending")]
    )
    # Rank 0 is a sentinel for a box with no core points.
    rank = tiling.roll_up(
        to_vector(largest_patches["tile"]),
        np.arange(1, largest_patches.num_rows + 1),
        np.maximum,
        0,
    )
    top_size, top_patch = (
        np.append(0, to_vector(largest_patches[name]))[rank]
        for name in ("size", "patch")
    )

    def replicate_to_tiles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        size = to_vector(batch["size"])
        patch = to_vector(batch["patch"])

        def has_larger_patch_nearby(
            rows: np.ndarray, nodes: np.ndarray, distances: np.ndarray
        ) -> np.ndarray:
            wins_tie = (top_size[nodes] == size[rows]) & (
                top_patch[nodes] > patch[rows]
            )
            return (distances <= radius) & ((top_size[nodes] > size[rows]) | wins_tie)

        for rows, tiles, _ in tiling.reach(
            to_matrix(batch["point"]),
            has_larger_patch_nearby,
            skip=to_vector(batch["tile"]),
        ):
            yield with_columns(batch.take(rows), tile=tiles)

    def find_patch_edges(queries: pa.Table, tile_points: pa.Table) -> pa.Table:
        tile_points = tile_points.sort_by("patch")
        tile_patches, offsets = np.unique(
            to_vector(tile_points["patch"]), return_index=True
        )
        query_patches = to_vector(queries["patch"])
        edges = []
        for chunk, in_range in DistancePrefilter(to_matrix(tile_points["point"])).near(
            to_matrix(queries["point"]), radius
        ):
            rows, columns = nonzero_indices(
                np.logical_or.reduceat(in_range, offsets, axis=1)
            )
            edges.append((query_patches[chunk][rows], tile_patches[columns]))
        return (
            pa.table(list(map(np.concatenate, zip(*edges))), ["a", "b"])
            .group_by(["a", "b"])
            .aggregate([])
        )

    replicated = with_sizes.mapInArrow(
        make_partition_mapper(replicate_to_tiles), with_sizes.schema
    )
    return visit_tiles(
        replicated, cores, find_patch_edges, "a bigint, b bigint", tiling, max_rows
    )
