"""Exact nearest-neighbor search and neighbor counts that avoid an all-pairs comparison."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import DoubleType, StructField, StructType

from tillwise import defaults
from tillwise.functions.arrays import (
    make_partition_mapper,
    extend_schema,
    top_k_indices_per_group,
    chunk_slices,
    to_matrix,
    to_vector,
    with_columns,
)
from tillwise.functions.geometry import (
    DistancePrefilter,
    paired_squared_distances,
    nonzero_indices,
)
from tillwise.operators.boxes import Boxes
from tillwise.operators.ordering import add_row_numbers, top_ranked
from tillwise.operators.points import Points
from tillwise.operators.tiling import (
    MAX_TILE_QUERIES,
    Tiling,
    repartition_by_tile,
    visit_tiles,
)
from tillwise.runtime import (
    compute_num_blocks,
    checkpoint,
    parallelism,
    create_local_dataframe,
)

SEARCH_TILE_ROWS = 2048
SEARCH_BOX_ROWS = 256
COUNT_BOX_ROWS = 384

# Maximum tile size for radius counts. To leave memory for these larger tiles, each processes fewer queries at once.
COUNT_TILE_ROWS = 2**16
COUNT_MAX_QUERIES = 4 * COUNT_TILE_ROWS

# An approximate search only probes other tiles within this fraction of the search radius.
APPROXIMATE_RADIUS_FACTOR = 0.4

# Queries are partitioned more finely once duplicates exceed this fraction of the data.
_DENSE_FRACTION = 0.1

# Bounds that admit more than this many times k candidates per query are tightened before pairs are materialized.
_LOOSE_BOUND = 4

# An exact search increases the tile size, up to a limit, to stay within this many tiles, so few queries cross tiles.
_EXACT_TILES = 64
_MAX_TILE_ROWS = 2**16

# Tiles larger than this many boxes are searched box by box, with an initial bound from the nearest few boxes.
_MAX_UNCUT_BOXES = 12
_BOUND_BOXES = 4

# Number of queries whose candidates are held in memory at once.
_QUERY_BATCH_ROWS = 2**13


@dataclass(frozen=True)
class NeighborSearch:
    """A ``k``-nearest-neighbor search that breaks distance ties by lowest id.

    Each query first finds ``k`` neighbors in its own tile, which gives an upper bound on the distance. It then
    searches only the tiles within that bound. Large tiles are split into boxes of about ``box_rows`` points,
    which are pruned the same way.

    ``radius`` is the maximum neighbor distance. ``apart`` names a column of both tables in which a query and its
    neighbor must differ, such as the fold. A ``reach`` below 1 makes the search approximate: only tiles within that
    fraction of the bound are searched, and each distance is at most ``1 / reach`` times the true one at its rank.
    """

    k: int = defaults.K_DISTANCE_NEIGHBORS
    radius: float = np.inf
    apart: str | None = None
    reach: float = 1.0
    tile_rows: int | None = None
    max_visitors: int = MAX_TILE_QUERIES
    box_rows: int = SEARCH_BOX_ROWS

    def join(self, queries: Points, data: Points) -> DataFrame:
        """Join each query to its k nearest neighbors in ``data``.

        Returns the query columns, the neighbor columns as ``neighbor_<name>``, ``distance`` and ``rank``.
        The ``point`` columns are dropped.
        """
        # Only the k lowest ids among duplicate points can be selected, so drop the rest before searching.
        # Putting the hash first lets the sort compare numbers instead of arrays.
        dedup_keys = ["hash", "point", *([self.apart] if self.apart else [])]
        hashed = data.rows.withColumn("hash", xxhash64("point"))
        eligible = data.saved(
            top_ranked(hashed, ["id"], self.k, by=dedup_keys).drop("hash", "rank")
        )
        if eligible.count == 0:
            empty_df = create_local_dataframe(
                data.rows.sparkSession, [], self._schema(queries.rows, data.rows)
            )
            return empty_df.withColumn("rank", lit(1))
        scaled_tile_rows = (
            min(-(-eligible.count // _EXACT_TILES), _MAX_TILE_ROWS)
            if self.reach >= 1
            else 0
        )
        tile_rows = self.tile_rows or max(SEARCH_TILE_ROWS, scaled_tile_rows)
        tiling = Tiling.of(eligible, tile_rows)
        search = self
        if eligible.count < (1 - _DENSE_FRACTION) * data.count:
            # Duplicates in the data suggest duplicate queries, which would all go to one tile and cause skew.
            queries_per_task = max(
                tile_rows, queries.count // parallelism(data.rows.sparkSession)
            )
            search = replace(
                self, max_visitors=min(self.max_visitors, queries_per_task)
            )
        return search.join_tiled(
            tiling.with_tile(queries.rows),
            tiling.with_tile(eligible.rows),
            tiling,
            queries.count,
        )

    def join_tiled(
        self, queries: DataFrame, data: DataFrame, tiling: Tiling, num_queries: int
    ) -> DataFrame:
        """Run ``join`` on inputs that already have a ``tile`` column. ``data`` must not be heavily duplicated."""

        def route_queries(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
            bounds = np.minimum(self._bounds(query_table, data_table), self.radius)
            search_radii = bounds * self.reach
            routes = tiling.reach(
                to_matrix(query_table["point"]),
                lambda rows, _, gaps: gaps <= search_radii[rows],
            )
            rows, tiles, _ = map(np.concatenate, zip(*routes))
            return with_columns(query_table.take(rows), tile=tiles, bound=bounds[rows])

        routed_schema = extend_schema(queries, "bound double")
        routed = visit_tiles(
            queries,
            data,
            route_queries,
            routed_schema,
            tiling,
            num_queries,
            self.max_visitors,
        )
        schema = self._schema(queries, data)
        candidates = visit_tiles(
            routed, data, self._closest, schema, tiling, num_queries, self.max_visitors
        )
        return top_ranked(candidates, ["distance", "neighbor_id"], self.k, by=["id"])

    def _side(self, rows: pa.Table) -> "_Side":
        return _Side(
            to_matrix(rows["point"]),
            to_vector(rows[self.apart]) if self.apart else None,
        )

    def _bounds(self, queries: pa.Table, data: pa.Table) -> np.ndarray:
        """Return an upper bound on each query's distance to its k-th nearest neighbor."""
        query_side = self._side(queries)
        data_side = self._side(data)
        bounds = np.full(queries.num_rows, np.inf)
        if data.num_rows > _MAX_UNCUT_BOXES * self.box_rows:
            for members, rows in Boxes.of(
                data_side.points, _BOUND_BOXES * self.box_rows
            ).around(query_side.points):
                bounds[rows] = self._kth_distances(
                    query_side.take(rows), data_side.take(members)
                )
        if len(unbounded := np.flatnonzero(np.isinf(bounds))):
            bounds[unbounded] = self._kth_distances(
                query_side.take(unbounded), data_side
            )
        return bounds

    def _kth_distances(self, queries: "_Side", data: "_Side") -> np.ndarray:
        kth = np.full(len(queries.points), np.inf)
        if len(data.points) < self.k:
            return kth
        prefilter = DistancePrefilter(data.points)
        for chunk, block in prefilter.blocks(queries.points):
            if self.apart:
                np.putmask(block, queries.groups[chunk, None] == data.groups, np.inf)
            block.partition(self.k - 1, axis=1)
            kth[chunk] = block[:, self.k - 1]
        return np.sqrt(np.maximum(kth, 0) + prefilter.slack(queries.points, kth))

    def _candidates(
        self, queries: "_Side", data: "_Side", bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, data indices and distances of candidate pairs.

        The candidates are a small superset of each query's k nearest neighbors within its bound.
        """
        prefilter = DistancePrefilter(data.points)
        limits = np.minimum(bounds**2 * (1 + 1e-12), np.finfo(float).max)
        matches = []
        for chunk, block in prefilter.blocks(queries.points):
            within = block <= limits[chunk, None]
            if np.count_nonzero(within) > _LOOSE_BOUND * self.k * len(block):
                if self.apart:
                    np.putmask(
                        block, queries.groups[chunk, None] == data.groups, np.inf
                    )
                kth = np.partition(block, self.k - 1, axis=1)[:, self.k - 1]
                within &= (
                    block
                    <= (kth + prefilter.slack(queries.points[chunk], kth))[:, None]
                )
            rows, columns = nonzero_indices(within)
            matches.append((rows + chunk.start, columns))
        rows, columns = map(np.concatenate, zip(*matches))
        if self.apart:
            groups_differ = queries.groups[rows] != data.groups[columns]
            rows = rows[groups_differ]
            columns = columns[groups_differ]
        return (
            rows,
            columns,
            np.sqrt(
                paired_squared_distances(queries.points[rows], data.points[columns])
            ),
        )

    def _closest(self, queries: pa.Table, data: pa.Table) -> pa.Table:
        """Return each query's k nearest neighbors within its bound."""
        query_side = self._side(queries)
        data_side = self._side(data)
        bounds = to_vector(queries["bound"])
        is_large = data.num_rows > _MAX_UNCUT_BOXES * self.box_rows
        boxes = Boxes.of(data_side.points, self.box_rows if is_large else data.num_rows)
        ids = to_vector(data["id"])
        order = boxes.order(query_side.points)
        empty = (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))
        results = []
        for chunk in chunk_slices(len(order), _QUERY_BATCH_ROWS):
            batch_indices, matches = order[chunk], [empty]
            for members, near in boxes.within(
                query_side.points[batch_indices], bounds[batch_indices]
            ):
                near = batch_indices[near]
                rows, columns, distances = self._candidates(
                    query_side.take(near), data_side.take(members), bounds[near]
                )
                matches.append((near[rows], members[columns], distances))
            rows, columns, distances = map(np.concatenate, zip(*matches))
            top_k = top_k_indices_per_group(rows, [distances, ids[columns]], self.k)
            top_k = top_k[distances[top_k] <= self.radius]
            results.append((rows[top_k], columns[top_k], distances[top_k]))
        rows, columns, distances = map(np.concatenate, zip(*results))
        query_rows = queries.drop_columns(["point", "tile", "bound"]).take(rows)
        neighbor_rows = data.drop_columns(["point", "tile"]).take(columns)
        names = [
            *query_rows.column_names,
            *(f"neighbor_{name}" for name in neighbor_rows.column_names),
            "distance",
        ]
        return pa.table([*query_rows.columns, *neighbor_rows.columns, distances], names)

    @staticmethod
    def _schema(queries: DataFrame, data: DataFrame) -> StructType:
        query_schema, data_schema = (
            df.drop("point", "tile").schema for df in (queries, data)
        )
        neighbor_fields = [
            StructField(f"neighbor_{field.name}", field.dataType)
            for field in data_schema
        ]
        return StructType(
            [*query_schema, *neighbor_fields, StructField("distance", DoubleType())]
        )


@dataclass(frozen=True)
class _Side:
    """The query or data side of a search, with optional group labels used to exclude same-group neighbors."""

    points: np.ndarray
    groups: np.ndarray | None

    def take(self, rows: np.ndarray) -> "_Side":
        return _Side(
            self.points.take(rows, axis=0),
            None if self.groups is None else self.groups[rows],
        )


def k_distance_curve(
    points: Points, k: int = defaults.K_DISTANCE_NEIGHBORS
) -> DataFrame:
    """Return each point's distance to its k-th neighbor (counting itself), ranked ascending by ``point_no``."""
    kth = (
        NeighborSearch(k)
        .join(points, points)
        .filter(col("rank") == k)
        .select("distance", "id")
    )
    return add_row_numbers(checkpoint(kth), ["distance", "id"], "point_no").select(
        "point_no", "distance"
    )


def radius_counts(
    points: Points,
    radius: float = defaults.DBSCAN_RADIUS,
    tile_rows: int = COUNT_TILE_ROWS,
    max_visitors: int = COUNT_MAX_QUERIES,
    box_rows: int = COUNT_BOX_ROWS,
) -> DataFrame:
    """Count the ``neighbors`` of each ``id`` at distance ``radius`` or less, including the point itself.

    Pairs are counted without being materialized. Each pair of tiles is compared in one direction only, and a match
    counts for both the query and the data point. A box entirely within the radius adds its weight without being
    searched, so only tiles on the boundary of a point's ball are searched. Inside a tile the same pruning applies
    to boxes of about ``box_rows`` points, so distances are computed only for boundary boxes.

    More tiles mean more boundary tiles per ball, and a point is shuffled once for each. The number of tiles
    therefore grows only with the square root of the point count, until each tile holds ``tile_rows``.
    """
    distinct = points.distinct()
    if distinct.count == 0:
        return distinct.rows.select("id", col("weight").alias("neighbors"))
    base_tiling = Tiling.of(
        distinct,
        -(
            -distinct.count
            // compute_num_blocks(distinct.count, SEARCH_TILE_ROWS, tile_rows)
        ),
    )
    tiled_df = checkpoint(
        repartition_by_tile(
            base_tiling.with_tile(distinct.rows), base_tiling.size, distinct.count
        )
    )
    tiling, box_weights = base_tiling.tightened(tiled_df)

    def count_neighbors(queries: pa.Table, data: pa.Table) -> pa.Table:
        centers = to_matrix(queries["point"])
        coords = to_matrix(data["point"])
        query_weights = to_vector(queries["weight"])
        data_weights = to_vector(data["weight"])
        query_counts = np.zeros_like(query_weights)
        data_counts = np.zeros_like(data_weights)
        for members, enclosing, boundary in tiling.sub_boxes(
            centers, coords, radius, box_rows
        ):
            query_sums, data_sums = _sum_weights_within_radius(
                centers.take(boundary, axis=0),
                query_weights[boundary],
                coords[members],
                data_weights[members],
                radius,
            )
            query_counts[enclosing] += data_weights[members].sum()
            query_counts[boundary] += query_sums
            data_counts[members] = query_weights[enclosing].sum() + data_sums
        query_result = pa.table(
            {
                "id": queries["id"],
                "neighbors": pc.coalesce(queries["enclosed"], query_counts),
            }
        )
        data_result = pa.table({"id": data["id"], "neighbors": data_counts})
        return pa.concat_tables([query_result, data_result])

    routed = _route_boundary_queries(tiled_df, tiling, box_weights, radius)
    schema = "id bigint, neighbors bigint"
    # Replicated large tiles fill a task sooner, so size tasks as if each point were routed to half of all tiles.
    estimated_queries = distinct.count * (
        1 if distinct.count <= max_visitors else -(-tiling.size // 2)
    )
    totals = (
        visit_tiles(
            routed,
            tiled_df,
            count_neighbors,
            schema,
            tiling,
            estimated_queries,
            max_visitors,
        )
        .filter("neighbors > 0")
        .groupBy("id")
        .agg(F.sum("neighbors").alias("neighbors"))
    )
    return points.share(
        totals.join(distinct.rows, "id").select("point", "neighbors"), distinct
    )


def _sum_weights_within_radius(
    centers: np.ndarray,
    center_weights: np.ndarray,
    points: np.ndarray,
    weights: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the point weights within ``radius`` of each center, and vice versa, comparing each pair once."""
    center_sums = np.zeros_like(center_weights)
    point_sums = np.zeros_like(weights)
    for chunk, in_radius in DistancePrefilter(points).near(centers, radius):
        center_sums[chunk] = _sum_masked_weights(in_radius, weights)
        point_sums += _sum_masked_weights(in_radius.T, center_weights[chunk])
    return center_sums, point_sums


def _sum_masked_weights(mask: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``mask @ weights``. Counting is much faster than the product, so only weights above 1 are multiplied."""
    counts = mask.sum(axis=1, dtype=np.min_scalar_type(len(weights)))
    duplicated = np.flatnonzero(weights > 1)
    return (
        counts + mask[:, duplicated] @ (weights[duplicated] - 1)
        if len(duplicated)
        else counts
    )


def _select_target_nodes(tiling: Tiling) -> np.ndarray:
    """Return a mask marking which node in each sibling pair receives the other's points as queries.

    The node containing the smallest tile is the target, since fewer balls intersect a small box than a large one.
    """
    diagonals = np.linalg.norm(tiling.high - tiling.low, axis=1)[tiling.size :]
    min_diagonals = tiling.roll_up(
        np.arange(tiling.size), diagonals, np.minimum, np.inf
    )
    left_is_target = min_diagonals[0::2] < min_diagonals[1::2]
    return np.column_stack([left_is_target, ~left_is_target]).ravel()


def _route_boundary_queries(
    tiled_df: DataFrame, tiling: Tiling, box_weights: np.ndarray, radius: float
) -> DataFrame:
    """Emit a query row for each point and each target tile on the boundary of its ball.

    A query adds its ``weight`` to the counts of the data points within ``radius``. Its own count is their total
    weight, unless a non-null ``enclosed`` overrides it. Two additional kinds of row set ``enclosed``:

    * Each point is routed to its own tile, where it is already counted on the data side. ``enclosed`` is the total
      weight of the boxes that its ball encloses.
    * The points whose balls enclose a tile are aggregated into one representative row for that tile, with their
      combined weight and an ``enclosed`` of 0.
    """
    is_target = _select_target_nodes(tiling)

    def route_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coords = to_matrix(batch["point"])
        weights = to_vector(batch["weight"])
        own_tiles = to_vector(batch["tile"])
        enclosed, (enclosing_weights, representatives) = np.zeros_like(
            weights
        ), np.zeros((2, len(box_weights)), np.int64)

        def is_on_boundary(
            rows: np.ndarray, nodes: np.ndarray, gaps: np.ndarray
        ) -> np.ndarray:
            is_own = tiling.covers(nodes, own_tiles[rows])
            is_sibling = tiling.covers(nodes ^ 1, own_tiles[rows])
            is_candidate = (gaps <= radius) & (is_target[nodes] | ~is_sibling)
            is_enclosed = (
                is_candidate
                & ~is_own
                & (tiling.farthest(coords[rows], nodes) <= radius)
            )
            np.add.at(enclosed, rows[is_enclosed], box_weights[nodes[is_enclosed]])
            np.add.at(enclosing_weights, nodes[is_enclosed], weights[rows[is_enclosed]])
            representatives[nodes[is_enclosed]] = rows[is_enclosed]
            return is_candidate & ~is_enclosed

        for rows, tiles, _ in tiling.reach(coords, is_on_boundary, skip=own_tiles):
            yield with_columns(batch.take(rows), tile=tiles).append_column(
                "enclosed", pa.nulls(len(rows), pa.int64())
            )
        yield with_columns(batch, enclosed=enclosed)

        # Propagate down to the leaves: a ball that encloses a node encloses all tiles under it.
        for level in range(1, tiling.size.bit_length()):
            nodes = np.arange(2**level, 2 ** (level + 1))
            enclosing_weights[nodes] += enclosing_weights[nodes // 2]
            representatives[nodes] = np.maximum(
                representatives[nodes], representatives[nodes // 2]
            )
        tiles = np.flatnonzero(enclosing_weights[tiling.size :]).astype(np.int32)
        leaves = tiling.size + tiles
        zeros = np.zeros(len(tiles), np.int64)
        yield with_columns(
            batch.take(representatives[leaves]),
            tile=tiles,
            weight=enclosing_weights[leaves],
            enclosed=zeros,
        )

    return tiled_df.mapInArrow(
        make_partition_mapper(route_batch), extend_schema(tiled_df, "enclosed bigint")
    )
