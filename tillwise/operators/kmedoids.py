"""K-medoids by swap search over all points, without materializing the full distance matrix.

One pass evaluates all swaps for a bounded batch of candidates (Schubert and Rousseeuw, 2021). By the triangle
inequality, all points within a radius of a high-cost candidate can be pruned. Batches are sampled from the
unpruned points until none remain, which proves that no single swap reduces the cost by more than the tolerance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, col, lit

from tillwise import defaults
from tillwise.functions.arrays import to_matrix, to_vector
from tillwise.functions.geometry import DistancePrefilter, distance_matrix
from tillwise.functions.vectors import distances_to, array_argmin
from tillwise.operators.points import Points, Shards
from tillwise.operators.sampling import hash_uniform, sample_by_key, prefilter_fraction
from tillwise.runtime import checkpoint_and_count

TOLERANCE = 0.01
BATCH_CANDIDATES = 1536

# Accept swaps that gain more than this fraction of the tolerance; the remainder provides slack for the pruning radii.
_MIN_SWAP_GAIN_FACTOR = 0.25

# Candidates are also evaluated with all their distances reduced by these offsets, in units of the mean distance.
_DISTANCE_OFFSETS = np.array([0.0, 0.1, 0.4])


def kmedoids(
    points: Points,
    k: int = defaults.SEGMENTS,
    tolerance: float = TOLERANCE,
    seed: int = defaults.SEED,
    batch_size: int = BATCH_CANDIDATES,
) -> DataFrame:
    """Return each ``id`` with its nearest ``medoid_id``, the ``distance`` to it and a ``cluster`` label.

    Clusters are numbered in medoid id order.
    """
    distinct = points.distinct()
    if distinct.count == 0:
        return points.rows.selectExpr(
            "id", "0 AS cluster", "id AS medoid_id", "0D AS distance"
        )
    shards = distinct.sharded()
    # Dividing by the weight gives a deduplicated point the combined sampling probability of its duplicates.
    sort_key = hash_uniform("id", seed=seed) / col("weight")
    size = max(batch_size, k)
    sample = (
        shards.rows.filter(sort_key < prefilter_fraction(size, distinct.count))
        .orderBy(sort_key)
        .limit(size)
        .toArrow()
    )
    medoids = _initialize_medoids(sample, points.count / sample.num_rows, k)
    if distinct.count > k:
        medoids = _swap_until_converged(
            shards, medoids, sample, points.count, tolerance, seed
        )

    medoids = medoids.sort_by("id")
    with_distances = points.rows.withColumn(
        "gaps", distances_to(to_matrix(medoids["point"]))
    )
    return with_distances.withColumn("cluster", array_argmin("gaps")).select(
        "id",
        "cluster",
        lit(medoids["id"].to_pylist())[col("cluster")].cast("long").alias("medoid_id"),
        array_min("gaps").alias("distance"),
    )


def _initialize_medoids(sample: pa.Table, sampling_weight: float, k: int) -> pa.Table:
    """Select initial medoids greedily using only the sample, then refine each in turn."""
    coords = to_matrix(sample["point"])
    weights = np.maximum(to_vector(sample["weight"]), sampling_weight)
    prefilter = DistancePrefilter(coords)
    medoid_indices = []
    for _ in range(4 * k):
        fixed_indices = (
            medoid_indices[1:]
            if len(medoid_indices) == min(k, len(coords))
            else medoid_indices
        )
        min_dists = distance_matrix(coords, coords[fixed_indices]).min(
            axis=1, initial=np.inf
        )
        costs = np.zeros(len(coords))
        for rows, columns, distances in prefilter.distances(coords):
            costs[rows] += (
                np.minimum(distances, min_dists[columns], out=distances)
                @ weights[columns]
            )
        costs[fixed_indices] = np.inf
        medoid_indices = [*fixed_indices, int(np.argmin(costs))]
    return sample.take(medoid_indices)


def _swap_until_converged(
    shards: Shards,
    medoids: pa.Table,
    candidates: pa.Table,
    total_weight: int,
    tolerance: float,
    seed: int,
) -> pa.Table:
    """Apply swaps that exceed the minimum gain until every point is pruned. Each swap resets the pruning."""
    batch_size = candidates.num_rows
    unpruned = shards.rows
    centers = to_matrix(medoids["point"])
    offsets = (
        _DISTANCE_OFFSETS
        * distance_matrix(to_matrix(candidates["point"]), centers).min(axis=1).mean()
    )
    while candidates.num_rows:
        # Include the first medoid as a candidate: swapping it with itself gives the current cost.
        coords = np.vstack([centers[:1], to_matrix(candidates["point"])])
        all_costs = _compute_swap_costs(shards, centers, coords, offsets)
        current_cost = all_costs[0, 0, 0]
        costs = all_costs[:, :, 1:]
        if costs[0].min() < current_cost * (1 - tolerance * _MIN_SWAP_GAIN_FACTOR):
            medoid_index, candidate_index = np.unravel_index(
                np.argmin(costs[0]), costs[0].shape
            )
            retained = medoids.take(
                np.delete(np.arange(medoids.num_rows), medoid_index)
            )
            medoids = pa.concat_tables([retained, candidates.take([candidate_index])])
            centers = to_matrix(medoids["point"])
            unpruned = shards.rows
        else:
            radii = _compute_pruning_radii(
                costs.min(axis=1) - current_cost * (1 - tolerance),
                offsets,
                total_weight,
            )
            unpruned, count = checkpoint_and_count(
                _prune_within_radii(unpruned, coords[1:], radii)
            )
            candidates = (
                sample_by_key(unpruned, "id", batch_size, count, seed)
                .toArrow()
                .cast(medoids.schema)
            )
    return medoids


def _compute_swap_costs(
    shards: Shards, medoids: np.ndarray, candidates: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the total distance after each swap, indexed by (distance offset, removed medoid, added candidate)."""

    def compute_partial_costs(chunk: pa.Table) -> np.ndarray:
        coords = to_matrix(chunk["point"])
        weights = to_vector(chunk["weight"]).astype(float)
        medoid_dists = np.column_stack(
            [distance_matrix(coords, medoids), np.full(len(coords), np.inf)]
        )
        labels = medoid_dists.argmin(axis=1)
        two_nearest_dists = np.sort(medoid_dists, axis=1)[:, :2]
        # Cost of each cluster in two cases: its medoid is retained, or it is removed.
        cluster_costs = np.zeros((2, len(offsets), len(medoids), len(candidates)))
        for cluster in np.unique(labels):
            members = labels == cluster
            member_weights = weights[members]
            # Adding the offset to the cap and subtracting it from the total equals reducing the candidate distance.
            caps = np.ascontiguousarray(
                two_nearest_dists[members].T[:, None] + offsets[:, None]
            )
            for rows, columns, distances in DistancePrefilter(
                coords[members]
            ).distances(candidates):
                capped = np.empty_like(distances)
                for case in np.ndindex(cluster_costs.shape[:2]):
                    np.minimum(distances, caps[case][columns], out=capped)
                    cluster_costs[case][cluster, rows] += (
                        capped @ member_weights[columns]
                    )
        retained, removed = cluster_costs
        return (
            retained.sum(axis=1, keepdims=True)
            - retained
            + removed
            - offsets[:, None, None] * weights.sum()
        )

    return shards.total(compute_partial_costs)


def _compute_pruning_radii(
    excess_costs: np.ndarray, offsets: np.ndarray, total_weight: int
) -> np.ndarray:
    """Return the largest distance offset at which each candidate's excess cost is guaranteed to be non-negative.

    The candidate's cost at that offset is a lower bound for any point within that radius. The excess cost is
    concave in the offset, so it lies above its chords, and it decreases by at most ``total_weight`` per unit.
    """
    radii = np.where(
        excess_costs >= 0, offsets[:, None] + excess_costs / total_weight, 0
    ).max(axis=0)
    for left, right, start, stop in zip(
        excess_costs, excess_costs[1:], offsets, offsets[1:]
    ):
        crosses_zero = (left >= 0) & (right < 0)
        radii[crosses_zero] = start + (stop - start) * left[crosses_zero] / (
            left[crosses_zero] - right[crosses_zero]
        )
    return radii


def _prune_within_radii(
    df: DataFrame, centers: np.ndarray, radii: np.ndarray
) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter = DistancePrefilter(centers)
        for batch in batches:
            is_outside = [
                (block > radii**2).all(axis=1)
                for _, block in prefilter.blocks(to_matrix(batch["point"]))
            ]
            yield batch.filter(np.concatenate(is_outside))

    return df.mapInArrow(filter_batches, df.schema)
