"""K-means over multiple initializations and cluster counts in a few passes over the data.

MLlib fits one initialization at a time, so a sweep takes thousands of jobs. Here every run is initialized on a
bounded summary of all points, and then all runs share each Lloyd iteration over the full table.
"""

import warnings
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise import defaults
from tillwise.convergence import ConvergenceWarning
from tillwise.functions.arrays import (
    make_partition_mapper,
    extend_schema,
    to_matrix,
    with_columns,
)
from tillwise.functions.geometry import paired_squared_distances
from tillwise.operators.points import Points, Shards
from tillwise.operators.silhouette import TOLERANCE, Silhouettes
from tillwise.operators.summary import CellSummary
from tillwise.runtime import checkpoint, create_local_dataframe

MAX_ITERATIONS = 300

# A run has converged once an iteration reassigns at most this fraction of the points.
_CONVERGENCE_FRACTION = 0.003

_SWEEP_SCHEMA = "k int, inertia double, silhouette double, centers array<array<double>>"


@dataclass
class _KMeansRun:
    """State of one run. ``centers`` define the cluster assignment; ``means`` and ``inertia`` are computed from it."""

    centers: np.ndarray
    means: np.ndarray
    inertia: float = np.inf
    empty: Sequence[int] = ()


def kmeans(
    points: Points,
    k: int = defaults.SEGMENTS,
    starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
) -> DataFrame:
    """Return each ``id`` with its ``cluster`` in the best run and the ``distance`` to that cluster's mean.

    Clusters are numbered in ascending order of their centers' coordinate sums, so labels are stable and
    customers with larger feature values get higher labels.
    """
    if points.count == 0:
        return points.rows.selectExpr("id", "0 AS cluster", "0D AS distance")
    shards = points.sharded()
    summary = CellSummary.of(shards, points.dimensions, at_least=k)
    (best_run,) = _select_best_runs(
        shards, summary, [min(k, len(summary.cells))], starts, seed
    )

    def assign_clusters(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coords = to_matrix(batch["point"])
        labels = _nearest(coords, best_run.centers).astype(np.int32)
        distances = np.sqrt(paired_squared_distances(coords, best_run.means[labels]))
        yield with_columns(batch.select(["id"]), cluster=labels, distance=distances)

    return shards.rows.mapInArrow(
        make_partition_mapper(assign_clusters),
        "id bigint, cluster int, distance double",
    )


def kmeans_sweep(
    points: Points,
    ks: Sequence[int] = defaults.SWEEP_SEGMENTS,
    starts: int = defaults.KMEANS_STARTS,
    seed: int = defaults.SEED,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return centers, exact inertia and silhouette score for each ``k`` below the number of distinct points.

    The silhouette score is estimated to within ``tolerance``.
    """
    spark = points.rows.sparkSession
    if points.count == 0:
        return create_local_dataframe(spark, [], _SWEEP_SCHEMA)
    shards = points.sharded()
    summary = CellSummary.of(shards, points.dimensions, at_least=max(ks, default=0) + 1)
    ks = [k for k in ks if k < len(summary.cells)]
    if not ks:
        return create_local_dataframe(spark, [], _SWEEP_SCHEMA)

    centers = [
        run.means for run in _select_best_runs(shards, summary, ks, starts, seed)
    ]

    def assign_clusters(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        coords = to_matrix(batch["point"])
        labels = np.array([_nearest(coords, means) for means in centers], np.int32)
        errors = np.array(
            [
                paired_squared_distances(coords, means[indices])
                for means, indices in zip(centers, labels)
            ]
        )
        yield with_columns(batch, labels=labels.T, errors=errors.T)

    schema = extend_schema(shards.rows, "labels array<int>, errors array<double>")
    labelled = checkpoint(
        shards.rows.mapInArrow(make_partition_mapper(assign_clusters), schema)
    )
    inertias = labelled.selectExpr(
        *[f"sum(errors[{i}])" for i in range(len(ks))]
    ).first()
    scores = (
        Silhouettes(replace(points, rows=labelled)).estimated(tolerance, seed).collect()
    )
    silhouettes = [row.silhouette for row in sorted(scores)]
    return create_local_dataframe(
        spark,
        zip(ks, inertias, silhouettes, [means.tolist() for means in centers]),
        _SWEEP_SCHEMA,
    )


def _select_best_runs(
    shards: Shards, summary: CellSummary, ks: Sequence[int], starts: int, seed: int
) -> list[_KMeansRun]:
    """Return the best run for each k: fewest empty clusters, then lowest inertia on all points.

    Identical initializations are deduplicated.
    """
    inits = [
        _initialize_centers(summary, k, np.random.default_rng([seed, k, n]))
        for k in ks
        for n in range(starts)
    ]
    runs = [
        _KMeansRun(centers, centers)
        for centers in {centers.tobytes(): centers for centers in inits}.values()
    ]
    active_runs = runs
    for iteration in range(MAX_ITERATIONS):
        if not (
            active_runs := _run_lloyd_iteration(
                shards, summary, active_runs, is_first=iteration == 0
            )
        ):
            break
    else:
        warnings.warn(
            f"K-means has not settled after {MAX_ITERATIONS} passes.",
            ConvergenceWarning,
        )
    worst_first = sorted(
        runs, key=lambda run: (len(run.empty), run.inertia), reverse=True
    )
    best_by_k = {len(run.centers): run for run in worst_first}
    return [best_by_k[k] for k in ks]


def _run_lloyd_iteration(
    shards: Shards, summary: CellSummary, runs: list[_KMeansRun], is_first: bool
) -> list[_KMeansRun]:
    """Update all runs in place with one Lloyd iteration and return those that have not converged."""
    updates = [(run.centers, _reseed_empty_clusters(run, summary)) for run in runs]

    def aggregate_clusters(chunk: pa.Table) -> np.ndarray:
        """Return a row per run and cluster: reassigned count, size, and summed squared and raw center offsets."""
        coords, totals = to_matrix(chunk["point"]), []
        for prev_centers, centers in updates:
            labels = _nearest(coords, centers)
            offsets = coords - centers[labels]
            changed = labels != _nearest(coords, prev_centers)
            totals.append(
                _sum_by_label(
                    labels,
                    [changed, None, np.vecdot(offsets, offsets), *offsets.T],
                    len(centers),
                )
            )
        return np.vstack(totals)

    active_runs = []
    split_indices = np.cumsum([len(run.means) for run in runs])
    for run, (_, centers), totals in zip(
        runs, updates, np.split(shards.total(aggregate_clusters), split_indices)
    ):
        (reassigned, sizes, squared_errors), offsets = totals.T[:3], totals[:, 3:]
        shifts = _cluster_means(offsets, sizes, np.zeros_like(centers))
        run.centers, run.means, run.empty = (
            centers,
            centers + shifts,
            np.flatnonzero(sizes == 0),
        )
        run.inertia = max(0.0, squared_errors.sum() - (offsets * shifts).sum())
        if (
            is_first
            or len(run.empty)
            or reassigned.sum() > _CONVERGENCE_FRACTION * sizes.sum()
        ):
            active_runs.append(run)
    return active_runs


def _reseed_empty_clusters(run: _KMeansRun, summary: CellSummary) -> np.ndarray:
    """Return the run's means, reseeding each empty cluster at the cell with the largest weighted squared error."""
    if not len(run.empty):
        return run.means
    centers = np.delete(run.means, run.empty, axis=0)
    for _ in run.empty:
        costs = summary.weights * paired_squared_distances(
            summary.means[:, None], centers[None]
        ).min(axis=1)
        centers = np.vstack([centers, summary.means[costs.argmax()]])
    return centers[np.argsort(centers.sum(axis=1))]


def _initialize_centers(
    summary: CellSummary, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++ (Arthur and Vassilvitskii, 2007), then Lloyd iterations, on the weighted cells."""
    coords = summary.means
    weights = summary.weights.astype(float)
    center_indices = [rng.choice(len(coords), p=weights / weights.sum())]
    min_sq_dists = paired_squared_distances(coords, coords[center_indices[0]])
    while len(center_indices) < k:
        candidates = rng.choice(
            len(coords),
            2 + int(np.log(k)),
            p=weights * min_sq_dists / (weights @ min_sq_dists),
        )
        candidate_sq_dists = np.minimum(
            min_sq_dists,
            paired_squared_distances(coords[None], coords[candidates, None]),
        )
        best_index = np.argmin(candidate_sq_dists @ weights)
        center_indices.append(candidates[best_index])
        min_sq_dists = candidate_sq_dists[best_index]

    centers = coords[center_indices]
    weighted_values = np.vstack([weights, coords.T * weights])
    for _ in range(MAX_ITERATIONS):
        totals = _sum_by_label(_nearest(coords, centers), weighted_values, k)
        centers, prev_centers = (
            _cluster_means(totals[:, 1:], totals[:, 0], centers),
            centers,
        )
        if np.array_equal(centers, prev_centers):
            break
    return centers[np.argsort(centers.sum(axis=1))]


def _nearest(coords: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Find each point's nearest center by matrix product, using direct distances for ties within rounding error."""
    scores = centers @ coords.T - np.vecdot(centers, centers)[:, None] / 2
    max_scores = scores.max(axis=0)
    tolerance = (
        8
        * coords.shape[1]
        * np.finfo(float).eps
        * (np.einsum("ij,ij->i", coords, coords) + np.abs(max_scores))
    )
    is_close = scores >= max_scores - tolerance
    labels = is_close.argmax(axis=0)
    ambiguous = np.flatnonzero(is_close.sum(axis=0) > 1)
    if len(ambiguous):
        labels[ambiguous] = paired_squared_distances(
            coords[ambiguous, None], centers[None]
        ).argmin(axis=1)
    return labels


def _sum_by_label(
    labels: np.ndarray, columns: Sequence[np.ndarray | None], k: int
) -> np.ndarray:
    """Sum each column by label; a None entry counts rows instead."""
    return np.column_stack([np.bincount(labels, column, k) for column in columns])


def _cluster_means(
    sums: np.ndarray, sizes: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Compute cluster means; an empty cluster keeps its center."""
    return np.divide(sums, sizes[:, None], out=centers.copy(), where=sizes[:, None] > 0)
