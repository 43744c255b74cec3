"""The coarse quantizer of an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantized separately, and a *cell* is a pair of centroids. A query's distance to a cell
is the sum of its halves' distances to the two centroids, where distance is the negated inner product.
"""

import heapq
from dataclasses import dataclass

import numpy as np

from tillwise.functions.arrays import chunk_slices

_LLOYD_STEPS = 12
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class Codebooks:
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, size: int) -> "Codebooks":
        """Deduplicate the sample and fit up to ``size`` centroids per vector half. Expects a shuffled sample."""
        distinct = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])]
        return cls(
            *(
                _kmeans(half, size)
                for half in np.array_split(distinct.astype(float), 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.array_split(vectors, 2, axis=1)
        return _nearest(left, self.first) * len(self.second) + _nearest(
            right, self.second
        )

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = np.array_split(query, 2)
        return -(self.first @ left), -(self.second @ right)

    def traverse(
        self, query: np.ndarray, cell_sizes: list[int], num_candidates: int
    ) -> list[int]:
        """Return non-empty cells, nearest first, until they cover ``num_candidates`` entries.

        With both codebooks sorted by distance, a pair only needs to be pushed once its predecessor is popped: the
        previous pair in its row or, in the first column, the pair above. The heap thus holds at most one pair per row.
        """
        distances = self.distances(query)
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_dists, column_dists = (np.sort(half).tolist() for half in distances)
        heap = [(row_dists[0] + column_dists[0], 0, 0)]
        cells = []
        width = len(columns)
        while heap and num_candidates > 0:
            _, row, column = heapq.heappop(heap)
            if size := cell_sizes[cell := rows[row] * width + columns[column]]:
                cells.append(cell)
                num_candidates -= size
            if column + 1 < width:
                heapq.heappush(
                    heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))
        return cells


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = chunk_slices(len(vectors), _BATCH_ROWS)
    return np.concatenate(
        [
            (vectors[batch] @ centroids.T - half_sq_norms).argmax(axis=1)
            for batch in batches
        ]
    )


def _kmeans(sample: np.ndarray, size: int) -> np.ndarray:
    centroids = sample[:size]
    for _ in range(_LLOYD_STEPS):
        assignments = _nearest(sample, centroids)
        order = np.argsort(assignments, kind="stable")
        _, cluster_starts, counts = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(sample[order], cluster_starts) / counts[:, None]
    return centroids
