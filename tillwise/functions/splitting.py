"""The choice of squared-error splits from histograms, as a task makes it for the tree nodes that it is given."""

import numpy as np

from tillwise.functions.arrays import take_unchecked, chunk_slices

BINS = 64

# Rows are counted in runs of about this many, which stay in the processor's cache.
CHUNK_ROWS = 30_000

# With this many rows per node, subtracting histograms costs less than counting the larger of two siblings.
_SIBLING_ROWS = 512

# The histograms of so few nodes fit the cache whole, and are not worth going through slice by slice.
_SMALL_NODE_COUNT = 16

# A node's split, with the mean target and the number of rows on either side. A gain of 0 means no split.
SPLIT_DTYPE = np.dtype(
    [
        ("node", "i4"),
        ("feature", "i2"),
        ("cut", "u1"),
        ("gain", "f8"),
        ("means", "f8", 2),
        ("sizes", "i8", 2),
    ]
)


def make_row_dtype(features: int) -> np.dtype:
    """A training row in the compact form in which it is shuffled."""
    return np.dtype(
        [("id", "i8"), ("fold", "i2"), ("bins", "u1", (features,)), ("label", "f8")]
    )


class NodeRows:
    """The rows under one node. A row's *slot* is the place of its descendant among those still open."""

    def __init__(self, bins: np.ndarray, copies: np.ndarray, targets: np.ndarray):
        self._bins = np.ascontiguousarray(bins)
        self._sizes = copies.astype(float)
        self._sums = self._sizes * targets
        self._slots = np.zeros(len(copies), np.intp)

    def histograms(self, slots: int) -> np.ndarray:
        return histograms(self._bins, self._sizes, self._sums, self._slots, slots)

    def grow(self, root: int, levels: int, random: np.random.Generator) -> np.ndarray:
        """The splits of the whole subtree, level by level."""
        nodes, found, parents = np.array([root]), [], None
        while len(nodes) and len(found) < levels:
            if found:
                self._descend(found[-1])
            level = (
                self.histograms(len(nodes))
                if parents is None
                else self._below(parents, found[-1])
            )
            parents = (
                level.copy()
                if len(self._slots) >= 2 * len(nodes) * _SIBLING_ROWS
                else None
            )
            found.append(find_best_splits(nodes, level, random))
            nodes = (2 * nodes[found[-1]["gain"] > 0, None] + [0, 1]).ravel()
        return np.concatenate(found)

    def _below(self, parents: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """The histograms of the level under ``parents``, for which only the smaller child of each is counted."""
        is_split = splits["gain"] > 0
        counted = smaller_child_mask(splits[is_split])
        rows = np.flatnonzero(take_unchecked(counted, self._slots))
        bins, sizes, sums, slots = (
            take_unchecked(own, rows)
            for own in (self._bins, self._sizes, self._sums, self._slots)
        )
        found = histograms(bins, sizes, sums, slots >> 1, len(counted) // 2)
        return with_siblings(found, parents.compress(is_split, axis=-1), counted)

    def _descend(self, splits: np.ndarray) -> None:
        is_split = splits["gain"] > 0
        count = len(self._slots)
        starts = splits["feature"].astype(np.intp) * count
        cuts = splits["cut"].copy()
        lefts = (2 * np.cumsum(is_split) - 2) * is_split
        # Rows that have reached a leaf lose their weight and rest in slot 0, which is cheaper than removing them.
        if not is_split.all():
            finished = np.flatnonzero(take_unchecked(~is_split, self._slots))
            self._sizes[finished] = self._sums[finished] = 0
        for run in chunk_slices(count, CHUNK_ROWS):
            slots = self._slots[run]
            tested = take_unchecked(
                self._bins.ravel(),
                take_unchecked(starts, slots) + np.arange(run.start, run.stop),
            )
            np.add(
                take_unchecked(lefts, slots),
                tested > take_unchecked(cuts, slots),
                out=slots,
            )


def histograms(
    bins: np.ndarray,
    sizes: np.ndarray | None,
    sums: np.ndarray,
    slot_of: np.ndarray,
    slots: int,
) -> np.ndarray:
    """Row counts and target sums, each by feature, bin and slot.

    ``bins`` has one array row per feature. Without ``sizes`` every row counts once.
    """
    found = np.zeros((2, len(bins), BINS * slots))
    narrow = np.min_scalar_type(BINS * slots)
    for run in chunk_slices(len(sums), CHUNK_ROWS):
        places = np.multiply(bins[:, run], slots, dtype=narrow) + slot_of[run].astype(
            narrow
        )
        for feature, own in enumerate(places):
            cells = own.astype(np.intp)
            found[0, feature] += np.bincount(
                cells, None if sizes is None else sizes[run], BINS * slots
            )
            found[1, feature] += np.bincount(cells, sums[run], BINS * slots)
    return found.reshape(2, len(bins), BINS, slots)


def build_histograms(bins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each array row of ``weights``, its sums by feature and bin. Two features share a sweep over the rows."""
    found = np.empty((len(weights), len(bins), BINS))
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        cells = (np.multiply(bins[first], BINS, dtype=np.uint16) + bins[second]).astype(
            np.intp
        )
        joint = np.array(
            [np.bincount(cells, own, BINS**2) for own in weights]
        ).reshape(-1, BINS, BINS)
        found[:, first], found[:, second] = joint.sum(axis=2), joint.sum(axis=1)
    return found


def smaller_child_mask(splits: np.ndarray) -> np.ndarray:
    """For the left and the right child of each split in turn, whether it is the one with fewer rows."""
    return (splits["sizes"].argmin(axis=1)[:, None] == [0, 1]).ravel()


def with_siblings(
    found: np.ndarray, parents: np.ndarray, counted: np.ndarray
) -> np.ndarray:
    """The histograms of a whole level, from those of its ``counted`` nodes and of the level above."""
    rest = parents - found
    # Rounding must leave no sum in an empty bin, where it would decide between equal cuts.
    rest[1] *= rest[0] > 0
    places = np.arange(len(counted)) // 2 + np.where(counted, 0, len(counted) // 2)
    return take_unchecked(np.concatenate([found, rest], axis=-1), places)


def find_best_splits(
    nodes: np.ndarray, histograms: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """For each node, the cut that lowers the squared error most. Turns ``histograms`` into running sums."""
    if len(nodes) <= _SMALL_NODE_COUNT:
        np.cumsum(histograms, axis=2, out=histograms)
    else:
        for cut in range(1, BINS):
            histograms[:, :, cut] += histograms[:, :, cut - 1]
    left_sizes, left_sums = histograms
    size, total = left_sizes[0, -1], left_sums[0, -1]
    mean = total / np.maximum(size, 1)

    # A cut's merit is the variance that it explains; one with an empty side has none.
    merits = np.zeros_like(left_sums)
    for run in chunk_slices(
        len(merits), len(merits) if len(nodes) <= _SMALL_NODE_COUNT else 1
    ):
        merit = merits[run]
        sizes = left_sizes[run]
        sums = left_sums[run]
        balance = sizes * (size - sizes)
        np.divide(
            np.square(sums - sizes * mean),
            np.where(balance > 0, balance, np.inf),
            out=merit,
        )

    # In small nodes many features split equally well; the jitter keeps the first from taking all the credit.
    slots = np.arange(len(nodes))
    feature = np.argmax(
        merits.max(axis=1) * random.uniform(1, 1 + 1e-9, (len(merits), len(nodes))),
        axis=0,
    )
    merit = merits[feature, :, slots]
    is_split = merit.max(axis=1) > (1e-10 * mean) ** 2
    cut = np.where(is_split, merit.argmax(axis=1), BINS - 1)

    left_size, left_sum = histograms[:, feature, cut, slots]
    sizes = np.column_stack([left_size, size - left_size])
    splits = np.empty(len(nodes), SPLIT_DTYPE)
    splits["node"], splits["feature"], splits["cut"], splits["sizes"] = (
        nodes,
        feature,
        cut,
        sizes,
    )
    splits["gain"] = merit[slots, cut] * size
    splits["means"] = np.column_stack([left_sum, total - left_sum]) / np.where(
        sizes > 0, sizes, np.nan
    )
    return splits
