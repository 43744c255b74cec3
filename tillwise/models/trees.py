"""Distributed training of many squared-error regression trees at once (based on Panda et al., PLANET, 2009).

For a large node, each task emits a histogram of its rows, and the split is chosen from the merged histogram.
For a small node, one task receives its rows and builds the whole subtree. Trees tend to split at similar thresholds,
so overlapping small nodes are grouped into a *bundle*, and each row is shuffled once per bundle instead of once per
tree. The number of rows a task holds is bounded, and a forest takes one job per level of large nodes, plus one.
"""

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwise.functions.arrays import (
    iter_chunks,
    take_unchecked,
    chunk_slices,
    to_matrix,
    to_vector,
)
from tillwise.functions.splitting import (
    BINS,
    CHUNK_ROWS,
    SPLIT_DTYPE,
    NodeRows,
    find_best_splits,
    histograms,
    make_row_dtype,
)
from tillwise.operators.points import MAX_SHARD_ROWS, Shards
from tillwise.operators.sampling import hash_uniform
from tillwise.runtime import parallelism, compute_num_tasks

MAX_DEPTH = 14

# A node is small if it has at most max(_SUBTREE_ROWS, total rows / _SUBTREE_PARTITIONS) rows, capped at the shard size.
_SUBTREE_ROWS = 100_000
_SUBTREE_PARTITIONS = 8

# Limits per bundle: the number of nodes, and the approximate row count as a multiple of the small-node threshold.
_BUNDLE_NODES = 1024
_BUNDLE_SPAN = 2

# Bundles vary in cost, so each core gets several. A node can be added to any of the most recent non-full bundles.
_BUNDLES_PER_CORE = 2
_OPEN_BUNDLES = 64

# Node overlap is estimated on a sample. This only affects bundling, which does not change the resulting trees.
_SAMPLE_PER_SUBTREE = 256
_MAX_SAMPLE = 2**14

# In the top levels, testing all rows against every node is faster than looking up each row's node.
_SCANNED_LEVELS = 4

_MIN_TASK_ROWS = 10_000
_MESSAGE_SCHEMA = "tree bigint, node bigint, payload binary"

# The (feature, threshold, side) of each ancestor split of a node. Side 1 is the right child.
Path = tuple[tuple[int, int, int], ...]

# The (tree index, node id, path) of each small node in a group.
Bundle = list[tuple[int, int, Path]]


def subtree_rows(rows: int) -> int:
    """Return the row limit for a small node. It scales with the table to limit the number of histograms to merge."""
    return min(max(_SUBTREE_ROWS, rows // _SUBTREE_PARTITIONS), MAX_SHARD_ROWS)


@dataclass(frozen=True)
class Binning:
    """Quantile bin edges for each feature. Trees split only at bin boundaries."""

    edges: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, dimensions: int) -> "Binning":
        quantiles = ", ".join(f"{edge / BINS}D" for edge in range(1, BINS))
        sketches = [
            f"percentile_approx(point[{axis}], array({quantiles}), {16 * BINS})"
            for axis in range(dimensions)
        ]
        return cls(np.array(rows.selectExpr(*sketches).first()))

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Return bin indices with shape (rows, features), in column-major order."""
        columns = [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, points.T)
        ]
        return np.array(columns, np.uint8).T


@dataclass(frozen=True)
class Trees:
    """Complete binary trees, one per array row. A node without a split routes every row to its left child.

    The root is node 1, and node ``n`` has the children ``2n`` and ``2n + 1``. ``values`` holds the leaf
    predictions, ``fits`` the fit that each tree belongs to, and ``gains`` each tree's error reduction per feature.
    """

    fits: np.ndarray
    features: np.ndarray
    cuts: np.ndarray
    values: np.ndarray
    gains: np.ndarray

    @classmethod
    def unsplit(cls, fits: np.ndarray, depth: int, dimensions: int) -> "Trees":
        """Allocate an empty tree for each entry of ``fits``."""
        if not 1 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth of a tree must lie between 1 and {MAX_DEPTH}.")
        shape = (len(fits), 2**depth)
        gains = np.zeros((len(fits), dimensions))
        return cls(
            fits,
            np.zeros(shape, np.int16),
            np.full(shape, BINS, np.uint8),
            np.zeros(shape),
            gains,
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        return cls(*map(np.concatenate, zip(*map(astuple, parts))))

    @property
    def width(self) -> int:
        """The number of leaves per tree."""
        return self.cuts.shape[1]

    @property
    def depth(self) -> int:
        return self.width.bit_length() - 1

    def of_fit(self, fit: int) -> np.ndarray:
        return np.flatnonzero(self.fits == fit)

    def only(self, fit: int) -> "Trees":
        return Trees(*[array[self.of_fit(fit)] for array in astuple(self)])

    def nodes(self, tree: int, bins: np.ndarray, level: int) -> np.ndarray:
        """Return the id of the node that each row reaches at ``level``."""
        features = self.features[tree]
        cuts = self.cuts[tree]
        columns = np.ascontiguousarray(bins.T)
        if level == 0:
            return np.ones(len(bins), np.int16)
        nodes = _route_rows(columns, features, cuts, 1, min(level, _SCANNED_LEVELS))
        if level <= _SCANNED_LEVELS:
            return nodes.astype(np.int16)
        nodes = nodes.astype(np.intp)
        offsets = features.astype(np.intp) * len(bins)
        rows = np.arange(len(bins))
        for _ in range(_SCANNED_LEVELS, level):
            nodes = 2 * nodes + (
                take_unchecked(columns.ravel(), take_unchecked(offsets, nodes) + rows)
                > take_unchecked(cuts, nodes)
            )
        return nodes

    def path(self, tree: int, node: int) -> Path:
        steps = [divmod(node >> shift, 2) for shift in range(node.bit_length() - 1)]
        return tuple(
            (self.features.item(tree, parent), self.cuts.item(tree, parent), side)
            for parent, side in steps
        )

    def leaves(self, tree: int, bins: np.ndarray) -> np.ndarray:
        return self.nodes(tree, bins, self.depth) - self.width

    def total(self, tree_ids: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Sum the predictions of the given trees for each row."""
        return sum(
            (
                take_unchecked(self.values[tree], self.leaves(tree, bins))
                for tree in tree_ids
            ),
            np.zeros(len(bins)),
        )


@dataclass(frozen=True)
class TreeGrower:
    """Trains trees that predict ``label``. ``copies(ids, n)`` returns the sample weights for a fit's n-th tree."""

    binning: Binning
    copies: Callable[[np.ndarray, int], np.ndarray]
    depth: int
    max_subtree_rows: int

    def grow(self, shards: Shards, fits: np.ndarray, num_rows: int) -> Trees:
        """Train one tree per entry of ``fits``, each on that fit's training subset of the ``num_rows`` rows.

        A tree with no training rows has NaN leaf values.
        """
        trees = Trees.unsplit(fits, self.depth, len(self.binning.edges))
        num_trees = len(fits)
        width = 2**self.depth
        means = np.full((num_trees, 2 * width), np.nan)

        def apply_splits(splits_df: DataFrame) -> list[tuple[int, int, int]]:
            """Store each node's splits in the trees, and return the (tree, node id, row count) of its children."""
            children = []
            for tree, node, payload in sorted(splits_df.collect()):
                splits = np.frombuffer(payload, SPLIT_DTYPE)
                trees.features[tree, splits["node"]] = splits["feature"]
                trees.cuts[tree, splits["node"]] = splits["cut"]
                means[tree, 2 * splits["node"][:, None] + [0, 1]] = splits["means"]
                np.add.at(trees.gains[tree], splits["feature"], splits["gain"])
                if splits["gain"][0] > 0:
                    children += [
                        (tree, 2 * node + side, size)
                        for side, size in enumerate(splits["sizes"][0])
                    ]
            return children

        frontier = [(tree, 1, num_rows) for tree in range(num_trees)]
        small_nodes = []
        for level in range(self.depth):
            large_nodes = {}
            for tree, node, size in frontier:
                if size > self.max_subtree_rows:
                    large_nodes.setdefault(tree, []).append(node)
                else:
                    small_nodes.append((tree, node, trees.path(tree, node)))
            if not large_nodes:
                break
            frontier = apply_splits(
                self._split_large(shards.rows, num_rows, trees, large_nodes, level)
            )
        if small_nodes:
            apply_splits(self._finish_small(shards.rows, num_rows, fits, small_nodes))

        for node in range(2, width):
            means[:, 2 * node] = np.where(
                np.isnan(means[:, 2 * node]), means[:, node], means[:, 2 * node]
            )
        return replace(trees, values=means[:, width:].copy())

    def _split_large(
        self,
        rows: DataFrame,
        num_rows: int,
        trees: Trees,
        large_nodes: dict[int, list[int]],
        level: int,
    ) -> DataFrame:
        """Find the best split for each tree's ``large_nodes`` at ``level``."""

        def split_node(messages: pa.Table) -> pa.Table:
            tree = messages["tree"][0].as_py()
            node = messages["node"][0].as_py()
            partial_hists = np.frombuffer(_concat_payloads(messages)).reshape(
                -1, 2, len(self.binning.edges), BINS, 1
            )
            splits = find_best_splits(
                np.array([node]),
                partial_hists.sum(axis=0),
                np.random.default_rng([tree, node]),
            )
            return pa.table(
                {"tree": [tree], "node": [node], "payload": [splits.tobytes()]}
            )

        num_tasks = compute_num_tasks(
            rows.sparkSession, num_rows, _MIN_TASK_ROWS, MAX_SHARD_ROWS
        )
        hists_df = rows.coalesce(num_tasks).mapInArrow(
            partial(self._report, trees, large_nodes, level), _MESSAGE_SCHEMA
        )
        return (
            hists_df.repartition(num_tasks, "tree", "node")
            .groupBy("tree", "node")
            .applyInArrow(split_node, _MESSAGE_SCHEMA)
        )

    def _report(
        self,
        trees: Trees,
        large_nodes: dict[int, list[int]],
        level: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield this partition's partial histograms for each large node."""
        chunks = (
            _unpack_columns(self._records(chunk))
            for chunk in iter_chunks(batches, CHUNK_ROWS)
        )
        get_sample_id = partial(_tree_index_in_fit, trees.fits)
        for buffered in batched(chunks, MAX_SHARD_ROWS // CHUNK_ROWS):
            unique_folds = np.unique(
                np.concatenate([folds for _, folds, _, _ in buffered])
            )
            buffered = [
                (ids, np.searchsorted(unique_folds, folds), bins, labels)
                for ids, folds, bins, labels in buffered
            ]
            for sample_id, tree_ids in groupby(
                sorted(large_nodes, key=get_sample_id), get_sample_id
            ):
                sample = _BootstrapSample(
                    [(self.copies(ids, sample_id), *rest) for ids, *rest in buffered],
                    unique_folds,
                )
                for tree in tree_ids:
                    nodes = large_nodes[tree]
                    payloads = [
                        hist.tobytes()
                        for hist in sample.histograms(trees, tree, nodes, level)
                    ]
                    yield pa.record_batch(
                        {
                            "tree": [tree] * len(nodes),
                            "node": nodes,
                            "payload": payloads,
                        }
                    )

    def _finish_small(
        self, rows: DataFrame, num_rows: int, fits: np.ndarray, small_nodes: Bundle
    ) -> DataFrame:
        """Build the subtree rooted at each small node and return its splits."""
        spark = rows.sparkSession
        row_dtype = make_row_dtype(len(self.binning.edges))
        num_cores = max(
            1, min(parallelism(spark), num_rows * len(fits) // _MIN_TASK_ROWS)
        )
        num_tasks = (
            num_cores * _BUNDLES_PER_CORE
            if num_rows > self.max_subtree_rows
            else num_cores
        )
        bundles = self._bundles(
            rows,
            num_rows,
            small_nodes,
            min(_BUNDLE_NODES, -(-len(small_nodes) // num_tasks)),
        )

        def emit_bundle_rows(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for records in map(self._records, iter_chunks(batches, CHUNK_ROWS)):
                bins = np.ascontiguousarray(records["bins"].T)
                for bundle_id, bundle in enumerate(bundles):
                    in_bundle = np.zeros(len(records), bool)
                    for path in {path for _, _, path in bundle}:
                        in_bundle |= _matches_path(path, bins)
                    payload = take_unchecked(
                        records, np.flatnonzero(in_bundle)
                    ).tobytes()
                    yield pa.record_batch(
                        {
                            "bundle": pa.array([bundle_id], pa.int32()),
                            "payload": [payload],
                        }
                    )

        def build_subtrees(messages: pa.Table) -> pa.Table:
            records = np.frombuffer(_concat_payloads(messages), row_dtype)
            ids, folds, bins, labels = _unpack_columns(
                records.take(np.argsort(records["id"], kind="stable"))
            )
            subtrees = []
            for tree, node, path in bundles[messages["bundle"][0].as_py()]:
                train_idx = np.flatnonzero(
                    _matches_path(path, bins) & (folds != fits.item(tree))
                )
                weights = self.copies(
                    take_unchecked(ids, train_idx), _tree_index_in_fit(fits, tree)
                )
                nonzero_idx = np.flatnonzero(weights > 0)
                sampled_idx = take_unchecked(train_idx, nonzero_idx)
                node_rows = NodeRows(
                    take_unchecked(bins, sampled_idx),
                    take_unchecked(weights, nonzero_idx),
                    take_unchecked(labels, sampled_idx),
                )
                splits = node_rows.grow(
                    node, self.depth - len(path), np.random.default_rng([tree, node])
                )
                subtrees.append(
                    {"tree": tree, "node": node, "payload": splits.tobytes()}
                )
            return pa.Table.from_pylist(subtrees)

        bundle_rows = rows.mapInArrow(
            emit_bundle_rows, "bundle int, payload binary"
        ).repartitionById(len(bundles), "bundle")
        return bundle_rows.groupBy("bundle").applyInArrow(
            build_subtrees, _MESSAGE_SCHEMA
        )

    def _bundles(
        self, rows: DataFrame, num_rows: int, small_nodes: Bundle, max_nodes: int
    ) -> list[Bundle]:
        """Sort similar nodes together, then greedily assign each to the bundle it adds the fewest sampled rows to."""
        if num_rows <= self.max_subtree_rows:
            return [
                small_nodes[chunk]
                for chunk in chunk_slices(len(small_nodes), max_nodes)
            ]
        fraction = min(
            1.0,
            _SAMPLE_PER_SUBTREE / max(1, self.max_subtree_rows),
            _MAX_SAMPLE / num_rows,
        )
        sample = (
            rows.filter(hash_uniform("id", seed=0) < fraction)
            .select("id", "point")
            .toArrow()
            .sort_by("id")
        )
        bins = self.binning.apply(
            to_matrix(sample["point"]).reshape(sample.num_rows, len(self.binning.edges))
        ).T
        path_masks = {
            path: int.from_bytes(np.packbits(_matches_path(path, bins)).tobytes())
            for _, _, path in small_nodes
        }
        bundles = []
        bundle_masks = []
        capacity = _BUNDLE_SPAN * self.max_subtree_rows * fraction
        open_bundles = deque(maxlen=_OPEN_BUNDLES)
        for tree, node, path in sorted(
            small_nodes, key=lambda entry: path_masks[entry[2]], reverse=True
        ):
            node_mask = path_masks[path]
            candidates = [
                i
                for i in open_bundles
                if (bundle_masks[i] | node_mask).bit_count() <= capacity
            ]
            bundle_id = min(
                candidates,
                key=lambda i: (node_mask & ~bundle_masks[i]).bit_count(),
                default=len(bundles),
            )
            if bundle_id == len(bundles):
                bundles.append([])
                bundle_masks.append(0)
                open_bundles.append(bundle_id)
            bundles[bundle_id].append((tree, node, path))
            bundle_masks[bundle_id] |= node_mask
            if len(bundles[bundle_id]) == max_nodes:
                open_bundles.remove(bundle_id)
        # Schedule the most expensive bundles first to avoid stragglers.
        return sorted(
            bundles,
            key=lambda bundle: -sum(
                path_masks[path].bit_count() for _, _, path in bundle
            ),
        )

    def _records(self, chunk: pa.Table) -> np.ndarray:
        records = np.empty(chunk.num_rows, make_row_dtype(len(self.binning.edges)))
        records["bins"] = self.binning.apply(to_matrix(chunk["point"]))
        for name in ("id", "fold", "label"):
            records[name] = to_vector(chunk[name])
        return records


class _BootstrapSample:
    """A bootstrap sample of a task's rows, shared by one tree from each fit.

    These trees tend to start with the same splits, so histograms are computed per fold and cached by node path.
    """

    def __init__(self, chunks: Sequence[Sequence[np.ndarray]], folds: np.ndarray):
        """Each chunk holds its rows' sample weights, indices into ``folds``, bins and labels."""
        self._folds = folds
        self._parts = []
        self._by_path = {}
        for chunk in chunks:
            sampled_idx = np.flatnonzero(chunk[0] > 0)
            weights, fold_idx, bins, labels = (
                take_unchecked(array, sampled_idx) for array in chunk
            )
            self._parts.append(
                (bins, weights.astype(float), weights * labels, fold_idx)
            )

    def histograms(
        self, trees: Trees, tree: int, nodes: list[int], level: int
    ) -> list[np.ndarray]:
        """Return the histograms of ``nodes`` at ``level``, summed over the tree's training folds."""
        paths = {node: frozenset(trees.path(tree, node)) for node in nodes}
        if uncached := [node for node in nodes if paths[node] not in self._by_path]:
            self._by_path.update(
                zip(
                    map(paths.get, uncached),
                    self._by_fold(trees, tree, uncached, level),
                )
            )
        return [
            self._by_path[paths[node]][..., self._folds != trees.fits[tree]].sum(
                axis=-1
            )
            for node in nodes
        ]

    def _by_fold(
        self, trees: Trees, tree: int, nodes: list[int], level: int
    ) -> list[np.ndarray]:
        num_folds = len(self._folds)
        slot_offsets = np.full(2 << level, -num_folds)
        total = 0
        slot_offsets[nodes] = num_folds * np.arange(len(nodes))
        for bins, weights, label_sums, fold_idx in self._parts:
            slots = (
                take_unchecked(slot_offsets, trees.nodes(tree, bins.T, level))
                + fold_idx
            )
            if not (in_nodes := slots >= 0).all():
                row_idx = np.flatnonzero(in_nodes)
                bins, weights, label_sums, slots = (
                    take_unchecked(array, row_idx)
                    for array in (bins, weights, label_sums, slots)
                )
            total += histograms(
                bins, weights, label_sums, slots, num_folds * len(nodes)
            )
        return np.split(total, len(nodes), axis=-1)


def _tree_index_in_fit(fits: np.ndarray, tree: int) -> int:
    return np.count_nonzero(fits[:tree] == fits[tree])


def _route_rows(
    columns: np.ndarray, features: np.ndarray, cuts: np.ndarray, node: int, levels: int
) -> np.ndarray:
    """Return the node that each row reaches ``levels`` below ``node``. Relies on ids increasing from left to right."""
    goes_right = (columns[features.item(node)] > cuts.item(node)).view(np.uint8)
    if levels == 1:
        return np.add(goes_right, 2 * node, out=goes_right)
    goes_right *= _route_rows(columns, features, cuts, 2 * node + 1, levels - 1)
    return np.maximum(
        goes_right,
        _route_rows(columns, features, cuts, 2 * node, levels - 1),
        out=goes_right,
    )


def _unpack_columns(records: np.ndarray) -> list[np.ndarray]:
    """Return contiguous arrays of ids, folds, bins with shape (features, rows), and labels."""
    return [
        np.ascontiguousarray(records[name].T)
        for name in ("id", "fold", "bins", "label")
    ]


def _matches_path(path: Path, bins: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that satisfy every split in ``path``. ``bins`` has shape (features, rows)."""
    mask = np.ones(bins.shape[1], bool)
    for feature, cut, side in path:
        mask &= bins[feature] > cut if side else bins[feature] <= cut
    return mask


def _concat_payloads(messages: pa.Table) -> bytes:
    # Sort so that floating-point sums do not depend on shuffle order.
    return b"".join(sorted(messages["payload"].to_pylist()))
