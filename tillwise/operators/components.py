"""Connected components by randomized contraction (Boegeholz, Brand and Todor, 2020).

Each node merges into the neighbor with the lowest hash, which shrinks the graph by a constant fraction for any
topology, including long chains. No step collects a node's neighbors or a component's members.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwise.functions.arrays import iter_chunks, to_vector
from tillwise.operators.skew import spread_join
from tillwise.runtime import checkpoint_and_count, write_through

MAX_TASK_EDGES = 200_000

# Disable auto-broadcast: id tables look small on disk, so Spark would collect and broadcast several per iteration.
_shuffled_join = partial(spread_join, auto_broadcast=False)


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, identified by its minimum node id."""
    edges, num_edges = checkpoint_and_count(edges.toDF("a", "b"))
    contractions = []
    while num_edges > max_task_edges:
        # The endpoint with the lower hash in this iteration is a candidate merge target for both endpoints.
        iteration = lit(len(contractions))
        min_endpoint = least(
            *[struct(xxhash64(iteration, end), col(end).alias("node")) for end in "ab"]
        )
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        node_mapping = write_through(
            candidates.groupBy("node").agg(F.min("first")["node"].alias("component"))
        )
        contractions.append(node_mapping)
        partly_relabeled = write_through(
            _relabel_and_reverse_edges(edges, node_mapping).distinct()
        )
        relabeled = _relabel_and_reverse_edges(partly_relabeled, node_mapping).filter(
            "a != b"
        )
        edges = write_through(
            relabeled.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )
        num_edges = edges.count()

    def solve_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, num_edges):
            nodes, endpoints = np.unique(
                [to_vector(chunk["a"]), to_vector(chunk["b"])], return_inverse=True
            )
            yield pa.record_batch(
                {
                    "node": nodes,
                    "component": nodes[
                        local_connected_components(
                            len(nodes), *endpoints.reshape(2, -1)
                        )
                    ],
                }
            )

    components = edges.coalesce(1).mapInArrow(
        solve_locally, "node bigint, component bigint"
    )
    if not contractions:
        return components
    for node_mapping in reversed(contractions):
        expanded = _shuffled_join(
            node_mapping,
            components.toDF("component", "root"),
            ["component"],
            "node",
            "left",
        )
        components = write_through(
            expanded.select("node", coalesce("root", "component").alias("component"))
        )
    min_nodes = components.groupBy("component").agg(F.min("node").alias("lowest"))
    return _shuffled_join(components, min_nodes, ["component"], "node").select(
        "node", col("lowest").alias("component")
    )


def _relabel_and_reverse_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    """Replace each edge's source with the node it merged into, then reverse the edge."""
    return _shuffled_join(
        edges, node_mapping.toDF("a", "moved"), ["a"], "b"
    ).selectExpr("b AS a", "moved AS b")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node id in each node's component, for an in-memory graph of ``num_nodes`` nodes."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
