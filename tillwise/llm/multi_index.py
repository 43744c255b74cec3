"""Approximate maximum inner product search using an inverted multi-index.

The inverted lists are concatenated and split into evenly sized *shards*, so a large cell spans several shards. Each
query traverses the cells in order of distance and probes only the shards that contain them. A hot shard is replicated
across several salted partitions (*lanes*), so every task reranks a bounded number of entries for a bounded number of
queries.

Ties are broken by the smaller id, so only the first few duplicates of a vector can ever be returned. A search reranks
only those, which keeps its cost from growing quadratically with the number of duplicates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillwise.functions.arrays import (
    make_partition_mapper,
    top_k_indices_per_group,
    sizes_to_offsets,
    concat_ranges,
    chunk_slices,
    to_matrix,
    to_vector,
)
from tillwise.llm.codebooks import Codebooks
from tillwise.operators.ordering import top_ranked
from tillwise.operators.skew import spread_join
from tillwise.runtime import (
    broadcast_object,
    create_local_dataframe,
    compute_num_tasks,
    write_through,
)

MAX_CENTROIDS = 1024
SHARD_ROWS = 8192
LANE_QUERIES = 2048

_ROWS_PER_CELL = 16
_MIN_SHARD_ROWS = 1024
_MIN_WALK_QUERIES = 64
_QUERY_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 8192
_CANDIDATE_SCHEMA = "query_id bigint, id bigint, score double"


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return one valid ``id`` and ``vector`` row per integer key.

    Rows are dropped if the key or vector is null, or if the vector is empty, all zero, or has a null or non-finite
    component. Rows with the same key are deduplicated by keeping the greatest vector.
    """
    df = df.select(
        col(key_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall(
        "vector", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


@dataclass(frozen=True)
class MultiIndex:
    entries: DataFrame  # Columns: ``id``, ``vector`` and ``cell``
    dimensions: int
    codebooks: Codebooks | None  # None if the index is empty
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        max_sample_values: int = 1 << 21,
    ) -> "MultiIndex":
        """Index the rows from ``select_valid_vectors`` that have the most common vector length.

        Vectors of other lengths are dropped because their inner product with the indexed ones is undefined. Each
        codebook has at most MAX_CENTROIDS centroids and is fitted on a sample of ``max_sample_values`` components.
        """
        vectors_df = write_through(select_valid_vectors(df, key_col, vector_col))
        length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
        dimensions, num_vectors = length_counts_df.orderBy(
            desc("count"), "length"
        ).first() or (0, 0)
        if not num_vectors:
            return cls(
                vectors_df.withColumn("cell", lit(0)), 0, None, np.zeros(0, np.int64)
            )
        vectors_df = vectors_df.filter(size("vector") == dimensions)
        sample = _sample(
            vectors_df, num_vectors, max(1, max_sample_values // dimensions)
        )
        num_centroids = min(
            MAX_CENTROIDS, math.ceil(math.sqrt(num_vectors / _ROWS_PER_CELL))
        )
        codebooks = Codebooks.fit(to_matrix(sample["vector"]), num_centroids)

        @arrow_udf("int")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells_of(to_matrix(vectors)), pa.int32())

        entries_df = write_through(
            vectors_df.withColumn("cell", assign_cells("vector"))
        )
        return cls(
            entries_df, dimensions, codebooks, _cell_sizes(entries_df, codebooks)
        )

    def contenders(self, k: int) -> "MultiIndex":
        """Return the index without the duplicate vectors that cannot appear in any query's top ``k``.

        The ``k + 1`` smallest ids are kept for each vector, since one of them may be the query's own id.
        """
        hashed_df = self.entries.withColumn("hash", xxhash64("vector"))
        if hashed_df.groupBy("hash").count().filter(col("count") > k + 1).isEmpty():
            return self
        pruned_df = write_through(
            top_ranked(hashed_df, ["id"], k + 1, ["hash", "cell", "vector"]).drop(
                "hash", "rank"
            )
        )
        return replace(
            self, entries=pruned_df, cell_sizes=_cell_sizes(pruned_df, self.codebooks)
        )

    def search(
        self,
        queries_df: DataFrame,
        k: int,
        key_col: str = "vec_id",
        vector_col: str = "embedding",
        recall: float = 0.96,
        max_trial_queries: int = 256,
        shard_rows: int = SHARD_ROWS,
        lane_queries: int = LANE_QUERIES,
    ) -> DataFrame:
        """Return the approximate top ``k`` entries per query as ``query_id``, 1-based ``rank``, ``id`` and ``score``.

        Queries are filtered by ``select_valid_vectors`` and must match the index's vector length. A query never matches
        the entry with its own key. Scores are double-precision inner products, with ties broken by the smaller id. If
        there are fewer than ``k`` other entries, all are returned.

        The number of candidates to rerank is calibrated first: up to ``max_trial_queries`` queries are answered by
        brute force over all entries, and the probe depth is set to reach the target ``recall`` on their true neighbors.
        """
        spark = queries_df.sparkSession
        queries_df = write_through(
            select_valid_vectors(queries_df, key_col, vector_col).filter(
                size("vector") == self.dimensions
            )
        )
        if not (num_queries := queries_df.count()):
            return _top_k_per_query(
                create_local_dataframe(spark, [], _CANDIDATE_SCHEMA), k
            )
        index = self.contenders(k)
        num_entries = int(index.cell_sizes.sum())
        num_candidates = max(
            k + 1,
            index._entries_needed(
                _sample(queries_df, num_queries, max_trial_queries), k, recall
            ),
        )
        num_shards = compute_num_tasks(spark, num_entries, _MIN_SHARD_ROWS, shard_rows)
        shard_rows = -(-num_entries // num_shards)
        # Traversal is far more expensive than the query size suggests, so the scan's input splits would be too coarse.
        repartitioned_df = queries_df.repartition(
            compute_num_tasks(spark, num_queries, _MIN_WALK_QUERIES, lane_queries), "id"
        )
        probes_df, entries_df = write_through(
            index._visits(repartitioned_df, num_candidates, shard_rows)
        ), index._sharded(shard_rows)

        lanes = probes_df.groupBy("shard").agg(
            ceil(count("*") / lane_queries).alias("lanes")
        )
        probes_df, entries_df = (
            spread_join(df, lanes, ["shard"], "id", table_rows=num_shards)
            for df in (probes_df, entries_df)
        )
        probes_df = probes_df.withColumn("lane", pmod(xxhash64("id"), "lanes")).drop(
            "lanes"
        )
        entries_df = entries_df.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        ).drop("lanes")
        lanes = probes_df.groupBy("shard", "lane").cogroup(
            entries_df.groupBy("shard", "lane")
        )
        return _top_k_per_query(
            lanes.applyInArrow(
                lambda probes, entries: _rerank(probes, entries, k), _CANDIDATE_SCHEMA
            ),
            k,
        )

    def _entries_needed(self, trial_queries: pa.Table, k: int, recall: float) -> int:
        """Return the number of candidates per query needed to reach the target ``recall`` on the trial queries."""
        query_ids = to_vector(trial_queries["id"])
        query_vectors = to_matrix(trial_queries["vector"]).astype(float)

        def search_brute_force(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            entry_ids = to_vector(batch["id"])
            entry_vectors = to_matrix(batch["vector"]).astype(float)
            top_k, entry_indices = _top_k_from_scores(
                query_vectors @ entry_vectors.T,
                query_ids,
                query_vectors,
                entry_ids,
                entry_vectors,
                k,
            )
            yield top_k.append_column("cell", batch["cell"].take(entry_indices))

        candidates_df = self.entries.mapInArrow(
            make_partition_mapper(search_brute_force), f"{_CANDIDATE_SCHEMA}, cell int"
        )
        neighbors = (
            top_ranked(candidates_df, [desc("score"), "id"], k, ["query_id"])
            .select("query_id", "cell")
            .toArrow()
        )
        neighbor_query_ids, cells = map(to_vector, neighbors.columns)
        probe_depths = [0]
        for query_id, query in zip(query_ids, query_vectors):
            distances = np.add.outer(*self.codebooks.distances(query)).ravel()
            probe_depths += [
                self.cell_sizes[distances < distances[cell]].sum()
                for cell in cells[neighbor_query_ids == query_id]
            ]
        return int(np.quantile(probe_depths, recall, method="higher")) + 1

    def _sharded(self, shard_rows: int) -> DataFrame:
        """Assign each entry a ``shard``, using a hash of its id as its position in the cell's inverted list."""
        cells = np.flatnonzero(self.cell_sizes)
        cell_ranges = {
            "cell": cells,
            "start": sizes_to_offsets(self.cell_sizes)[cells],
            "size": self.cell_sizes[cells],
        }
        joined_df = self.entries.join(
            broadcast(self.entries.sparkSession.createDataFrame(pa.table(cell_ranges))),
            "cell",
        )
        shard = expr(f"(start + pmod(xxhash64(id), size)) div {shard_rows}")
        return joined_df.select("id", "vector", "cell", shard.alias("shard"))

    def _visits(
        self, queries_df: DataFrame, num_candidates: int, shard_rows: int
    ) -> DataFrame:
        """Return one row per query and probed ``shard``, with the ``cells`` to probe in that shard."""
        index_broadcast = broadcast_object(
            queries_df.sparkSession, (self.codebooks, self.cell_sizes)
        )

        def generate_probes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            codebooks, cell_sizes = index_broadcast.value
            size_list = cell_sizes.tolist()
            offsets = sizes_to_offsets(cell_sizes)
            first_shards = offsets[:-1] // shard_rows
            last_shards = (offsets[1:] - 1) // shard_rows
            chunk_size = max(
                1,
                min(
                    _QUERY_BATCH_SIZE,
                    MAX_CENTROIDS**2 // min(num_candidates, len(cell_sizes)),
                ),
            )
            for queries in (
                batch[chunk]
                for batch in batches
                for chunk in chunk_slices(len(batch), chunk_size)
            ):
                cells_per_query = [
                    sorted(codebooks.traverse(query, size_list, num_candidates))
                    for query in to_matrix(queries["vector"])
                ]
                cells = np.concatenate(cells_per_query)
                query_indices = np.repeat(
                    np.arange(len(queries)), list(map(len, cells_per_query))
                )
                shard_counts = last_shards[cells] - first_shards[cells] + 1
                shards = concat_ranges(first_shards[cells], shard_counts)
                cells = cells.repeat(shard_counts)
                query_indices = query_indices.repeat(shard_counts)
                group_starts = np.flatnonzero(
                    np.diff(query_indices, prepend=-1) | np.diff(shards, prepend=-1)
                )
                cell_lists = pa.ListArray.from_arrays(
                    np.append(group_starts, len(cells)), cells.astype(np.int32)
                )
                probes = queries.take(query_indices[group_starts])
                yield probes.append_column(
                    "shard", pa.array(shards[group_starts])
                ).append_column("cells", cell_lists)

        vector_type = queries_df.schema["vector"].dataType.simpleString()
        return queries_df.mapInArrow(
            generate_probes,
            f"id bigint, vector {vector_type}, shard bigint, cells array<int>",
        )


def _cell_sizes(entries_df: DataFrame, codebooks: Codebooks) -> np.ndarray:
    cells, sizes = map(to_vector, entries_df.groupBy("cell").count().toArrow().columns)
    return np.bincount(cells, sizes, codebooks.cell_count).astype(np.int64)


def _sample(vectors_df: DataFrame, num_vectors: int, limit: int) -> pa.Table:
    """Sample at most ``limit`` of the ``num_vectors`` vectors, selected and ordered by a hash of their ids."""
    oversampled_df = vectors_df.filter(
        pmod(xxhash64("id"), lit(num_vectors)) < 2 * limit + 64
    )
    return oversampled_df.orderBy(F.hash("id"), "id").limit(limit).toArrow()


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_ranked(candidates_df, [desc("score"), "id"], k, ["query_id"]).select(
        "query_id", "rank", "id", "score"
    )


def _rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries from the cells it probes in one shard."""
    if not len(probes) or not len(entries):
        return pa.table(
            {
                "query_id": np.zeros(0, np.int64),
                "id": np.zeros(0, np.int64),
                "score": np.zeros(0),
            }
        )
    entries = entries.sort_by("cell")
    entry_cells = to_vector(entries["cell"])
    entry_ids = to_vector(entries["id"])
    entry_vectors = to_matrix(entries["vector"]).astype(float)
    result_batches = []
    for chunk in chunk_slices(len(probes), _QUERY_BATCH_SIZE):
        query_vectors = to_matrix(probes["vector"][chunk]).astype(float)
        cell_lists = probes["cells"][chunk].combine_chunks()
        probed_cells = to_vector(cell_lists.flatten())
        query_indices = np.repeat(
            np.arange(len(cell_lists)), to_vector(cell_lists.value_lengths())
        )
        order = np.argsort(probed_cells, kind="stable")
        probed_cells, group_starts = np.unique(probed_cells[order], return_index=True)
        starts = np.searchsorted(entry_cells, probed_cells)
        stops = np.searchsorted(entry_cells, probed_cells, side="right")
        scores = np.full((len(query_vectors), len(entry_vectors)), -np.inf)
        for rows, start, stop in zip(
            np.split(query_indices[order], group_starts[1:]), starts, stops
        ):
            scores[rows, start:stop] = query_vectors[rows] @ entry_vectors[start:stop].T
        result_batches.append(
            _top_k_from_scores(
                scores,
                to_vector(probes["id"][chunk]),
                query_vectors,
                entry_ids,
                entry_vectors,
                k,
            )[0]
        )
    return pa.Table.from_batches(result_batches)


def _top_k_from_scores(
    scores: np.ndarray,
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    entry_ids: np.ndarray,
    entry_vectors: np.ndarray,
    k: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the top ``k`` matches per row of ``scores`` and their entry indices. ``-inf`` marks an unscored pair.

    Matrix multiplication may round equal sums differently, so scores above or within rounding error of the k-th are
    recomputed in a fixed summation order. This makes identical vectors tie exactly.
    """
    scores[query_ids[:, None] == entry_ids] = -np.inf
    kth_scores = np.partition(scores, -min(k, len(entry_ids)))[
        :, -min(k, len(entry_ids))
    ]
    tolerance = (
        4
        * np.finfo(float).eps
        * query_vectors.shape[1]
        * np.abs(query_vectors).sum(axis=1)
        * np.abs(entry_vectors).max()
    )
    query_indices, entry_indices = np.nonzero(
        scores >= np.maximum(kth_scores - tolerance, np.finfo(float).min)[:, None]
    )
    exact_scores = np.empty(len(query_indices))
    for chunk in chunk_slices(len(query_indices), _PAIR_BATCH_SIZE):
        exact_scores[chunk] = (
            query_vectors[query_indices[chunk]] * entry_vectors[entry_indices[chunk]]
        ).cumsum(axis=1)[:, -1]
    top_k = top_k_indices_per_group(
        query_indices, [-exact_scores, entry_ids[entry_indices]], k
    )
    columns = {
        "query_id": query_ids[query_indices[top_k]],
        "id": entry_ids[entry_indices[top_k]],
        "score": exact_scores[top_k],
    }
    return pa.record_batch(columns), entry_indices[top_k]
