"""Customer feature vectors, and the operations on them that the distance-based operators share.

A table of *points* has a unique ``id`` and a ``point``, an array of doubles. Weighted points also have a
``weight``: the number of customers the row represents.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, when, xxhash64

from tillwise.functions.arrays import iter_chunks
from tillwise.operators.scaling import Scaler
from tillwise.runtime import compute_num_blocks, checkpoint, checkpoint_and_count
from tillwise.schemas import SEGMENT_FEATURES

MIN_SHARD_ROWS = 256
MAX_SHARD_ROWS = 1_000_000

# A point is a hot key if its row count exceeds both this threshold and a thousandth of all rows.
HOT_KEY_ROWS = 20_000
_MAX_HOT_KEYS = 1000

# Tree aggregation merges partial results in groups of this size until at most this many are left to collect.
FAN_IN = 32
_PACKED_SCHEMA = "shape array<bigint>, values binary"

CombineFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Points:
    """A DataFrame of points with a known row count, which operators use to size their tasks."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def standardized(
        cls,
        customers: DataFrame,
        features: Sequence[str] = SEGMENT_FEATURES,
        id_col: str = "customer_id",
        carry: Sequence[Column | str] = (),
    ) -> "Points":
        """Build points by standardizing the customer features to z-scores."""
        scaler = Scaler.fit(customers, features)
        return cls(
            customers.select(col(id_col).alias("id"), scaler.point(), *carry),
            scaler.rows,
            len(features),
        )

    def saved(self, df: DataFrame) -> "Points":
        """Checkpoint and count ``df``, and return it as points with the same dimensions."""
        return Points(*checkpoint_and_count(df), self.dimensions)

    def distinct(self, *extra_keys: str) -> "Points":
        """Deduplicate to one weighted row per point, keeping the lowest id. This avoids skew from duplicates."""
        groups = self.rows.groupBy("point", *extra_keys)
        return self.saved(
            groups.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
        )

    def share(
        self, lookup_df: DataFrame, distinct: "Points", crowd_rows: int = HOT_KEY_ROWS
    ) -> DataFrame:
        """Left-join ``lookup_df`` on ``point``, returning each ``id`` and the other lookup columns (null if unmatched).

        The join is salted for hot keys: the few ``distinct`` points with too many duplicates for one task.
        """
        # Putting the hash first lets the join sort numbers instead of arrays.
        customers, lookup_df = (
            df.withColumn("hash", xxhash64("point")) for df in (self.rows, lookup_df)
        )
        customers = customers.select("id", "hash", "point")
        join_keys = ["hash", "point"]
        threshold = max(crowd_rows, self.count // _MAX_HOT_KEYS)
        hot_keys = distinct.rows.filter(col("weight") > threshold).select(
            xxhash64("point"), "weight"
        )
        if self.count > threshold and (key_counts := dict(hot_keys.collect())):
            num_salts = when(
                col("hash").isin(*key_counts), max(key_counts.values()) // threshold + 1
            ).otherwise(1)
            customers = customers.withColumn("salt", pmod(F.hash("id"), num_salts))
            lookup_df = lookup_df.withColumn(
                "salt", explode(sequence(lit(0), num_salts - 1))
            )
            join_keys.append("salt")
        return customers.join(lookup_df, join_keys, "left").drop(*join_keys)

    def sharded(self) -> "Shards":
        """Partition the points into shards whose number and contents depend only on the data, not on cluster size."""
        num_tasks = compute_num_blocks(self.count, MIN_SHARD_ROWS, MAX_SHARD_ROWS)
        return Shards(
            checkpoint(
                self.rows.repartition(num_tasks, "id").sortWithinPartitions("id")
            ),
            num_tasks,
        )


@dataclass(frozen=True)
class Shards:
    """Rows hash-partitioned by ``id`` into checkpointed partitions of bounded size, for iterative algorithms."""

    rows: DataFrame
    tasks: int

    def total(
        self,
        compute_stats: Callable[[pa.Table], np.ndarray],
        fan_in: int = FAN_IN,
        combine: CombineFn = np.add,
    ) -> np.ndarray:
        """Apply ``compute_stats`` to each chunk in one pass and tree-reduce with ``combine`` (addition by default).

        The shape of the array that ``compute_stats`` returns must not depend on the rows.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _combine_and_pack(
                map(compute_stats, iter_chunks(batches, MAX_SHARD_ROWS)), combine
            )

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _combine_and_pack(_unpack_arrays(batches), combine)

        partials = self.rows.mapInArrow(aggregate_partition, _PACKED_SCHEMA)
        num_tasks = self.tasks
        while num_tasks > fan_in:
            num_tasks = -(-num_tasks // fan_in)
            partials = partials.repartition(num_tasks).mapInArrow(
                merge_partials, _PACKED_SCHEMA
            )
        return reduce(combine, _unpack_arrays(partials.toArrow().to_batches())).copy()


def _combine_and_pack(
    partials: Iterator[np.ndarray], combine: CombineFn
) -> Iterator[pa.RecordBatch]:
    if (first := next(partials, None)) is not None:
        total = reduce(combine, partials, first.astype(float))
        yield pa.record_batch(
            {"shape": [list(total.shape)], "values": [total.tobytes()]}
        )


def _unpack_arrays(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.to_pylist():
            yield np.frombuffer(row["values"]).reshape(row["shape"])
