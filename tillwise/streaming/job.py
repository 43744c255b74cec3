"""Shared support for streaming jobs: directory layout, triggers and skew-tolerant deduplication."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillwise.functions.arrays import to_vector
from tillwise.runtime import sql_settings

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Tracking the state row count for progress metrics costs an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Changelog checkpointing makes frequent commits cheap, but a restart must replay the changelog. An availableNow job
# restarts on every run, so it checkpoints RocksDB snapshots instead.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Spark shuffles every row to its key's state partition. To limit skew, duplicates are first dropped within each
    task, so even a hot key on a third of all rows reaches the state store once per Arrow batch. Only the key columns
    are sent to Python.
    """

    def is_first_in_batch(*key_arrays: pa.Array) -> pa.Array:
        row_indices = np.arange(len(key_arrays[0]))
        indexed_keys = pa.table([*key_arrays, row_indices], [*keys, "place"])
        first_occurrences = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("place", "min")]
        )
        return pa.array(np.isin(row_indices, to_vector(first_occurrences["place_min"])))

    return stream.filter(
        arrow_udf(is_first_in_batch, "boolean").asNondeterministic()(*keys)
    ).dropDuplicates(keys)


@dataclass(frozen=True)
class StreamJob:
    """Base class for jobs that stream files from ``inbox`` and write a table and a checkpoint under ``output``.

    Without a trigger ``interval``, such as "1 minute", the job processes the available files and stops. When
    restarted with the same directories, it resumes from its checkpoint. Replaying a batch is idempotent.
    """

    spark: SparkSession
    inbox: str
    output: str
    files_per_batch: int = 1000
    interval: str | None = None

    @property
    def table_folder(self) -> str:
        return f"{self.output}/table"

    def arrivals(self, schema: StructType) -> DataFrame:
        """Read the Parquet files in ``inbox`` as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(self.inbox, recursiveFileLookup=True)

    def append(self, df: DataFrame) -> StreamingQuery:
        """Append each row to the table exactly once, using the commit log of Spark's file sink."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.table_folder)
        )

    def for_each_batch(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent per batch ID."""
        return self._start(
            df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with RocksDB state unless the session overrides it. A query keeps its initial settings."""
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        defaults = _STATE_STORE_SETTINGS | {
            _CHANGELOG_CHECKPOINTING_KEY: "true" if self.interval else "false"
        }
        missing_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        with sql_settings(self.spark, missing_settings):
            return writer.start(checkpointLocation=f"{self.output}/progress")
