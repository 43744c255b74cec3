"""Storage for a corpus as a single key-ordered stream of token ids, in pages of patched frame-of-reference blocks.

A store is a directory with two tables. Parquet is used only as a container format: it lets Spark commit the files
atomically on any file system, even when executors are lost.

- ``pages``: one file per shard of the stream. Each row holds the encoded ``blocks`` of one or more complete documents
  (see ``pfor``), their ``keys`` and ``lengths``, and the page's ``start`` and ``stop`` offsets within its ``shard``.
- ``shards``: each shard's ``shard_start`` offset in the stream. It is written last and acts as the completion marker.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.arrays import make_partition_mapper, sizes_to_offsets, to_vector
from tillwise.llm import pfor
from tillwise.llm.texts import (
    limit_arrow_batch_size,
    chunk_by_size,
    chunk_texts,
    sanitize_text,
)
from tillwise.llm.tokenizing import TextEncoder
from tillwise.runtime import (
    broadcast_if_small,
    broadcast_object,
    create_local_dataframe,
)

PAGE_TOKENS = 1 << 17

_CHUNK_BYTES = 6 << 20
_PAGE_SCHEMA = "shard int, start bigint, stop bigint, keys array<bigint>, lengths array<bigint>, blocks binary"
_SHARD_SCHEMA = "shard int, shard_start bigint, shard_stop bigint"
# Rows are large and already compressed. Small row groups bound reader memory and let readers skip to an offset.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str,
        end_id: int,
        key_col: str = "doc_id",
        text_col: str = "text",
        percentile: float = pfor.WIDTH_PERCENTILE,
        page_tokens: int = PAGE_TOKENS,
    ) -> "TokenStore":
        """Tokenize each full text, append ``end_id``, and write the ids to a new directory in ascending key order.

        Keys must be integers, and nulls sort last. Rows with duplicate keys are all written, ordered by text hash.
        A null or empty text produces only ``end_id``. ``tokenizer_file`` is read on the driver.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        encoder = broadcast_object(
            spark, TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        )
        schema = to_arrow_schema(StructType.fromDDL(_PAGE_SCHEMA))

        def encode_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
            ):
                ids, counts = encoder.value.encode(rows["text"])
                ids = np.insert(ids, np.cumsum(counts), end_id)
                lengths = counts + 1
                shard = rows["shard"][0].as_py()
                offsets = sizes_to_offsets(lengths)
                for page_slice in chunk_by_size(lengths, page_tokens):
                    start = offsets[page_slice.start]
                    stop = offsets[page_slice.stop]
                    keys = rows["key"][page_slice].to_pylist()
                    blocks = pfor.encode(ids[start:stop], percentile)
                    page = (
                        shard,
                        tokens_written + start,
                        tokens_written + stop,
                        keys,
                        lengths[page_slice].tolist(),
                        blocks,
                    )
                    yield pa.record_batch([[value] for value in page], schema=schema)
                tokens_written += len(ids)

        keyed_texts = docs.select(
            col(key_col).cast("long").alias("key"),
            sanitize_text(text_col).alias("text"),
        )
        sort_cols = [asc_nulls_last("key"), xxhash64("text")]
        # Use the input partition id as the final tiebreaker, so that heavily duplicated rows still spread across shards.
        shards = (
            keyed_texts.withColumn("origin", spark_partition_id())
            .repartitionByRange(*sort_cols, "origin")
            .drop("origin")
        )
        shards = shards.sortWithinPartitions(*sort_cols).withColumn(
            "shard", spark_partition_id()
        )
        shards.mapInArrow(encode_pages, _PAGE_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{path}/pages")

        store = cls(spark, path)
        shard_sizes = (
            store._table("pages", _PAGE_SCHEMA)
            .groupBy("shard")
            .agg(F.max("stop").alias("size"))
        )
        shard_sizes = shard_sizes.toArrow().sort_by("shard")
        shard_offsets = sizes_to_offsets(to_vector(shard_sizes["size"])).tolist()
        manifest = create_local_dataframe(
            spark,
            zip(shard_sizes["shard"].to_pylist(), shard_offsets, shard_offsets[1:]),
            _SHARD_SCHEMA,
        )
        manifest.coalesce(1).write.parquet(f"{path}/shards")
        return store

    def documents(self) -> DataFrame:
        """Return each document's ``key``, ``start`` offset in the stream and ``token_ids``, including the end id."""

        def build_token_lists(ids: np.ndarray, offsets: np.ndarray) -> dict:
            return {
                "token_ids": pa.ListArray.from_arrays(
                    offsets, pa.array(ids, pa.int32())
                )
            }

        return self._per_document(build_token_lists, "token_ids array<int>")

    def checksums(self) -> DataFrame:
        """Return each document's ``key``, ``start``, ``n_tokens`` and the CRC-32 of its ids as little-endian uint32."""

        def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> dict:
            documents = np.split(ids.astype("<u4", copy=False), offsets[1:-1])
            return {
                "n_tokens": list(map(len, documents)),
                "ids_crc32": list(map(zlib.crc32, documents)),
            }

        return self._per_document(
            compute_checksums, "n_tokens bigint, ids_crc32 bigint"
        )

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the token range ``[start, stop)``, returning the ``start`` and ``token_ids`` of each page's portion.

        Only the shards that overlap the range are read, and only the overlapping blocks are decoded.
        """

        def decode_pages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for page in batch.to_pylist():
                slice_start = max(start, page["start"])
                ids = pa.array(
                    pfor.decode(
                        page["blocks"],
                        slice_start - page["start"],
                        stop - page["start"],
                    ),
                    pa.int32(),
                )
                yield pa.record_batch(
                    {
                        "start": [slice_start],
                        "token_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
                    }
                )

        shards = self._table("shards", _SHARD_SCHEMA).where(
            (col("shard_start") < stop) & (col("shard_stop") > start)
        )
        min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
        pages = self._placed(
            self._table("pages", _PAGE_SCHEMA).where(
                col("shard").between(min_shard, max_shard)
            )
        )
        pages = pages.where(
            greatest("start", lit(start)) < least("stop", lit(stop))
        ).select("start", "blocks")
        return pages.mapInArrow(
            make_partition_mapper(decode_pages), "start bigint, token_ids array<int>"
        )

    def _per_document(
        self, build_columns: Callable[[np.ndarray, np.ndarray], dict], schema: str
    ) -> DataFrame:
        """Decode each page and call ``build_columns`` on its token ids and offsets to produce one row per document."""

        def decode_pages(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for page in batch.to_pylist():
                offsets = sizes_to_offsets(page["lengths"])
                base_columns = {
                    "key": pa.array(page["keys"], pa.int64()),
                    "start": page["start"] + offsets[:-1],
                }
                yield pa.record_batch(
                    base_columns | build_columns(pfor.decode(page["blocks"]), offsets)
                )

        pages = self._placed(self._table("pages", _PAGE_SCHEMA))
        return pages.mapInArrow(
            make_partition_mapper(decode_pages), f"key bigint, start bigint, {schema}"
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    def _placed(self, pages: DataFrame) -> DataFrame:
        """Convert each page's ``start`` and ``stop`` from shard-relative to global stream offsets."""
        shards = self._table("shards", _SHARD_SCHEMA)
        pages = pages.join(broadcast_if_small(shards, shards.count()), "shard")
        return pages.withColumns(
            {
                col_name: col("shard_start") + col(col_name)
                for col_name in ("start", "stop")
            }
        )
