"""Detect benchmark contamination by matching every word window in a corpus against a broadcast set of test n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Windows are looked up by a
rolling hash, and every hit is verified word by word. If the benchmark fits in one broadcast, the corpus is read once
and never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    flatten,
    floor,
    octet_length,
    sha2,
    size,
    struct,
    xxhash64,
)

from tillwise.functions.arrays import sizes_to_offsets, concat_ranges, to_vector
from tillwise.llm.columns import get_packed_column, pack_columns, unpack_columns
from tillwise.llm.texts import compute_text_columns, sanitize_text
from tillwise.llm.words import (
    LOWER_ALPHANUMERIC_TABLE,
    SPANS_TYPE,
    Words,
    from_spans,
    rolling_hashes,
)
from tillwise.operators.ordering import add_running_sums, assign_range_slices
from tillwise.operators.skew import spread_join
from tillwise.runtime import broadcast_object, write_through

WINDOW_WORDS = 10
MAX_INDEX_BYTES = 8 << 20

_FILTER_SHIFT = np.uint64(41)
_ITEM_OVERHEAD_BYTES = 16
_DIGEST_COST_IN_HITS = 4
_HIT_COLS = ("hit_spans", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add columns describing each document's overlap with the benchmark.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by matching windows; their ``hit_spans``; the distinct matching
    ``item_ids``, as sorted strings; ``contaminated``; and ``clean_text``, the text with the spans removed.

    Null and empty texts in either input have no words, and a null text yields an empty ``clean_text``. Each document
    row is evaluated independently. Benchmark rows with the same key count as one item. Items with a null key still
    match but are omitted from ``item_ids``.

    Each broadcast covers at most ``max_index_bytes`` of benchmark text plus one item. A larger benchmark is sharded,
    with one corpus scan per shard. Only the hits are materialized between scans, never the document texts.
    """
    rows, result_cols = _scan_documents(
        docs,
        text,
        _build_indexes(benchmark, item_key, item_text, window_words, max_index_bytes),
    )
    return unpack_columns(rows, **result_cols, contaminated=result_cols["n_hit"] > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    rows, result_cols = _scan_documents(
        docs,
        text,
        _build_indexes(benchmark, item_key, item_text, window_words, max_index_bytes),
    )
    return unpack_columns(rows.filter(result_cols["n_hit"] == 0))


@dataclass(frozen=True)
class _WindowSet:
    """Hash index of the distinct benchmark windows of one length."""

    length: int
    may_occur: (
        np.ndarray
    )  # bitmap prefilter on the leading hash bits; lets most windows skip searching ``hashes``
    hashes: np.ndarray  # sorted
    spellings: pa.Array  # normalized text of each window
    item_starts: (
        np.ndarray
    )  # each window's start offset in ``items``, followed by the total length
    items: np.ndarray

    @classmethod
    def of(
        cls, words: Words, word_hashes: np.ndarray, starts: np.ndarray, length: int
    ) -> "_WindowSet":
        hashes = rolling_hashes(word_hashes, length)[starts]
        order = np.argsort(hashes)
        starts, hashes = starts[order], hashes[order]
        encoded = _extract_window_texts(words, starts, length).dictionary_encode()
        window_ids = to_vector(encoded.indices)
        _, first_indices, counts = np.unique(
            window_ids, return_index=True, return_counts=True
        )
        prefilter = np.zeros(1 << (64 - int(_FILTER_SHIFT)), bool)
        prefilter[hashes >> _FILTER_SHIFT] = True
        items = words.text_of(starts[np.argsort(window_ids)]).astype(np.int32)
        bitmap = np.packbits(prefilter, bitorder="little")
        return cls(
            length,
            bitmap,
            hashes[first_indices],
            encoded.dictionary,
            sizes_to_offsets(counts),
            items,
        )

    def occurrences(
        self, words: Words, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and window ID of every verified match that lies within a single text."""
        hashes = rolling_hashes(word_hashes, self.length)
        bit_indices = (hashes >> _FILTER_SHIFT).astype(np.int32)
        starts = np.flatnonzero(
            self.may_occur[bit_indices >> 3] >> (bit_indices & 7) & 1
        )
        starts = starts[
            words.text_of(starts) == words.text_of(starts + self.length - 1)
        ]
        low, high = (
            np.searchsorted(self.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        starts, window_ids = np.repeat(starts, high - low), concat_ranges(
            low, high - low
        )
        is_match = to_vector(
            pc.equal(
                _extract_window_texts(words, starts, self.length),
                self.spellings.take(window_ids),
            )
        )
        return starts[is_match], window_ids[is_match]

    def items_of(self, window_ids: np.ndarray) -> np.ndarray:
        window_ids = np.unique(window_ids)
        starts = self.item_starts[window_ids]
        return np.unique(
            self.items[concat_ranges(starts, self.item_starts[window_ids + 1] - starts)]
        )


@dataclass(frozen=True)
class BenchmarkIndex:
    keys: list[str | None]
    window_sets: list[_WindowSet]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "BenchmarkIndex":
        words = Words.of(items["text"].combine_chunks(), LOWER_ALPHANUMERIC_TABLE)
        (word_hashes,), lengths = words.hashes(), np.minimum(words.counts, window_words)
        window_sets = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            starts = concat_ranges(
                words.firsts[:-1],
                np.where(lengths == length, words.counts - length + 1, 0),
            )
            window_sets.append(_WindowSet.of(words, word_hashes, starts, length))
        return cls(items["key"].to_pylist(), window_sets)

    def scan(
        self, texts: pa.Array, prior_spans: pa.Array, prior_item_ids: pa.Array
    ) -> dict:
        """Match ``texts`` against this benchmark shard and merge the hits with those from earlier shards."""
        words = Words.of(texts, LOWER_ALPHANUMERIC_TABLE)
        (word_hashes,) = words.hashes()
        hits = [from_spans(prior_spans, words)]
        item_ids = [set(ids or ()) for ids in prior_item_ids.to_pylist()]
        for window_set in self.window_sets:
            starts, window_ids = window_set.occurrences(words, word_hashes)
            hits.append((starts, starts + window_set.length))
            text_indices, offsets = np.unique(words.text_of(starts), return_index=True)
            for text_index, matched_windows in zip(
                text_indices, np.split(window_ids, offsets[1:])
            ):
                item_ids[text_index].update(
                    self.keys[item] for item in window_set.items_of(matched_windows)
                )
        cleaned = words.cut(*np.hstack(hits))
        return {
            "n_words": words.counts,
            "n_hit": cleaned.removed,
            "hit_spans": cleaned.spans,
            "item_ids": [sorted(keys - {None}) for keys in item_ids],
            "clean_text": cleaned.rest,
        }


def _extract_window_texts(words: Words, starts: np.ndarray, length: int) -> pa.Array:
    bounds = zip(
        words.spaced_starts[starts].tolist(),
        words.spaced_starts[starts + length].tolist(),
    )
    return pa.array(
        (words.spaced[start:stop] for start, stop in bounds),
        pa.large_binary(),
        size=len(starts),
    )


def _build_indexes(
    benchmark: DataFrame, key: str, text: str, window_words: int, max_bytes: int
) -> Iterator[BenchmarkIndex]:
    """Yield one index per benchmark shard. Always yields at least one."""
    items = benchmark.select(
        col(key).cast("string").alias("key"), sanitize_text(text).alias("text")
    ).distinct()
    item_bytes = octet_length(concat_ws("", "key", "text")) + _ITEM_OVERHEAD_BYTES
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        yield BenchmarkIndex.of(items.toArrow(), window_words)
        return
    order = [xxhash64("key", "text")]
    with_offsets = add_running_sums(
        assign_range_slices(items, order), order, end=item_bytes
    )
    shards = write_through(
        with_offsets.select("key", "text", floor(col("end") / max_bytes).alias("part"))
    )
    for (shard_id,) in shards.select("part").distinct().collect():
        yield BenchmarkIndex.of(
            shards.filter(col("part") == shard_id).toArrow(), window_words
        )


def _scan_documents(
    docs: DataFrame, text: str, indexes: Iterator[BenchmarkIndex]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the packed documents and column expressions for their combined results across all indexes."""
    rows = pack_columns(
        docs, hit_spans=array().cast(SPANS_TYPE), item_ids=array().cast("array<string>")
    )
    result_cols, prior_hits = _build_hit_columns(rows, text, next(indexes)), []
    for index in indexes:
        hits = rows.select(
            _digest(get_packed_column(text)).alias("digest"),
            *[result_cols[name].alias(name) for name in _HIT_COLS],
        )
        prior_hits.append(write_through(hits.filter(size("hit_spans") > 0).distinct()))
        result_cols = _build_hit_columns(rows, text, index)
    return (
        _join_hits(docs, text, reduce(DataFrame.union, prior_hits))
        if prior_hits
        else rows
    ), result_cols


def _digest(text: Column | str) -> Column:
    return sha2(sanitize_text(text), 256)


def _join_hits(docs: DataFrame, text: str, hits: DataFrame) -> DataFrame:
    """Pack the documents and left-join ``_HIT_COLS`` on text digest. ``hits`` has one row per ``digest`` and shard."""
    merged = write_through(
        hits.groupBy("digest").agg(
            *[flatten(collect_list(name)).alias(name) for name in _HIT_COLS]
        )
    )
    broadcast_cost = (
        merged.agg(
            F.sum(size("hit_spans") + size("item_ids") + _DIGEST_COST_IN_HITS)
        ).first()[0]
        or 0
    )
    # Salt with a hash of the whole row to reduce skew from duplicate texts when the hits are too large to broadcast.
    rows = pack_columns(
        docs, digest=_digest(text), row_hash=xxhash64(struct("*").cast("string"))
    )
    return spread_join(rows, merged, ["digest"], "row_hash", "left", broadcast_cost)


def _build_hit_columns(
    rows: DataFrame, text: str, index: BenchmarkIndex
) -> dict[str, Column]:
    broadcast_index = broadcast_object(rows.sparkSession, index)
    schema = f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>, clean_text string"
    return compute_text_columns(
        lambda *columns: broadcast_index.value.scan(*columns),
        schema,
        get_packed_column(text),
        *_HIT_COLS,
    )
