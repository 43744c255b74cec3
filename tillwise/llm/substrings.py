"""Cross-document substring deduplication by iterative window doubling.

A window can only be duplicated if every shorter window inside it is. The first pass therefore compares all short
windows. Each later pass doubles the window length and checks only the spans in which every window matched, until no
candidates remain or the target length is reached.

Each pass hashes windows into buckets of bounded size. Duplicates within a chunk are resolved map-side, and only the
windows with the smallest key are shuffled for comparison, so a passage shared by most documents does not skew its
bucket. Pruning passes use 64-bit hashes map-side and shuffle 32 bits; collisions only add false positives that the next
pass removes. Decisive passes, which determine the result, compare 128-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    size,
)

from tillwise.functions.arrays import (
    make_partition_mapper,
    concat_ranges,
    hash_keys,
    to_vector,
)
from tillwise.llm.columns import get_packed_column, pack_columns, unpack_columns
from tillwise.llm.parcels import PACKED_RECORDS_SCHEMA, reduce_by_bucket, pack_records
from tillwise.llm.texts import (
    compute_text_columns,
    limit_arrow_batch_size,
    chunk_texts,
    sanitize_text,
)
from tillwise.llm.words import SPANS_TYPE, Words, from_spans, to_spans, rolling_hashes
from tillwise.runtime import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    create_local_dataframe,
    write_through,
)

WINDOW_WORDS = 50
FIRST_WINDOW_WORDS = 13

_CHUNK_BYTES = 6 << 20
_TEXT_BYTES_PER_BUCKET = 6 << 20
_ROW_COST_IN_SPANS = 2

# The text hash distinguishes rows with duplicate keys.
_ROW_KEY_COLS = ["key", "text_hash"]
_MATCH_SCHEMA = f"key bigint, text_hash int, spans {SPANS_TYPE}"
_POSITION_FIELDS = [("key", "<i8"), ("text_hash", "<i4"), ("position", "<i4")]

# Window match status: no match yet, also occurs under a larger key, or also occurs under a smaller key.
_UNMATCHED, _ORIGINAL, _COPY = range(3)


def remove_repeated_passages(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = WINDOW_WORDS,
    first_window_words: int = FIRST_WINDOW_WORDS,
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs in a document with a smaller key.

    Words are split on ASCII whitespace, and windows are matched against the original input. Adds the columns
    ``n_words``, ``n_removed``, ``removed_spans`` and ``clean_text`` (the text with those spans removed).

    Keys must be integers. Null and empty texts have no words and an empty ``clean_text``. Repeats within a document or
    between rows with the same key are kept. Rows with a null key are excluded from matching.
    ``first_window_words`` affects performance, not the result.
    """
    if min(window_words, first_window_words) < 1:
        raise ValueError("A window needs at least one word.")
    keyed_docs = _with_row_keys(docs, key_col, text_col)
    candidates = _select_keyed_texts(keyed_docs, text_col)
    window_size = min(first_window_words, window_words)
    while window_size < window_words:
        matches = _find_matching_spans(
            candidates, window_size, _ORIGINAL, decisive=False
        )
        window_size = min(2 * window_size, window_words)
        candidates = _narrow_candidates(candidates, matches, window_size)
    duplicate_spans = _find_matching_spans(
        candidates, window_size, _COPY, decisive=True
    )

    def remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
        words = Words.of(texts)
        result = words.cut(*from_spans(spans, words))
        return {
            "n_words": words.counts,
            "n_removed": result.removed,
            "removed_spans": result.spans,
            "clean_text": result.rest,
        }

    keyed_docs = keyed_docs.join(
        _broadcast_if_small(duplicate_spans), _ROW_KEY_COLS, "left"
    )
    schema = f"n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}, clean_text string"
    return unpack_columns(
        keyed_docs,
        **compute_text_columns(
            remove_spans, schema, get_packed_column(text_col), "spans"
        ),
    )


def longest_shared_windows(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    first_window_words: int = FIRST_WINDOW_WORDS,
) -> DataFrame:
    """Add ``shared_words``, the largest tested window size at which the row shares a window with another key.

    The window size doubles until no matches remain, so the longest shared passage is less than twice this value. Use
    it to tune ``window_words`` for a corpus. The value is 0 if no window of the initial size is shared. Nulls, empty
    texts and duplicate keys are handled as in ``remove_repeated_passages``.
    """
    keyed_docs = _with_row_keys(docs, key_col, text_col)
    candidates = _select_keyed_texts(keyed_docs, text_col)
    window_size = first_window_words
    matched_sizes = create_local_dataframe(
        docs.sparkSession, [], "key bigint, text_hash int, length int"
    )
    while not (
        matches := _find_matching_spans(
            candidates, window_size, _ORIGINAL, decisive=True
        )
    ).isEmpty():
        matched_sizes = matched_sizes.union(
            matches.select(*_ROW_KEY_COLS, lit(window_size))
        )
        window_size *= 2
        candidates = _narrow_candidates(candidates, matches, window_size)
    max_sizes = matched_sizes.groupBy(*_ROW_KEY_COLS).agg(
        F.max("length").alias("length")
    )
    keyed_docs = keyed_docs.join(max_sizes, _ROW_KEY_COLS, "left")
    return unpack_columns(keyed_docs, shared_words=coalesce("length", lit(0)))


def _with_row_keys(docs: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Pack the document columns and add ``_ROW_KEY_COLS``.

    The row keys are shuffled with every window. If all keys are unique and non-null, the text hash is set to 0 so that
    it compresses well. Otherwise the hash also prevents null keys from skewing a join into a single task.
    """
    long_key = col(key_col).cast("long")
    num_rows, num_distinct_keys = docs.agg(count("*"), count_distinct(long_key)).first()
    return pack_columns(
        docs,
        key=long_key,
        text_hash=F.hash(text_col) if num_distinct_keys < num_rows else lit(0),
    )


def _select_keyed_texts(keyed_docs: DataFrame, text_col: str) -> DataFrame:
    return keyed_docs.filter("key IS NOT NULL").select(
        *_ROW_KEY_COLS, sanitize_text(get_packed_column(text_col)).alias("text")
    )


def _narrow_candidates(
    candidates: DataFrame, matches: DataFrame, min_words: int
) -> DataFrame:
    """Keep the candidates with matching spans of at least ``min_words`` words, and set ``spans`` to those spans."""
    long_spans = F.filter(
        "spans", lambda span: span["stop"] - span["start"] >= min_words
    )
    long_matches = matches.withColumn("spans", long_spans).filter(size("spans") > 0)
    with eager_shuffle_cleanup(candidates.sparkSession):
        return write_through(
            candidates.drop("spans").join(
                _broadcast_if_small(long_matches), _ROW_KEY_COLS
            )
        )


def _broadcast_if_small(matches: DataFrame) -> DataFrame:
    """Count the spans and broadcast them if there are few enough, to avoid shuffling the texts."""
    return broadcast_if_small(
        matches, matches.agg(F.sum(size("spans") + _ROW_COST_IN_SPANS)).first()[0] or 0
    )


def _find_matching_spans(
    candidates: DataFrame, window_size: int, min_status: int, decisive: bool
) -> DataFrame:
    """Run one matching pass and return each row's maximal ``spans`` whose windows all have at least ``min_status``."""
    spark = candidates.sparkSession
    limit_arrow_batch_size(spark)
    text_bytes = candidates.agg(F.sum(octet_length("text"))).first()[0]
    if not text_bytes:
        return create_local_dataframe(spark, [], _MATCH_SCHEMA)
    num_buckets = max(
        text_bytes // _TEXT_BYTES_PER_BUCKET, get_shuffle_partitions(spark)
    )
    window_dtype = np.dtype(
        [("hash", "V16" if decisive else "V4"), *_POSITION_FIELDS, ("status", "u1")]
    )

    def bucket_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        batch = _deduplicate_batch(batch)
        for chunk in chunk_texts(batch["text"], _CHUNK_BYTES):
            windows, hashes = _hash_windows(batch[chunk], window_size, window_dtype)
            # Duplicates resolved map-side skip their hash bucket, so a window with the same full hash must represent them.
            _mark_duplicate_windows(windows, windows["hash"] if decisive else hashes)
            is_resolved = windows["status"] == _COPY
            hashes[is_resolved] = _row_hashes(windows[is_resolved])
            yield pack_records(windows, hashes % np.uint64(num_buckets))

    def match_bucket(windows: np.ndarray) -> pa.RecordBatch:
        _mark_duplicate_windows(windows, windows["hash"])
        locations = windows[windows["status"] >= min_status][
            [name for name, _ in _POSITION_FIELDS]
        ].astype(_POSITION_FIELDS)
        return pack_records(locations, _row_hashes(locations) % num_buckets)

    matched = reduce_by_bucket(
        candidates.mapInArrow(
            make_partition_mapper(bucket_windows), PACKED_RECORDS_SCHEMA
        ),
        window_dtype,
        match_bucket,
        PACKED_RECORDS_SCHEMA,
    )
    with eager_shuffle_cleanup(spark):
        return write_through(
            reduce_by_bucket(
                matched,
                np.dtype(_POSITION_FIELDS),
                lambda locations: _merge_windows_into_spans(locations, window_size),
                _MATCH_SCHEMA,
            )
        )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    _, first_indices = np.unique(
        np.column_stack([to_vector(batch[name]) for name in _ROW_KEY_COLS]),
        axis=0,
        return_index=True,
    )
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _row_hashes(records: np.ndarray) -> np.ndarray:
    return hash_keys(records["key"] ^ records["text_hash"])


def _hash_windows(
    batch: pa.RecordBatch, window_size: int, window_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record and a 64-bit hash for each window within ``spans``, or in the full text if that column is absent."""
    words = Words.of(batch["text"])
    if "spans" in batch.column_names:
        starts, stops = from_spans(batch["spans"], words)
        starts = concat_ranges(starts, stops - starts - window_size + 1)
    else:
        starts = words.window_starts(window_size)
    is_128_bit = window_dtype["hash"].itemsize > 8
    hash_lanes = [
        rolling_hashes(lane, window_size)[starts]
        for lane in words.hashes(2 if is_128_bit else 1)
    ]
    match_hashes = (
        np.column_stack(hash_lanes)
        if is_128_bit
        else (hash_lanes[0] >> np.uint64(32)).astype(np.uint32)
    )

    windows_per_row = np.diff(np.searchsorted(starts, words.firsts))
    windows = np.zeros(len(starts), window_dtype)
    windows["hash"] = match_hashes.view(window_dtype["hash"]).ravel()
    windows["position"] = starts - np.repeat(words.firsts[:-1], windows_per_row)
    for name in _ROW_KEY_COLS:
        windows[name] = np.repeat(to_vector(batch[name]), windows_per_row)
    return windows, hash_lanes[0]


def _mark_duplicate_windows(windows: np.ndarray, hashes: np.ndarray) -> None:
    """Promote, in place, the status of windows whose entry in ``hashes`` also occurs under another key."""
    hashes = np.ascontiguousarray(hashes)
    keys = np.ascontiguousarray(windows["key"])
    arrow_type = {4: pa.uint32(), 8: pa.uint64()}.get(
        hashes.itemsize, pa.binary(hashes.itemsize)
    )
    encoded = pa.Array.from_buffers(
        arrow_type, len(hashes), [None, pa.py_buffer(hashes.view(np.uint8))]
    ).dictionary_encode()
    group_ids = to_vector(encoded.indices).astype(np.intp)
    min_keys = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, group_ids, keys)
    is_copy = keys > min_keys[group_ids]
    group_status = np.zeros(len(min_keys), np.uint8)
    # Propagate an existing _ORIGINAL status: other rows with the same key never see the duplicates resolved map-side.
    group_status[group_ids[is_copy | (windows["status"] == _ORIGINAL)]] = _ORIGINAL
    windows["status"] = np.maximum(
        windows["status"], np.where(is_copy, np.uint8(_COPY), group_status[group_ids])
    )


def _merge_windows_into_spans(
    locations: np.ndarray, window_size: int
) -> pa.RecordBatch:
    """Merge windows with consecutive start positions into spans, grouped by row."""
    order = np.lexsort(
        [locations["position"], locations["text_hash"], locations["key"]]
    )
    keys, text_hashes, positions = (
        locations[name][order] for name, _ in _POSITION_FIELDS
    )
    is_row_start = np.concatenate(
        [[True], (keys[1:] != keys[:-1]) | (text_hashes[1:] != text_hashes[:-1])]
    )
    is_span_start = is_row_start | (np.diff(positions, prepend=0) > 1)
    spans_per_row = np.add.reduceat(
        is_span_start, np.flatnonzero(is_row_start), dtype=np.int64
    )
    spans = to_spans(
        positions[is_span_start],
        positions[np.roll(is_span_start, -1)] + window_size,
        spans_per_row,
    )
    return pa.record_batch(
        {
            "key": keys[is_row_start],
            "text_hash": text_hashes[is_row_start],
            "spans": spans,
        }
    )
