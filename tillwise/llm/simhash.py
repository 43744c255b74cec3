"""Near-duplicate clustering with 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs by at
most one bit. Each segment is therefore indexed once per bit position, with that bit deleted. Candidates are joined on
signature and verified against the full fingerprint.

Fingerprints are deduplicated first. A signature that still has too many fingerprints is recursively re-indexed on its
unconstrained bits. This bounds the bucket size in each task without losing any matches.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillwise.functions.arrays import sizes_to_offsets, concat_ranges, to_vector
from tillwise.llm.columns import pack_columns, unpack_columns
from tillwise.llm.texts import compute_text_columns
from tillwise.llm.words import LOWER_CASE_TABLE, Words
from tillwise.operators.components import (
    connected_components,
    local_connected_components,
)
from tillwise.operators.skew import spread_join
from tillwise.runtime import (
    broadcast_if_small,
    eager_shuffle_cleanup,
    get_shuffle_partitions,
    create_local_dataframe,
    write_through,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET = 2048

_BITS = 64
_HASH_SEED = 42
_SALT_RUN_BITS = 10
_SIGNATURE_COLS = ["mask", "masked"]


def fingerprint(text_col: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed 64-bit integer.

    A bit is set if it is set in the XXH64 of more than half of the word shingles. ASCII letters are lowercased and
    repeated shingles count each time. A text shorter than ``shingle_words`` words is a single shingle. A text that is
    null or has no words gets fingerprint 0.
    """
    return compute_text_columns(
        lambda texts: {"bits": _compute_fingerprints(texts, shingle_words)},
        "bits bigint",
        text_col,
    )["bits"]


def find_near_duplicate_clusters(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints within Hamming distance ``max_distance`` are connected, including those of null and empty texts.
    Duplicate rows and keys each produce an output row. Rows with a null key take part in clustering but never supply
    the cluster id, so a cluster with only null keys has a null ``component_id``.
    """
    members, representatives = _assign_clusters(
        docs,
        _row_identity(key_col, text_col),
        fingerprint(text_col, shingle_words),
        max_distance,
    )
    labelled = spread_join(members, representatives, ["component"], "salt")
    return labelled.select(
        col("identity.key").alias(key_col),
        "fingerprint",
        col("leader.key").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, from each cluster found by ``find_near_duplicate_clusters``.

    The row with the smallest key is kept, nulls last. Ties are broken by text hash, and arbitrarily among rows with
    the same key and text hash.

    If there are no such exact duplicates, the texts are shuffled at most once. The rows to drop are counted first, and
    the shuffle is avoided if they are few enough to broadcast.
    """
    identity = _row_identity(key_col, text_col)
    members, representatives = _assign_clusters(
        docs, identity, fingerprint(text_col, shingle_words), max_distance
    )
    identity_counts = members.groupBy("identity").count()
    duplicates = write_through(
        identity_counts.select("identity").join(
            representatives, col("identity") == col("leader"), "left_anti"
        )
    )
    packed = pack_columns(docs, identity=identity)
    if not identity_counts.filter(col("count") > 1).isEmpty():
        packed = packed.dropDuplicates(["identity"])
    return unpack_columns(
        packed.join(
            broadcast_if_small(duplicates, duplicates.count()), "identity", "left_anti"
        )
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Build edges (``a``, ``b``) that give the same connected components as the full set of matching pairs.

    ``fingerprints`` must be a single column of distinct values. ``max_bucket_size`` limits how many fingerprints are
    compared pairwise. It affects the execution plan, not the result.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must lie between 0 and {_BITS // 2 - 1}.")
    spark = fingerprints.sparkSession
    # ``fixed`` masks the bits that an entry is known to share with its remaining match candidates.
    entries, fixed_masks = write_through(
        fingerprints.toDF("fingerprint").selectExpr("fingerprint", "0L AS fixed")
    ), [0]
    edges = create_local_dataframe(spark, [], "a bigint, b bigint")
    while fixed_masks:
        segment_masks = [
            row
            for fixed_mask in fixed_masks
            for row in _iter_segment_masks(fixed_mask, max_distance // 2 + 1)
        ]
        segment_masks = broadcast(
            create_local_dataframe(
                spark,
                segment_masks,
                "fixed bigint, segment bigint, masks array<bigint>",
            )
        )
        variants = _explode_signatures(entries.join(segment_masks, "fixed"))
        skewed = write_through(
            _find_skewed_signatures(entries, segment_masks, max_bucket_size)
        )
        skewed_counts = dict(skewed.groupBy("mask").count().collect())
        if fixed_masks := list(skewed_counts):
            skew_flags = skewed.withColumn("is_crowded", lit(True))
            variants = spread_join(
                variants,
                skew_flags,
                _SIGNATURE_COLS,
                "fingerprint",
                "left",
                sum(skewed_counts.values()),
            )
            entries = write_through(
                variants.filter("is_crowded")
                .selectExpr("fingerprint", "mask AS fixed")
                .distinct()
            )
            variants = variants.filter("is_crowded IS NULL")
        edges = edges.union(_find_verified_matches(variants, max_distance))
    return edges.distinct()


def _row_identity(key_col: str, text_col: str) -> Column:
    """Build a struct that identifies a row by key and text hash, and sorts by key with nulls last."""
    return struct(
        isnull(key_col).alias("has_no_key"),
        col(key_col).alias("key"),
        xxhash64(text_col).alias("text_hash"),
    )


def _assign_clusters(
    docs: DataFrame, identity: Column, fingerprint_col: Column, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``identity``, ``fingerprint``, ``salt`` and ``component``, and each component's min identity.

    The salt changes with each block of consecutive rows, so it also spreads skew from rows with the same key and text.
    """
    salt = shiftright(monotonically_increasing_id(), _SALT_RUN_BITS).alias("salt")
    fingerprinted = write_through(
        docs.select(
            identity.alias("identity"), fingerprint_col.alias("fingerprint"), salt
        )
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        edges = write_through(
            build_fingerprint_edges(
                fingerprinted.select("fingerprint").distinct(), max_distance
            )
        )
    roots = write_through(connected_components(edges).toDF("fingerprint", "root"))
    joined = spread_join(fingerprinted, roots, ["fingerprint"], "salt", "left")
    members = write_through(
        joined.selectExpr(
            *fingerprinted.columns, "coalesce(root, fingerprint) AS component"
        )
    )
    return members, members.groupBy("component").agg(F.min("identity").alias("leader"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(texts, LOWER_CASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    first_word_idx = concat_ranges(words.firsts[:-1], shingle_counts)
    starts = words.spaced_starts[first_word_idx]
    stops = words.spaced_starts[first_word_idx + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        words.spaced.__getitem__, map(slice, starts.tolist(), stops.tolist())
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_HASH_SEED)),
        np.uint64,
        len(first_word_idx),
    )

    has_words = shingle_counts > 0
    offsets = sizes_to_offsets(shingle_counts)[:-1][has_words]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in np.arange(_BITS, dtype=np.uint64):
        bit_counts = np.add.reduceat(hashes >> bit & np.uint64(1), offsets)
        fingerprints[has_words] |= (2 * bit_counts > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return fingerprints.view(np.int64)


def _iter_segment_masks(
    fixed_mask: int, num_segments: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Split the unfixed bits into segments and yield ``(fixed_mask, segment mask, one-bit deletion masks)`` for each."""
    bits = np.int64(1) << np.arange(_BITS)
    for segment_bits in np.array_split(bits[bits & fixed_mask == 0], num_segments):
        segment_mask = fixed_mask | int(np.bitwise_or.reduce(segment_bits))
        yield fixed_mask, segment_mask, (segment_mask ^ segment_bits).tolist()


def _explode_signatures(segments: DataFrame) -> DataFrame:
    """Explode segments into one row per signature, with its bit ``mask`` and the ``masked`` fingerprint."""
    variants = segments.select("fingerprint", explode("masks").alias("mask"))
    return variants.withColumn("masked", expr("fingerprint & mask"))


def _find_skewed_signatures(
    entries: DataFrame, segment_masks: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Find signatures that may exceed ``max_bucket_size`` fingerprints and that fix at least one additional bit.

    Each signature covers two segment values, so it is enough to count segment values, of which there are far fewer.
    """
    segment_values = entries.join(segment_masks, "fixed").selectExpr(
        "fixed", "segment", "fingerprint & segment AS fingerprint"
    )
    frequent = (
        segment_values.groupBy(*segment_values.columns)
        .count()
        .filter(2 * col("count") > max_bucket_size)
    )
    splittable = frequent.join(segment_masks, ["fixed", "segment"]).filter(
        size("masks") > 1
    )
    return _explode_signatures(splittable).select(*_SIGNATURE_COLS).distinct()


def _find_verified_matches(variants: DataFrame, max_distance: int) -> DataFrame:
    """Self-join the variants on signature and reduce the verified matches to a spanning forest.

    Spark partitions and sorts by signature. Matching runs inside each task to avoid materializing pairs as rows.
    """

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = np.zeros((2, 0), np.int64)
        for batch in batches:
            masks, fingerprints = combined = np.hstack(
                [carryover, [to_vector(batch["mask"]), to_vector(batch["fingerprint"])]]
            )
            bucket_ids = sizes_to_offsets(
                (np.diff(masks) != 0) | (np.diff(masks & fingerprints) != 0)
            )
            carryover = combined[:, bucket_ids == bucket_ids[-1]]
            yield _build_spanning_forest(fingerprints, bucket_ids, max_distance)

    signature = [col("mask"), expr("fingerprint & mask")]
    partitioned = variants.select("mask", "fingerprint").repartition(
        get_shuffle_partitions(variants.sparkSession), *signature
    )
    return partitioned.sortWithinPartitions(*reversed(signature)).mapInArrow(
        match_partition, "a bigint, b bigint"
    )


def _build_spanning_forest(
    fingerprints: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare fingerprints pairwise in each bucket and return a spanning forest of those within ``max_distance``."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    remaining_in_bucket = (
        np.searchsorted(bucket_ids, bucket_ids, side="right")
        - 1
        - np.arange(len(fingerprints))
    )
    indices = np.arange(len(fingerprints))
    for offset in range(1, remaining_in_bucket.max() + 1):
        indices = indices[remaining_in_bucket[indices] >= offset]
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        left_roots = roots[node_ids[matches]]
        right_roots = roots[node_ids[matches + offset]]
        if (left_roots != right_roots).any():
            roots = local_connected_components(len(nodes), left_roots, right_roots)[
                roots
            ]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})
