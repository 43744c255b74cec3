"""Flat word arrays for a batch of texts, with n-gram hashing and word span removal."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_128_digest

from tillwise.functions.arrays import sizes_to_offsets, concat_ranges, to_vector

# Spans use zero-based word indices, and ``stop`` is exclusive.
SPANS_TYPE = "array<struct<start: int, stop: int>>"

_SPACE = ord(" ")
_BYTES = [bytes([value]) for value in range(256)]

# Normalization tables for ``bytes.translate``. Each maps word separators to a space.
PRESERVE_CASE_TABLE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_CASE_TABLE = PRESERVE_CASE_TABLE.lower()
LOWER_ALPHANUMERIC_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(coalesce(text, lit("")), lit(r"[^\x20\x09-\x0D]+")).cast("long")


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the whole batch."""

    source: np.ndarray  # the bytes of all texts, each followed by a line feed
    text_starts: (
        np.ndarray
    )  # offset of each text in ``source``, followed by the total length
    starts: np.ndarray  # offset of each word in ``source``
    stops: np.ndarray
    firsts: (
        np.ndarray
    )  # index of each text's first word, followed by the total word count
    spaced: bytes  # all normalized words, each followed by one space
    spaced_starts: (
        np.ndarray
    )  # offset of each word in ``spaced``, followed by the total length

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE_TABLE
    ) -> "Words":
        """Split texts into words. The input must not contain nulls."""
        source = b"\n".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
        text_starts = sizes_to_offsets(to_vector(pc.binary_length(texts)) + 1)
        normalized = np.frombuffer(source.translate(translation_table), np.uint8)
        keep_mask = normalized != _SPACE
        starts, stops = (
            np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T.copy()
        )
        keep_mask[stops] = True
        return cls(
            np.frombuffer(source, np.uint8),
            text_starts,
            starts,
            stops,
            np.searchsorted(starts, text_starts),
            normalized[keep_mask].tobytes(),
            sizes_to_offsets(stops - starts + 1),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.spaced_starts), pa.py_buffer(self.spaced)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self, num_hashes: int = 1) -> np.ndarray:
        """Return one or two independent 64-bit hashes per word, with shape ``(num_hashes, len(self))``."""
        encoded = self.to_arrow().dictionary_encode()
        digests = b"".join(map(xxh3_128_digest, encoded.dictionary.to_pylist()))
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .T[:num_hashes]
            .take(to_vector(encoded.indices), axis=1)
        )

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of ``window_size`` words that lies within a single text."""
        return concat_ranges(
            self.firsts[:-1], np.maximum(self.counts - window_size + 1, 0)
        )

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> "Cut":
        """Remove word index ranges, each within a single text. Ranges may overlap and need not be sorted."""
        order = np.argsort(starts)
        starts = starts[order]
        stops = np.maximum.accumulate(stops[order])
        text_indices = self.text_of(starts)
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (starts[1:] > stops[:-1]) | (
            text_indices[1:] != text_indices[:-1]
        )
        starts = starts[is_new_span]
        stops = stops[np.roll(is_new_span, -1)]
        text_indices = text_indices[is_new_span]

        num_texts = len(self.firsts) - 1
        removed_bytes = self.stops[stops - 1] - self.starts[starts]
        keep_mask = np.ones(len(self.source), bool)
        keep_mask[concat_ranges(self.starts[starts], removed_bytes)] = keep_mask[
            self.text_starts[1:] - 1
        ] = False
        sizes = (
            np.diff(self.text_starts)
            - 1
            - np.bincount(text_indices, removed_bytes, num_texts).astype(np.int64)
        )
        remaining_texts = pa.LargeStringArray.from_buffers(
            num_texts,
            pa.py_buffer(sizes_to_offsets(sizes)),
            pa.py_buffer(self.source[keep_mask]),
        )
        word_offsets = self.firsts[text_indices]
        spans = to_spans(
            starts - word_offsets,
            stops - word_offsets,
            np.bincount(text_indices, minlength=num_texts),
        )
        return Cut(
            np.bincount(text_indices, stops - starts, num_texts).astype(np.int64),
            spans,
            remaining_texts,
        )


@dataclass(frozen=True)
class Cut:
    """Per-text result of span removal: the removed word count, the merged spans and the remaining text."""

    removed: np.ndarray
    spans: pa.Array
    rest: pa.Array


def to_spans(
    starts: np.ndarray, stops: np.ndarray, spans_per_text: np.ndarray
) -> pa.ListArray:
    """Build a SPANS_TYPE column from the concatenated spans of all texts."""
    pairs = pa.StructArray.from_arrays(
        [starts.astype(np.int32), stops.astype(np.int32)], ["start", "stop"]
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(spans_per_text), pairs)


def from_spans(spans: pa.ListArray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a SPANS_TYPE column into batch-level start and stop word indices, treating nulls as empty."""
    word_offsets = np.repeat(
        words.firsts[:-1], to_vector(pc.list_value_length(spans).fill_null(0))
    )
    starts, stops = spans.flatten().flatten()
    return word_offsets + to_vector(starts), word_offsets + to_vector(stops)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash, modulo 2**64, of every full window of ``window_size`` word hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[window_size:] - prefix_sums[:num_windows]) * _powers(
        _INVERSE_HASH_BASE, num_windows
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
