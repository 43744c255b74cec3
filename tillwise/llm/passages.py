"""Split texts into passages and extract a fixed-length vector of surface features for each passage."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillwise.functions.arrays import sizes_to_offsets, concat_ranges, to_vector
from tillwise.llm.texts import chunk_texts
from tillwise.llm.words import LOWER_CASE_TABLE, Words, rolling_hashes

PASSAGE_WORDS = 64

# Byte classes whose relative frequencies are features. All other bytes (mostly non-ASCII letters) form one more class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    "\t\r",
    *string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_WORD_LENGTHS = 12
_WORD_HASH_BUCKETS = 64
_REPEAT_WINDOW_WORDS = 4


@dataclass(frozen=True)
class Bags:
    """Passage features grouped by text. Every text has at least one passage."""

    features: np.ndarray  # One row per passage
    sizes: np.ndarray  # Number of passages per text

    @classmethod
    def of(cls, texts: pa.Array, passage_words: int = PASSAGE_WORDS) -> "Bags":
        """Split each text evenly into passages of up to ``passage_words`` words. A text with no words yields one."""
        chunk_results = [
            _extract_features(Words.of(texts[chunk], LOWER_CASE_TABLE), passage_words)
            for chunk in chunk_texts(texts)
        ]
        return cls(*map(np.concatenate, zip(*chunk_results)))

    @property
    def firsts(self) -> np.ndarray:
        return sizes_to_offsets(self.sizes)[:-1]

    def take(self, indices: np.ndarray) -> "Bags":
        return Bags(
            self.features[concat_ranges(self.firsts[indices], self.sizes[indices])],
            self.sizes[indices],
        )

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-passage values for each text."""
        return np.add.reduceat(values, self.firsts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for all of its passages."""
        return np.repeat(values, self.sizes, axis=0)


def _extract_features(
    words: Words, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the passage feature matrix and the number of passages per text.

    Features are the square roots of the relative frequencies of byte classes, word lengths, hashed words and
    repetitions, and of the passage length as a fraction of ``passage_words``.
    """
    passage_counts = np.maximum(-(-words.counts // passage_words), 1)
    text_indices = np.repeat(np.arange(len(passage_counts)), passage_counts)
    passage_indices = concat_ranges(np.zeros_like(passage_counts), passage_counts)
    word_offsets = (
        words.firsts[text_indices]
        + passage_indices * words.counts[text_indices] // passage_counts[text_indices]
    )
    byte_offsets = np.where(
        passage_indices > 0,
        np.append(words.starts, 0)[word_offsets],
        words.text_starts[text_indices],
    )
    word_counts = np.diff(word_offsets, append=len(words))
    byte_counts = np.diff(byte_offsets, append=len(words.source))

    def compute_frequencies(
        values: np.ndarray, num_bins: int, counts: np.ndarray = word_counts
    ) -> np.ndarray:
        bins = np.repeat(np.arange(len(counts)) * num_bins, counts) + values
        return (
            np.bincount(bins, minlength=len(counts) * num_bins).reshape(-1, num_bins)
            / np.maximum(counts, 1)[:, None]
        )

    (hashes,) = words.hashes()
    ngram_starts = words.window_starts(_REPEAT_WINDOW_WORDS)
    repeats_previous_word, is_repeated_ngram = np.zeros((2, len(words)), bool)
    repeats_previous_word[1:] = hashes[1:] == hashes[:-1]
    repeats_previous_word[words.firsts[:-1][words.counts > 0]] = False
    ngram_hashes = rolling_hashes(hashes, _REPEAT_WINDOW_WORDS)[ngram_starts]
    is_repeated_ngram[ngram_starts] = _is_duplicate_in_group(
        ngram_hashes, np.maximum(words.counts - _REPEAT_WINDOW_WORDS + 1, 0)
    )
    features = [
        compute_frequencies(
            _BYTE_TO_CLASS.take(words.source), len(_BYTE_CLASSES) + 1, byte_counts
        ),
        compute_frequencies(
            np.minimum(words.stops - words.starts, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_frequencies(
            (hashes % np.uint64(_WORD_HASH_BUCKETS)).astype(np.int64),
            _WORD_HASH_BUCKETS,
        ),
        *[
            compute_frequencies(flags, 2)[:, 1:]
            for flags in (
                repeats_previous_word,
                _is_duplicate_in_group(hashes, word_counts),
                is_repeated_ngram,
            )
        ],
        word_counts[:, None] / passage_words,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), passage_counts


def _is_duplicate_in_group(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same contiguous group."""
    salted_hashes = hashes + np.repeat(
        np.arange(len(group_sizes), dtype=np.uint64), group_sizes
    )
    codes = to_vector(pa.array(salted_hashes).dictionary_encode().indices)
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
