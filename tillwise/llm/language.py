"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is represented as a unit vector over hashed letter 1-, 2- and 3-grams. Document frequencies and rejection
thresholds are computed from all labelled documents; only the centroids are fitted on a bounded sample.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    octet_length,
    rint,
    substring,
)

from tillwise.functions.arrays import sizes_to_offsets, take_unchecked, to_vector
from tillwise.llm.columns import pack_columns, unpack_columns
from tillwise.llm.sampling import bounded_sample
from tillwise.llm.texts import (
    compute_text_columns,
    limit_arrow_batch_size,
    chunk_texts,
    sanitize_text,
)
from tillwise.runtime import broadcast_object, run_concurrently, write_through

UNDETERMINED = "und"
MAX_LANGUAGES = 256
STRICTNESS = 0.5

_FEATURE_BITS = 15
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII = 128
_CLUSTERING_STEPS = 8
_LENGTH_BANDS = 32
_PREFIX_CHARS = 32
# Fixed-point scale: cosines are summed as integers so that the result does not depend on summation order.
_COSINE_PARTS = 1000
# Counting n-grams needs many times the text's size in memory. Small chunks let it be reused instead of remapped.
_PIECE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    languages: np.ndarray  # the language of each centroid
    idf: np.ndarray
    centroids: np.ndarray  # one unit-norm column per centroid
    max_distances: (
        np.ndarray
    )  # maximum accepted cosine distance per length band (log2 bucket of the letter count)

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        text: str = "text",
        language: str = "lang",
        centroids_per_language: int = 4,
        strictness: float = STRICTNESS,
        max_sample_rows: int = 4000,
        max_sample_bytes: int = 16 << 20,
    ) -> "LanguageModel":
        """Fit on rows with a language label and at least one letter. Only the clustering sample is deduplicated.

        The sample holds at most ``max_sample_rows`` whole texts and ``max_sample_bytes``, split evenly across
        languages. At inference, a text is rejected if its cosine is below ``strictness`` times the squared mean cosine
        of labelled texts of similar length. This is lenient with short texts, whose cosines are lower and vary more.
        """
        rows = labelled.filter(_is_training_example(text, language))
        rows = rows.select(
            sanitize_text(text).alias("text"),
            col(language).cast("string").alias("language"),
        )
        doc_counts = dict(
            rows.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(
                f"Column {language} holds over {MAX_LANGUAGES} different languages."
            )
        if not doc_counts:
            return cls(
                np.array([], str),
                np.ones(_NUM_FEATURES),
                np.zeros((_NUM_FEATURES, 0)),
                np.ones(_LENGTH_BANDS),
            )

        language_doc_count = create_map(*map(lit, chain(*doc_counts.items())))[
            col("language")
        ]
        doc_frequencies, sample = run_concurrently(
            rows.sparkSession,
            lambda: _sum_over_batches(
                rows,
                _NUM_FEATURES,
                lambda texts: np.bincount(
                    _Grams.of(texts).features, minlength=_NUM_FEATURES
                ),
            ),
            lambda: bounded_sample(
                rows,
                max_sample_rows,
                octet_length("text"),
                max_sample_bytes,
                language_doc_count,
            ),
        )
        idf = (
            np.log((1 + sum(doc_counts.values())) / (1 + doc_frequencies)) + 1
        ).astype(np.float32)
        languages = []
        centroids = [np.zeros((_NUM_FEATURES, 0), np.float32)]
        for name in sorted(sample["language"].unique().to_pylist()):
            texts = sample.filter(pc.field("language") == name)["text"].combine_chunks()
            centroids.append(_spherical_kmeans(texts, idf, centroids_per_language))
            languages += [name] * centroids[-1].shape[1]
        model = cls(
            np.array(languages, str),
            idf,
            np.ascontiguousarray(np.hstack(centroids)),
            np.ones(_LENGTH_BANDS),
        )
        return (
            model._calibrated(model._band_totals(rows), strictness)
            if strictness
            else model
        )

    @classmethod
    def fit_identify(
        cls,
        docs: DataFrame,
        train_filter: Column,
        keep: Sequence[str],
        text: str = "text",
        language: str = "lang",
        strictness: float = STRICTNESS,
        **settings: int,
    ) -> DataFrame:
        """Return the ``keep`` columns and the predictions of ``fit(docs.where(train_filter), ...).identify(docs)``.

        Calling those separately would score the labelled texts twice. This method scores all texts once and
        materializes the scores, then uses them both to calibrate and to apply the rejection thresholds.
        """
        uncalibrated = cls.fit(
            docs.filter(train_filter), text, language, strictness=0, **settings
        )
        rows = pack_columns(
            docs,
            keep,
            text=col(text),
            is_example=train_filter & _is_training_example(text, language),
        )
        scored = write_through(uncalibrated.identify(rows, with_band=True).drop("text"))

        scaled_sum = F.sum(rint(scored.score * _COSINE_PARTS))
        bands, *aggregates = (
            scored.filter("is_example")
            .groupBy("band")
            .agg(count("*"), scaled_sum)
            .toArrow()
            .columns
        )
        totals = np.array(
            [
                np.bincount(to_vector(bands), to_vector(values), _LENGTH_BANDS)
                for values in aggregates
            ]
        )
        max_distances = lit(
            uncalibrated._calibrated(totals, strictness).max_distances.tolist()
        )
        rejected = scored.rejected | (1 - scored.score > max_distances[scored.band])
        return unpack_columns(
            scored, lang_pred=scored.lang_pred, score=scored.score, rejected=rejected
        )

    def identify(
        self, docs: DataFrame, text: str = "text", with_band: bool = False
    ) -> DataFrame:
        """Add ``lang_pred``, its cosine ``score`` from 0 to 1, and a ``rejected`` flag for scores below the threshold.

        Null texts and texts without letters are labelled ``und``, score 0 and are rejected. Ties go to the language
        that sorts first. Every row is scored independently, including duplicates. A model with no languages predicts
        ``und`` for every text and rejects only those without letters. ``with_band`` also adds the text's length
        ``band``, which is its index into ``max_distances``.
        """
        predictions = self._verdicts(docs.sparkSession, text)
        return docs.withColumns(
            {
                name: column
                for name, column in predictions.items()
                if with_band or name != "band"
            }
        )

    def drop_rejected(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Drop the rows that ``identify`` would reject and return the rest unchanged."""
        return docs.filter(~self._verdicts(docs.sparkSession, text)["rejected"])

    def _verdicts(self, spark: SparkSession, text: str) -> dict[str, Column]:
        broadcast_model = broadcast_object(spark, self)
        schema = "lang_pred string, score double, rejected boolean, band int"
        return compute_text_columns(
            lambda texts: broadcast_model.value._judge(texts), schema, text
        )

    def _judge(self, texts: pa.Array) -> dict[str, np.ndarray]:
        ngrams = _Grams.of(texts)
        languages, cosines = self._nearest(ngrams)
        has_no_letters = ngrams.letters == 0
        return {
            "lang_pred": np.where(has_no_letters, UNDETERMINED, languages),
            "score": np.where(has_no_letters, 0, cosines),
            "rejected": has_no_letters
            | (1 - cosines > self.max_distances[ngrams.bands]),
            "band": ngrams.bands,
        }

    def _nearest(self, ngrams: "_Grams") -> tuple[np.ndarray, np.ndarray]:
        if not len(self.languages):
            return np.full(len(ngrams.letters), UNDETERMINED), np.zeros(
                len(ngrams.letters)
            )
        weights = ngrams.unit_weights(self.idf)
        cosines = np.array(
            [
                weights[a:b] @ self.centroids.take(ngrams.features[a:b], axis=0)
                for a, b in pairwise(ngrams.offsets)
            ]
        )
        return self.languages[cosines.argmax(axis=1)], cosines.max(axis=1).clip(
            0, 1
        ).astype(float)

    def _calibrated(
        self, band_totals: np.ndarray, strictness: float
    ) -> "LanguageModel":
        return replace(
            self,
            max_distances=1 - strictness * self._typical_cosines(*band_totals) ** 2,
        )

    def _band_totals(self, rows: DataFrame) -> np.ndarray:
        """Return the text count and the sum of fixed-point cosines for each length band."""

        def aggregate_batch(texts: pa.Array) -> np.ndarray:
            ngrams = _Grams.of(texts)
            scaled_cosines = np.rint(self._nearest(ngrams)[1] * _COSINE_PARTS)
            return np.concatenate(
                [
                    np.bincount(ngrams.bands, weights, _LENGTH_BANDS)
                    for weights in (None, scaled_cosines)
                ]
            )

        return _sum_over_batches(rows, 2 * _LENGTH_BANDS, aggregate_batch).reshape(
            2, -1
        )

    @staticmethod
    def _typical_cosines(
        text_counts: np.ndarray, scaled_sums: np.ndarray
    ) -> np.ndarray:
        """Return the mean cosine per length band. Empty bands are forward-filled from shorter ones, defaulting to 0."""
        means = scaled_sums / _COSINE_PARTS / np.maximum(text_counts, 1)
        return means[
            np.maximum.accumulate(np.arange(_LENGTH_BANDS) * (text_counts > 0))
        ]


@dataclass(frozen=True)
class _Grams:
    """Sparse n-gram counts for a batch of texts, ordered by text index."""

    owners: np.ndarray
    features: np.ndarray
    counts: np.ndarray
    letters: np.ndarray  # letter count per text

    @classmethod
    def of(cls, texts: pa.Array) -> "_Grams":
        hashed = (
            _hash_ngrams(texts[chunk]) for chunk in chunk_texts(texts, _PIECE_BYTES)
        )
        chunk_counts = [
            (*_count_ngrams_by_text(ngrams, offsets), letter_counts)
            for ngrams, offsets, letter_counts in hashed
        ]
        sizes, features, counts, letter_counts = map(np.concatenate, zip(*chunk_counts))
        return cls(
            np.repeat(np.arange(len(texts), dtype=np.uint32), sizes),
            features,
            counts,
            letter_counts,
        )

    @property
    def offsets(self) -> list[int]:
        return np.searchsorted(self.owners, np.arange(len(self.letters) + 1)).tolist()

    @property
    def bands(self) -> np.ndarray:
        return np.frexp(self.letters)[1]

    def unit_weights(self, idf: np.ndarray) -> np.ndarray:
        """Return sublinear TF-IDF weights, L2-normalized per text."""
        weights = (1 + np.log(self.counts, dtype=np.float32)) * take_unchecked(
            idf, self.features
        )
        return (
            weights
            / take_unchecked(np.sqrt(np.bincount(self.owners, weights**2)), self.owners)
        ).astype(np.float32)


def _is_training_example(text: str, language: str) -> Column:
    """Check that a row has a label and a letter. Tries a prefix first because a regex decodes its entire input."""
    prefix_has_letter, text_has_letter = (
        sanitize_text(part).rlike(r"\p{L}")
        for part in (substring(text, 1, _PREFIX_CHARS), text)
    )
    return col(language).isNotNull() & (prefix_has_letter | text_has_letter)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashed n-gram features, each text's offsets into them, and each text's letter count.

    Each letter yields three n-grams: a unigram, a bigram with its predecessor, and a trigram with both neighbors.
    """
    starts = sizes_to_offsets(to_vector(pc.utf8_length(texts)) + 1)
    codepoints = np.frombuffer(
        " ".join(["", *texts.to_pylist(), " "]).encode("utf-32-le"), "<u4"
    )
    lowercase, is_letter = _build_codepoint_tables(codepoints)
    letter_counts = np.add.reduceat(
        take_unchecked(is_letter, codepoints[1:-1]), starts[:-1], dtype=np.int64
    )
    symbols = take_unchecked(lowercase, codepoints)
    positions = np.flatnonzero(symbols[1:-1] != 0)
    hashes = np.zeros(len(positions), np.uint32)
    ngrams = np.empty((len(positions), 3), np.uint16)
    for order, neighbor in enumerate((symbols[1:-1], symbols[:-2], symbols[2:])):
        hashes += take_unchecked(neighbor, positions)
        hashes += 1
        hashes *= _HASH_MULTIPLIER
        ngrams[:, order] = hashes >> (32 - _FEATURE_BITS)
    return ngrams.ravel(), 3 * np.searchsorted(positions, starts), letter_counts


def _count_ngrams_by_text(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the number of distinct n-grams per text, with their values and counts. Sorts ``ngrams`` in place.

    Sorting each text separately keeps the keys within 16 bits, where NumPy's stable sort is a linear-time radix sort.
    """
    for start, stop in pairwise(offsets.tolist()):
        ngrams[start:stop].sort(kind="stable")
    is_run_start = np.ones(len(ngrams) + 1, bool)
    is_run_start[1:-1] = ngrams[1:] != ngrams[:-1]
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return (
        np.diff(np.searchsorted(run_starts, offsets)),
        take_unchecked(ngrams, run_starts[:-1]),
        np.diff(run_starts),
    )


def _build_codepoint_tables(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase form of letters and combining marks (else 0), and a letter mask."""
    counts = np.bincount(codepoints[codepoints >= _ASCII], minlength=_ASCII)
    counts[:_ASCII] = 1
    lowercase = np.zeros(len(counts), np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for codepoint in np.flatnonzero(counts).tolist():
        if (category := unicodedata.category(chr(codepoint))[0]) in "LM":
            lowercase[codepoint], is_letter[codepoint] = (
                ord(chr(codepoint).lower()[0]),
                category == "L",
            )
    return lowercase, is_letter


def _sum_over_batches(
    rows: DataFrame, size: int, batch_fn: Callable[[pa.Array], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch of texts and sum the resulting integer vectors of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (
                batch_fn(batch[0][chunk])
                for batch in batches
                for chunk in chunk_texts(batch[0])
            ),
            np.zeros(size),
        )
        indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": indices, "amount": totals[indices].astype(np.int64)}
        )

    limit_arrow_batch_size(rows.sparkSession)
    partial_sums = rows.select("text").mapInArrow(
        sum_partition, "slot bigint, amount bigint"
    )
    indices, totals = partial_sums.groupBy("slot").sum("amount").toArrow().columns
    return np.bincount(to_vector(indices), to_vector(totals), size)


def _spherical_kmeans(
    texts: pa.Array, idf: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return up to ``num_clusters`` unit-norm centroids as columns. Expects shuffled texts."""
    chunks = [(chunk.start, _Grams.of(texts[chunk])) for chunk in chunk_texts(texts)]
    text_indices = np.concatenate(
        [offset + ngrams.owners.astype(np.int64) for offset, ngrams in chunks]
    )
    features = np.concatenate(
        [ngrams.features.astype(np.int64) for _, ngrams in chunks]
    )
    weights = np.concatenate([ngrams.unit_weights(idf) for _, ngrams in chunks])
    assignments = np.arange(len(texts)) % num_clusters
    for _ in range(_CLUSTERING_STEPS):
        sums = np.bincount(
            assignments[text_indices] * _NUM_FEATURES + features,
            weights,
            num_clusters * _NUM_FEATURES,
        ).reshape(num_clusters, -1)
        sums = sums[sums.any(axis=1)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        assignments = np.argmax(
            [
                np.bincount(text_indices, weights * centroid[features], len(texts))
                for centroid in centroids
            ],
            axis=0,
        )
    return centroids.T
