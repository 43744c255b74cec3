"""Tests for the resource usage of language ID and the correctness of its optimizations. All texts are synthetic."""

import tracemalloc
import unicodedata
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tillwise.llm import language, queries
from tillwise.llm.language import LanguageModel
from tillwise.runtime import create_local_dataframe


def reference_ngram_counts(text: str) -> list[tuple[int, int]]:
    code_points = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 0
        for char in f" {text} "
    ]
    counts = Counter()
    for previous, current, following in zip(
        code_points, code_points[1:], code_points[2:]
    ):
        ngram_hash = 0
        for code_point in (current, previous, following) if current else ():
            ngram_hash = (ngram_hash + code_point + 1) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 17] += 1
    return sorted(counts.items())


def test_ngram_counts_match_reference(monkeypatch):
    monkeypatch.setattr(language, "_PIECE_BYTES", 300)
    texts = [
        "",
        "a",
        "a",
        "12 + 3!",
        "e\u0301 \u0301",
        "İẞ 漢字 \x00😀𐐀",
        generate_text(1, 99, "cc"),
        "x" * 70_000,
        "",
    ]
    ngrams = language._Grams.of(pa.array(texts))
    expected = [
        (text_index, *ngram)
        for text_index, text in enumerate(texts)
        for ngram in reference_ngram_counts(text)
    ]
    assert list(zip(ngrams.owners, ngrams.features, ngrams.counts)) == expected


def test_ngram_counting_peak_memory_is_bounded_relative_to_input():
    texts = pa.array([generate_text(seed, 500) for seed in range(340)])
    tracemalloc.start()
    try:
        language._Grams.of(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * texts.nbytes


def test_each_document_is_scored_once(spark, corpora, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)
    original_nearest = LanguageModel._nearest

    def nearest_spy(model, ngrams):
        scored_count.add(len(ngrams.letters))
        return original_nearest(model, ngrams)

    monkeypatch.setattr(LanguageModel, "_nearest", nearest_spy)
    # Stub out the broadcast: workers cache it across tasks, so later tasks would update the first task's accumulator.
    monkeypatch.setattr(
        language, "broadcast_object", lambda _, model: SimpleNamespace(value=model)
    )
    assert (
        len(queries.language_id(spark, corpora["odd"]).collect())
        == scored_count.value
        == len(documents())
    )


@pytest.mark.parametrize(
    "learn_from, strictness",
    [("doc_id % 4 != 2", 0.5), ("true", 1.02), ("lang IS NULL", 0.5)],
)
def test_fit_identify_matches_fit_then_identify_on_edge_cases(
    odd_docs, learn_from, strictness
):
    docs = with_conflicting_columns(odd_docs, ["band", "is_example"])
    keep_cols = ["doc_id", "band"]
    actual = LanguageModel.fit_identify(
        docs, expr(learn_from), keep_cols, strictness=strictness
    )
    expected = LanguageModel.fit(
        docs.filter(learn_from), strictness=strictness
    ).identify(docs)
    assert actual.columns == [*keep_cols, "lang_pred", "score", "rejected"]
    assert sorted(actual.collect(), key=str) == sorted(
        expected.select(actual.columns).collect(), key=str
    )


def test_letter_detection_checks_prefix_first_and_falls_back_to_full_text(spark):
    # The invalid UTF-8 sequences are intentional.
    texts = [
        b"ka",
        b"1 " * 500 + b"k",
        b"\xf0k",
        b"\xe2" * 31 + "漢".encode(),
        None,
        b"",
        b"1 " * 500,
        b"\xff\xc3",
    ]
    df = create_local_dataframe(
        spark, enumerate(texts), "id int, raw binary"
    ).selectExpr("id", "string(raw) text", "'aa' lang")
    is_example = language._is_training_example("text", "lang")
    assert "substring" in str(is_example)
    assert sorted(row.id for row in df.filter(is_example).select("id").collect()) == [
        0,
        1,
        2,
        3,
    ]
