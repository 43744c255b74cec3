"""Tests for the word tokenization, text chunking and sampling utilities shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from tests.llm.brute_force import split_words
from tillwise.llm.sampling import bounded_sample
from tillwise.llm.texts import compute_text_columns, chunk_texts
from tillwise.llm.words import Words, rolling_hashes

TEXTS = st.lists(st.text("ab é\n\t\x1f\u00a0😀", max_size=30), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts))
    assert [word.decode()[:-1] for word in words.to_arrow().to_pylist()] == [
        w for t in texts for w in split_words(t)
    ]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_rolling_hashes_match_iff_ngrams_are_equal(texts, length):
    words = Words.of(pa.array(texts))
    all_words = [word for text in texts for word in split_words(text)]
    starts = words.window_starts(length)
    hashes = rolling_hashes(words.hashes()[0], length)[starts].tolist()
    ngrams = [tuple(all_words[start : start + length]) for start in starts]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_cut_merges_spans_per_document_and_preserves_remaining_text():
    words = Words.of(pa.array(["a  b\nc d\té", "f g", ""]))
    result = words.cut(np.array([4, 1, 5, 2, 1]), np.array([5, 2, 6, 3, 3]))
    assert result.rest.to_pylist() == [
        "a   d\t",
        " g",
        "",
    ] and result.removed.tolist() == [3, 1, 0]
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in result.spans.to_pylist()
    ]
    assert spans == [[(1, 3), (4, 5)], [(0, 1)], []]


def test_chunks_cover_all_rows_and_have_bounded_size():
    texts = pa.array(["x" * size for size in (0, 5000, 10, 0, 900, 900, 3)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in chunk_texts(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist() and all(
        len("".join(chunk[1:])) < 1000 for chunk in chunks
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.sql("SELECT cast(x'61ff62' AS string) AS text")
    result = df.withColumns(
        compute_text_columns(lambda texts: {"text": texts}, "text string", "text")
    )
    assert result.first()[0] == "a\ufffdb"


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    df = spark.range(3000).select(least("id", lit(999)).cast("string").alias("text"))
    sample = bounded_sample(df, 100, F.length("text"), 10**6)["text"].to_pylist()
    assert len(set(sample)) == len(sample) == 100
    assert (
        bounded_sample(df.repartition(5), 100, F.length("text"), 10**6)[
            "text"
        ].to_pylist()
        == sample
    )
    assert (
        57
        < len(
            "".join(bounded_sample(df, 100, F.length("text"), 60)["text"].to_pylist())
        )
        <= 60
    )
