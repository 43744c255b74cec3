import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import assert_same_rows
from tests.llm.made_up import documents, read_rows, with_conflicting_columns
from tillwise.llm import pfor, queries
from tillwise.llm.token_files import TokenStore
from tillwise.llm.tokenizing import TextEncoder
from tillwise.runtime import sql_settings

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))
SMALL_CACHE_ENCODER = TextEncoder(TOKENIZER_PATH.read_text(), max_memo_bytes=2000)
FRAGMENTS = [
    *"a Z7'.,!<|>_\n\t\r\0\x1c\x85\u00a0\u2003\u3000é中😀\u0301",
    " ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
POSITIONS = st.integers(0, 800)


def ids_of(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=600)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_reference_tokenizer(texts):
    ids, counts = SMALL_CACHE_ENCODER.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == list(map(ids_of, texts))


def test_other_tokenizer_types_encode_whole_texts():
    word_bpe_path = TOKENIZER_PATH.with_name("word_bpe_49k.json")
    text = "Don't  SPLIT, it's 3.5é"
    ids, _ = TextEncoder(word_bpe_path.read_text()).encode(pa.array([text]))
    assert (
        ids.tolist()
        == Tokenizer.from_file(str(word_bpe_path))
        .encode(text, add_special_tokens=False)
        .ids
    )


@settings(deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    POSITIONS,
    POSITIONS,
)
def test_pfor_round_trips_full_pages_and_slices(count, bits, percentile, start, stop):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    ).astype(np.uint32)
    page = pfor.encode(values, percentile)
    assert np.array_equal(pfor.decode(page), values)
    assert np.array_equal(pfor.decode(page, start, stop), values[start:stop])


def test_outliers_do_not_increase_block_bit_width():
    values = (3_000_000 + np.arange(12_800) % 16).astype(np.uint32)
    values[::50] = 2**32 - 1
    assert (
        8 * len(pfor.encode(values)) / len(values) < 6
        and 8 * len(pfor.encode(values, 100)) / len(values) > 32
    )
    with pytest.raises(ValueError, match="as long as"):
        pfor.decode(pfor.encode(values)[:-1])


def test_token_files_contain_every_document_in_key_order(spark, corpus):
    actual = queries.token_files(spark, corpus).orderBy("start").collect()
    encoded = [
        (key, ids_of(text) + [0])
        for key, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    expected = [
        (key, len(ids), zlib.crc32(np.array(ids, "<u4"))) for key, ids in encoded
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in actual], expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (key for key, _ in encoded), key=lambda key: (key is None, key)
    )
    assert [row.start for row in actual] == [
        *accumulate((row.n_tokens for row in actual), initial=0)
    ][:-1]


def test_reads_token_ranges_across_shards_and_pages(spark, odd_docs, tmp_path):
    docs = with_conflicting_columns(odd_docs, ["origin"]).repartition(3)
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store = TokenStore.write(
            docs, f"{tmp_path}/store", TOKENIZER_PATH, end_id=50256, page_tokens=2000
        )
    rows = store.documents().orderBy("start").collect()
    all_tokens = [token for row in rows for token in row.token_ids]
    assert len(list(tmp_path.glob("store/pages/*.parquet"))) > 4
    assert sorted(REFERENCE_TOKENIZER.decode(row.token_ids) for row in rows) == sorted(
        row[1] or "" for row in documents()
    )
    for start, stop in [
        (0, 1),
        (1234, 40_000),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (10**9, 10**9 + 1),
        (7, 7),
    ]:
        chunks = store.stretch(start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == all_tokens[
            start:stop
        ]
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs, f"{tmp_path}/store", TOKENIZER_PATH, end_id=0)
