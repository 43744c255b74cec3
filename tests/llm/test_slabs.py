"""Tests of per-batch processing on generated texts. A batch may hold any mix of texts, or only blank ones."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import lower_ascii, simhash
from tillwise.llm.decontamination import BenchmarkIndex
from tillwise.llm.language import _Grams
from tillwise.llm.simhash import _compute_fingerprints
from tillwise.llm.url_filter import _extract_targets
from tillwise.llm.words import to_spans

TEXTS = st.lists(
    st.text("aAb  ,\n\x0b\x00\x7fÉİ́ 😀", max_size=40), min_size=1, max_size=5
)
BLANKS = ["", " \n", ""]


@settings(deadline=None)
@given(TEXTS)
@example(BLANKS)
def test_fingerprints_match_brute_force(texts):
    assert _compute_fingerprints(pa.array(texts), 3).view(np.uint64).tolist() == list(
        map(simhash, texts)
    )


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
@example(BLANKS, ["a b"], 2)
@example(["a b"], BLANKS, 2)
def test_benchmark_hits_match_brute_force(texts, items, window_words):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    def find_matched_positions(words: list[str], item_words: list[str]) -> set[int]:
        width = min(window_words, len(item_words))
        windows = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        starts = [
            start
            for start in range(len(words))
            if words[start : start + width] in windows
        ]
        return {start + offset for start in starts for offset in range(width)}

    index = BenchmarkIndex.of(
        pa.table({"key": list(map(str, range(len(items)))), "text": items}),
        window_words,
    )
    empty_spans = to_spans(np.zeros(0), np.zeros(0), np.zeros(len(texts), int))
    actual = index.scan(pa.array(texts), empty_spans, pa.array([[]] * len(texts)))
    hits = [
        [find_matched_positions(tokenize(text), tokenize(item)) for item in items]
        for text in texts
    ]
    assert actual["n_hit"].tolist() == [
        len(set().union(*text_hits)) for text_hits in hits
    ]
    assert actual["item_ids"] == [
        [str(key) for key, positions in enumerate(text_hits) if positions]
        for text_hits in hits
    ]


@settings(deadline=None)
@given(TEXTS)
@example(BLANKS)
def test_character_ngrams_are_independent_of_batching(texts):
    batched = _Grams.of(pa.array(texts))
    assert batched.letters.tolist() == [sum(map(str.isalpha, text)) for text in texts]
    for i, text in enumerate(texts):
        single = _Grams.of(pa.array([text]))
        mask = batched.owners == i
        assert dict(zip(batched.features[mask], batched.counts[mask])) == dict(
            zip(single.features, single.counts)
        )


# All URLs are synthetic test data.
@pytest.mark.parametrize(
    ("head", "target"),
    [
        ("", "http://a.test/dir/story"),
        ("<base href='https://b.test/de/'>", "https://b.test/de/story"),
        (
            "<base target=_top><BASE href=/es/><base href=/fr/>",
            "http://a.test/es/story",
        ),
        ("<base href='http://[broken'>", "http://a.test/dir/story"),
        ("<!-- <base href=/es/> -->", "http://a.test/dir/story"),
    ],
)
def test_relative_aliases_resolve_against_first_base_href(head, target):
    page = f"<link rel=canonical href=story>{head}<meta http-equiv=refresh content='0; url=story'>"
    assert list(_extract_targets(page, "http://a.test/dir/page")) == [target, target]
