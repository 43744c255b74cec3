from dataclasses import replace
from unittest.mock import Mock

import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows
from tests.llm.brute_force import fetch_sql_rows
from tests.llm.made_up import (
    BENCHMARK,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillwise.llm import decontamination, queries
from tillwise.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
)
from tillwise.llm.tables import TABLE_SCHEMAS
from tillwise.llm.words import LOWER_ALPHANUMERIC_TABLE, Words
from tillwise.operators import skew
from tillwise.runtime import create_local_dataframe, write_through


def test_query_matches_reference_sql(spark, corpus):
    assert_same_rows(
        queries.decontamination(spark, corpus).collect(),
        fetch_sql_rows(queries.DECONTAMINATION_SQL, corpus),
    )


def test_detects_and_removes_injected_benchmark_items(spark, odd_docs):
    docs = with_conflicting_columns(odd_docs, ["n_hit", "hit_spans"])
    benchmark = create_local_dataframe(spark, BENCHMARK, TABLE_SCHEMAS["benchmark"])
    contaminated = {
        row.doc_id: row
        for row in find_contamination(docs, benchmark).collect()
        if row.contaminated
    }
    hits = {doc_id: (row.n_hit, row.item_ids) for doc_id, row in contaminated.items()}
    assert hits == {72: (30, ["10", "2"]), 73: (6, ["10", "11"])}
    assert contaminated[72].clean_text == f"{generate_text(72, 40)} ." and contaminated[
        73
    ].hit_spans == [(80, 83), (84, 87)]
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.dtypes == docs.dtypes
        and "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(
        [row[:5] for row in clean_df.collect()],
        [row for row in documents() if row[0] not in contaminated],
    )


def test_ngrams_do_not_cross_document_boundaries(spark):
    docs = create_local_dataframe(
        spark, [("one short",), ("item three",)], "text string"
    ).coalesce(1)
    assert (
        drop_contaminated(
            docs, create_local_dataframe(spark, BENCHMARK, TABLE_SCHEMAS["benchmark"])
        ).count()
        == 2
    )


def test_benchmark_too_large_to_broadcast_is_processed_in_chunks(spark, odd_docs):
    benchmark = create_local_dataframe(spark, BENCHMARK, TABLE_SCHEMAS["benchmark"])
    chunked_df = find_contamination(odd_docs, benchmark, max_index_bytes=100)
    assert_same_rows(
        chunked_df.collect(), find_contamination(odd_docs, benchmark).collect()
    )


@pytest.mark.parametrize("max_broadcast_rows", [1000, -1])
def test_chunked_matching_persists_hits_without_document_text(
    spark, odd_docs, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(
        decontamination, "write_through", write_spy := Mock(wraps=write_through)
    )
    docs = with_conflicting_columns(
        odd_docs.union(odd_docs), ["digest", "row_hash", "item_ids"]
    )
    benchmark = create_local_dataframe(spark, BENCHMARK, TABLE_SCHEMAS["benchmark"])
    chunked_df = find_contamination(docs, benchmark, max_index_bytes=100)
    assert_same_rows(
        chunked_df.collect(), find_contamination(docs, benchmark).collect()
    )
    _, *hit_table_columns = (call.args[0].columns for call in write_spy.call_args_list)
    assert len(hit_table_columns) > 1 and all(
        columns == ["digest", "hit_spans", "item_ids"] for columns in hit_table_columns
    )
    clean_df = drop_contaminated(docs, benchmark, max_index_bytes=100)
    assert_same_rows(clean_df.collect(), drop_contaminated(docs, benchmark).collect())


def test_empty_benchmark_drops_no_documents(spark, odd_docs):
    assert drop_contaminated(
        odd_docs, create_local_dataframe(spark, [], TABLE_SCHEMAS["benchmark"])
    ).count() == len(documents())


def test_hash_collision_is_not_a_match():
    (windows,) = BenchmarkIndex.of(
        pa.table({"key": ["1"], "text": ["a b c"]}), 3
    ).window_sets
    words = Words.of(pa.array(["A, b; c"]), LOWER_ALPHANUMERIC_TABLE)
    colliding = replace(windows, spellings=pa.array([b"x y z "], pa.large_binary()))
    assert [
        len(candidate.occurrences(words, words.hashes()[0])[0])
        for candidate in (windows, colliding)
    ] == [1, 0]
