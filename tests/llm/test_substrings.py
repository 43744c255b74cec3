import hashlib
import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.helpers import assert_same_rows, get_data_dir
from tests.llm.brute_force import fetch_sql_rows, split_words
from tests.llm.made_up import generate_text, read_rows, with_conflicting_columns
from tillwise import runtime
from tillwise.llm import queries
from tillwise.llm.substrings import longest_shared_windows, remove_repeated_passages
from tillwise.llm.tables import read_table
from tillwise.runtime import create_local_dataframe


def expected_retained_words(docs: list[tuple], window_words: int) -> list[list[str]]:
    def get_windows(words: list[str]) -> list[tuple[int, str]]:
        return [
            (start, " ".join(words[start : start + window_words]))
            for start in range(len(words) - window_words + 1)
        ]

    min_key_by_window, retained = {}, []
    for key, text in sorted(
        (row for row in docs if row[0] is not None), key=lambda row: -row[0]
    ):
        min_key_by_window.update(
            (window, key) for _, window in get_windows(split_words(text))
        )
    for key, text in docs:
        starts = [
            start
            for start, window in get_windows(split_words(text))
            if key is not None and min_key_by_window[window] < key
        ]
        removed = {start + offset for start in starts for offset in range(window_words)}
        retained.append(
            [
                word
                for position, word in enumerate(split_words(text))
                if position not in removed
            ]
        )
    return retained


def make_partitioned_docs(spark, *partitions: list[tuple]) -> DataFrame:
    """Create a documents DataFrame with one partition per list, so no batch mixes rows from different lists."""
    rdd = spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(list)
    return spark.createDataFrame(rdd, "doc_id long, text string")


def test_substring_dedup_matches_brute_force_and_sql(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (
            key,
            len(split_words(text)),
            len(split_words(text)) - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (key, text), retained in zip(docs, expected_retained_words(docs, 50))
    ]
    actual = queries.substring_dedup(spark, corpus).collect()
    assert_same_rows(actual, expected)
    assert_same_rows(actual, fetch_sql_rows(queries.SUBSTRING_DEDUP_SQL, corpus))


@pytest.mark.parametrize(
    ("window_words", "first_window_words"), [(11, 2), (8, 4), (9, 13)]
)
def test_removes_dense_random_duplicates_across_partitions(
    spark, window_words, first_window_words
):
    rng = random.Random(1)
    docs = [
        (rng.randrange(90), " ".join(rng.choices("ab", k=rng.randrange(45))))
        for _ in range(120)
    ]
    df = with_conflicting_columns(
        create_local_dataframe(spark, docs, "doc_id int, text string"),
        ["n_words", "text_hash"],
    )
    actual = remove_repeated_passages(
        df.repartition(6), "doc_id", "text", window_words, first_window_words
    ).collect()
    expected = [
        (*row, retained)
        for row, retained in zip(docs, expected_retained_words(docs, window_words))
    ]
    assert_same_rows(
        [(row.doc_id, row.text, split_words(row.clean_text)) for row in actual],
        expected,
    )
    assert all(
        row.n_removed == sum(stop - start for start, stop in row.removed_spans)
        for row in actual
    )
    assert all(
        row.spans == {"own": 1} and row.n_words == len(split_words(row.text))
        for row in actual
    )


def test_removes_window_length_passage_and_keeps_shorter_one(spark):
    passage = generate_text(1, 50)
    docs = [(key, f"<{key}\t{passage}\n{key}>") for key in range(300)] + [
        (300, passage.rpartition(" ")[0])
    ]
    actual = (
        remove_repeated_passages(
            create_local_dataframe(spark, docs, "doc_id long, text string")
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in actual] == [0] + [50] * 299 + [0]
    assert actual[7].clean_text == "<7\t\n7>" and actual[7].removed_spans == [(1, 51)]


def test_multi_batch_corpus_matches_brute_force(spark):
    docs = read_rows(get_data_dir("sf0.1"), "documents", "doc_id", "text")
    result_df = remove_repeated_passages(
        read_table(spark, get_data_dir("sf0.1"), "documents")
    )
    clean_texts = dict(result_df.select("doc_id", "clean_text").collect())
    assert len(clean_texts) == len(docs)
    assert [
        key
        for (key, _), retained in zip(docs, expected_retained_words(docs, 50))
        if split_words(clean_texts[key]) != retained
    ] == []


def test_hash_collisions_within_a_batch_do_not_hide_duplicates(spark):
    # Some of the first batch's 380,000 windows have colliding 32-bit hashes. Their duplicates are in different batches.
    rng, num_texts = random.Random(1), 10_000
    texts = [
        " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=50))
        for _ in range(num_texts)
    ]
    duplicates = [*enumerate(texts, num_texts)]
    result_df = remove_repeated_passages(
        make_partitioned_docs(
            spark, [*enumerate(texts)], *(duplicates[n::7] for n in range(7))
        )
    )
    removal_counts = (
        result_df.groupBy(col("doc_id") >= num_texts, "n_removed").count().collect()
    )
    assert sorted(map(tuple, removal_counts)) == [
        (False, 0, num_texts),
        (True, 50, num_texts),
    ]


def test_removes_duplicate_when_smaller_key_spans_partitions(spark):
    passage = generate_text(1, 50)
    excerpt = " ".join(split_words(passage)[18:31])
    result_df = remove_repeated_passages(
        make_partitioned_docs(spark, [(1, excerpt), (2, passage)], [(1, passage)])
    )
    assert sorted(map(tuple, result_df.select("doc_id", "n_removed").collect())) == [
        (1, 0),
        (1, 0),
        (2, 50),
    ]


def test_null_keys_do_not_cause_partition_skew(spark, monkeypatch, plain_shuffles):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    docs = [
        (1, generate_text(1, 60)),
        (2, generate_text(1, 60)),
        *[(None, f"text {i}") for i in range(400)],
    ]
    result_df = remove_repeated_passages(
        create_local_dataframe(spark, docs, "doc_id long, text string")
    )
    partition_stats = (
        result_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum("n_removed"))
        .collect()
    )
    assert (
        max(num_rows for _, num_rows, _ in partition_stats) < 150
        and sum(num_removed for *_, num_removed in partition_stats) == 60
    )


def test_window_size_doubles_until_no_shared_windows_remain(spark):
    docs = [
        (1, generate_text(1, 99)),
        (2, generate_text(1, 90)),
        (3, generate_text(1, 25)),
        (4, generate_text(2, 99)),
        (5, None),
        (None, generate_text(1, 99)),
    ]
    result_df = longest_shared_windows(
        create_local_dataframe(spark, docs, "doc_id long, text string"),
        first_window_words=20,
    )
    assert dict(result_df.select("doc_id", "shared_words").collect()) == {
        1: 80,
        2: 80,
        3: 20,
        4: 0,
        5: 0,
        None: 0,
    }
