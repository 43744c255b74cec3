from collections import Counter
from itertools import accumulate

import pytest

from tests.helpers import assert_same_rows
from tests.llm.brute_force import split_words
from tests.llm.made_up import documents, read_rows, with_conflicting_columns
from tillwise.llm import queries, recipe
from tillwise.llm.mixing import Mixture
from tillwise.llm.tables import read_table
from tillwise.runtime import create_local_dataframe


def expected_source_targets(sizes: dict) -> dict:
    """Allocate the budget by weight, capping each source at twice its size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights, targets = {
        name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted_sources)
    }, {}
    while weights:
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            name: 2.0 * sizes[name]
            for name in weights
            if budget_per_weight * weights[name] > 2 * sizes[name]
        }
        targets |= capped or {
            name: budget_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def total_by_source(rows: list, column: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row.source] += row[column]
    return totals


def test_source_sizes_and_targets_match_reference(spark, corpus):
    rows = read_rows(corpus, "documents", "doc_id", "source", "text")
    docs = [(doc_id, source, len(split_words(text))) for doc_id, source, text in rows]
    sizes = {
        source: sum(size for _, doc_source, size in docs if doc_source == source)
        for _, source, _ in docs
    }
    targets = expected_source_targets(sizes)
    actual = queries.source_mixing(spark, corpus)
    assert actual.columns == ["doc_id", "size", "source_size", "target", "taken"]
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "double",
        "bigint",
    ]
    assert_same_rows(
        [row[:4] for row in actual.collect()],
        [(doc_id, size, sizes[s], targets[s]) for doc_id, s, size in docs],
    )


def test_source_totals_are_within_one_document_of_targets(spark, corpora):
    rows = (
        recipe.plan_default_mixture(
            read_table(spark, corpora["given"], "documents"), ["source"]
        )
        .report()
        .collect()
    )
    totals = total_by_source(rows, "taken")
    max_doc_size = max(row.size for row in rows)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
    assert all(abs(totals[row.source] - row.target) <= max_doc_size for row in rows)
    assert 0 <= 1.5 * sum(row.size for row in rows) - totals.total() < max_doc_size


def test_mixture_is_independent_of_partitioning_on_edge_cases(odd_docs):
    docs = with_conflicting_columns(odd_docs, ["taken", "weight"])
    mixture = recipe.plan_default_mixture(docs)
    repartitioned = recipe.plan_default_mixture(docs.repartition(7, "n_chars"))
    report = mixture.report().collect()
    mixed_df = repartitioned.documents()
    assert len(report) == len(documents()) and mixed_df.dtypes == docs.dtypes
    expected = [
        (row.doc_id, row.text)
        for row in report
        if row.size
        for _ in range(row.taken // row.size)
    ]
    assert_same_rows(
        [(row.doc_id, row.text) for row in mixed_df.collect() if split_words(row.text)],
        expected,
    )


def test_stream_prefixes_preserve_source_proportions(spark):
    source_expr = "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN NULL ELSE 'unwanted' END AS source"
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'' AS text", "1 + id % 7 AS tokens", source_expr
    )
    weights = [("hot", 2.0), ("hot", 1.0), (None, 1.0), ("absent", 5.0)]
    weights = create_local_dataframe(spark, weights, "source string, weight double")
    stream = Mixture.plan(docs, weights, budget_share=0.5, size=docs["tokens"]).stream()
    assert "Python" not in stream._jdf.queryExecution().executedPlan().toString()
    rows = stream.collect()
    assert [row.mix_offset for row in rows] == [
        *accumulate((row.tokens for row in rows), initial=0)
    ][:-1]
    assert len({row.doc_id for row in rows}) == len(rows) and rows != sorted(rows)
    for prefix_length in (20, 200, len(rows)):
        totals = total_by_source(rows[:prefix_length], "tokens")
        assert totals.keys() == {"hot", None} and totals["hot"] / 3 == pytest.approx(
            totals[None], abs=7
        )
