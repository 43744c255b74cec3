import zlib

import numpy as np
import pyarrow as pa

from tests.llm.made_up import (
    documents,
    generate_text,
    read_rows,
    make_tables,
    with_conflicting_columns,
    write_table,
)
from tillwise.llm import queries
from tillwise.llm.passages import Bags
from tillwise.llm.quality import Network, QualityModel
from tillwise.runtime import create_local_dataframe


def test_predicts_held_out_labels(spark, corpora):
    true_labels = dict(read_rows(corpora["given"], "labels", "doc_id", "quality"))
    actual = queries.quality_scores(spark, corpora["given"]).collect()
    assert len(actual) == len(read_rows(corpora["given"], "documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    held_out = [row for row in actual if row.held_out]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out
                    if true_labels.get(row.doc_id) == label
                ]
            )
            > 0.85
        )


def test_scores_edge_case_rows_without_leaking_held_out_labels(
    spark, corpora, tmp_path
):
    baseline = sorted(queries.quality_scores(spark, corpora["odd"]).collect(), key=str)
    assert len(baseline) == len(documents()) and all(
        0 <= row.score <= 1 for row in baseline
    )
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    write_table(tmp_path, "documents", documents())
    write_table(
        tmp_path,
        "labels",
        [
            (row[0], 0, 1) if row[0] in held_out_ids else row
            for row in make_tables()["labels"]
        ],
    )
    assert (
        sorted(queries.quality_scores(spark, tmp_path).collect(), key=str) == baseline
    )


def test_attention_is_highest_on_the_spam_passage(spark):
    def make_text(doc_id: int) -> str:
        passages = [generate_text(100 * doc_id + i, 64) for i in range(10)]
        if doc_id % 2:
            # Replace one passage with synthetic spam.
            passages[doc_id % 7] = " ".join(
                word.upper() + "!!" for word in passages[0].split()
            )
        return "\n".join(passages)

    docs = create_local_dataframe(
        spark,
        [(n, make_text(n), 1 - n % 2) for n in range(160)],
        "doc_id long, text string, quality int",
    )
    docs = with_conflicting_columns(docs, ["score", "label"])
    actual = (
        QualityModel.fit(docs, docs.filter("doc_id < 120"))
        .score(docs.filter("doc_id >= 120"))
        .collect()
    )
    assert all(
        (row.score > 0.5) == row.quality and np.isclose(sum(row.attention), 1)
        for row in actual
    )
    assert all(
        np.argmax(row.attention) == row.doc_id % 7 for row in actual if not row.quality
    )


def test_passages_cover_full_text_and_are_independent_of_batching():
    texts = [
        "",
        generate_text(1, 64),
        generate_text(1, 65),
        " \n",
        generate_text(2, 20_000),
        "ka ka",
    ]
    batched = Bags.of(pa.array(texts))
    assert batched.sizes.tolist() == [1, 1, 2, 1, 313, 1]
    assert np.array_equal(
        batched.features,
        np.vstack([Bags.of(pa.array([text])).features for text in texts]),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=layer.shape) / 2 for layer in Network.initial(5, 0.5, rng))
    )
    bags = Bags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1.0, 0.0, 0.5])

    def compute_loss(candidate: Network) -> float:
        scores = candidate.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in network.gradient(bags, labels)._asdict().items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: getattr(network, name) + delta}))
            for delta in (step, -step)
        )
        assert np.isclose(
            (loss_plus - loss_minus) / 2, (gradient * step).sum(), rtol=1e-4, atol=0
        ), name


def test_scores_default_to_one_half_without_labels(spark, odd_docs, corpora):
    model = QualityModel.fit(
        odd_docs, create_local_dataframe(spark, [], "doc_id long, quality int")
    )
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}
    assert queries.quality_scores(spark, corpora["empty"]).collect() == []
