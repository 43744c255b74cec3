import zlib

import numpy as np
import pytest

from tests.llm.made_up import (
    SYLLABLES,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_table,
)
from tillwise.llm import queries
from tillwise.llm.language import LanguageModel
from tillwise.llm.tables import read_table
from tillwise.runtime import create_local_dataframe


@pytest.fixture(scope="module")
def model(spark, corpora):
    return LanguageModel.fit(read_table(spark, corpora["odd"], "documents"))


def test_predicts_language_of_held_out_documents(spark, corpora):
    true_labels = dict(read_rows(corpora["given"], "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, corpora["given"]).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(
            corpora["given"], "labels", "doc_id", "quality"
        )
        if quality
    }
    assert not any(
        row.rejected for row in predictions if row.doc_id in high_quality_ids
    )


def test_held_out_labels_do_not_leak_into_training(spark, corpora, tmp_path):
    baseline = sorted(queries.language_id(spark, corpora["odd"]).collect(), key=str)
    held_out_ids = {row.doc_id for row in baseline if row.held_out}
    write_table(
        tmp_path,
        "documents",
        [
            (*row[:2], "zz", *row[3:]) if row[0] in held_out_ids else row
            for row in documents()
        ],
    )
    assert (
        len(baseline) == len(documents())
        and sorted(queries.language_id(spark, tmp_path).collect(), key=str) == baseline
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert all((model.languages == lang).sum() > 1 for lang in SYLLABLES)
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_texts_without_letters_or_in_unknown_languages(spark, model):
    texts = [
        None,
        "",
        "12 + 3!",
        "жщюя фыдц " * 40,
        "xyxy wjwj pfpf " * 40,
        generate_text(5, 80, "bb").upper(),
    ]
    texts.append(f"{generate_text(6, 30, 'bb')} {generate_text(7, 50_000, 'cc')}")
    docs = create_local_dataframe(spark, enumerate(texts), "id int, text string")
    predictions = model.identify(docs).orderBy("id").collect()
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions[3:5])
    assert [(row.lang_pred, row.rejected) for row in predictions[5:]] == [
        ("bb", False),
        ("cc", False),
    ]
    assert sorted(row.id for row in model.drop_rejected(docs).collect()) == [5, 6]


def test_model_is_independent_of_partitioning(odd_docs, model):
    refitted = LanguageModel.fit(
        with_conflicting_columns(odd_docs, ["language"]).repartition(5)
    )
    assert np.array_equal(refitted.centroids, model.centroids) and np.array_equal(
        refitted.max_distances, model.max_distances
    )


def test_other_columns_pass_through(odd_docs, model):
    docs = with_conflicting_columns(odd_docs, ["score"])
    assert model.drop_rejected(docs).schema == docs.schema
    assert all(
        row["a.b"] == {"own": 1} and 0 <= row.score <= 1
        for row in model.identify(docs).collect()
    )


def test_model_without_labels_predicts_und_and_rejects_only_blank_texts(
    spark, odd_docs, corpora
):
    predictions = LanguageModel.fit(odd_docs.filter("lang IS NULL")).identify(
        odd_docs.filter("doc_id IN (1, 61)")
    )
    assert sorted(predictions.select("lang_pred", "rejected").collect()) == [
        ("und", False),
        ("und", True),
    ]
    assert queries.language_id(spark, corpora["empty"]).collect() == []
