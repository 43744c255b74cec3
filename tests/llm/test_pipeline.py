from collections import Counter

import corpus_pipeline
from tests.llm.brute_force import find_hamming_pairs, simhash
from tests.llm.made_up import with_conflicting_columns
from tillwise.llm.recipe import TOKEN_STORE_CONF_KEY
from tillwise.llm.token_files import TokenStore
from tillwise.runtime import sql_settings, write_through


def test_each_stage_processes_previous_stage_output(spark, corpora, odd_docs):
    results = [with_conflicting_columns(odd_docs, ["rejected", "n_hit", "taken"])]
    for _, stage in corpus_pipeline.STAGES:
        results.append(write_through(stage(spark, results[-1], corpora["odd"])))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, lang_filtered, deduped, clean, mixed, written = (
        Counter(row.doc_id for row in result.collect()) for result in results
    )

    assert {60, 61, 62, 63} <= (raw - lang_filtered).keys() and set(
        range(60)
    ) <= clean.keys()
    assert {66, 67, 68, 76, 2**62, None} <= (lang_filtered - deduped).keys()
    fingerprints = [simhash(row.text) for row in results[2].collect()]
    assert len(set(fingerprints)) == len(fingerprints) and not find_hamming_pairs(
        fingerprints, 3
    )
    assert (deduped - clean).keys() == {72, 73}
    assert mixed != clean and all(
        count <= 2 * clean[doc_id] for doc_id, count in mixed.items()
    )
    assert written == mixed


def test_run_writes_token_store_to_configured_path(spark, corpora, tmp_path):
    with sql_settings(spark, {TOKEN_STORE_CONF_KEY: f"{tmp_path}/tokens"}):
        manifest = corpus_pipeline.run(spark, corpora["given"])
    stored_df = (
        TokenStore(spark, f"{tmp_path}/tokens").documents().select("key", "start")
    )
    assert manifest.count() > 1000 and sorted(
        manifest.select("doc_id", "start").collect()
    ) == sorted(stored_df.collect())


def test_empty_corpus_returns_no_rows(spark, corpora):
    assert corpus_pipeline.run(spark, corpora["empty"]).collect() == []


def test_cli_writes_token_store_and_prints_document_count(
    spark, corpora, tmp_path, capsys
):
    corpus_pipeline.main([corpora["odd"], f"{tmp_path}/tokens"])
    doc_count = TokenStore(spark, f"{tmp_path}/tokens").documents().count()
    assert doc_count > 0 and f" {doc_count}|" in capsys.readouterr().out
