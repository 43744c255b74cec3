"""Five-stage pipeline that converts raw documents to packed training tokens, persisting each stage as Parquet.

Every stage takes the SparkSession, the previous stage's output and the data directory. To run the full pipeline:

    spark-submit corpus_pipeline.py <data folder> <new token store>
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import recipe
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.language import LanguageModel
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.tables import read_table
from tillwise.runtime import (
    build_session,
    eager_shuffle_cleanup,
    sql_settings,
    write_through,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labeled documents, then drop texts with no letters or no close language match."""
    return LanguageModel.fit(docs).drop_rejected(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate cluster to the row with the smallest id (nulls last), keeping one row on ties."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from the benchmark table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the default mixture. Null counts as a separate source."""
    return recipe.plan_default_mixture(docs).documents()


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to a token store and return its manifest. Null text is treated as empty."""
    return recipe.build_token_manifest(recipe.write_tokens(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. An empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        with eager_shuffle_cleanup(spark):
            docs = write_through(result)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training tokens."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "store", help="folder for the token store, which must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = build_session("tillwise corpus pipeline")
    with sql_settings(spark, {recipe.TOKEN_STORE_CONF_KEY: args.store}):
        run(spark, args.data).selectExpr(
            "count(*) AS documents", "sum(n_tokens) AS tokens"
        ).show()


if __name__ == "__main__":
    main()
