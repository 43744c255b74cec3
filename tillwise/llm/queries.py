"""Queries that run each corpus operator on its full table in a data directory, using the default recipe.

Queries that can be expressed in plain SQL have an equivalent ``*_SQL`` constant in the DuckDB dialect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from tillwise.llm import recipe
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.extraction import MainTextExtractor
from tillwise.llm.language import LanguageModel
from tillwise.llm.multi_index import MultiIndex
from tillwise.llm.quality import QualityModel
from tillwise.llm.sampling import in_fold
from tillwise.llm.simhash import find_near_duplicate_clusters
from tillwise.llm.substrings import remove_repeated_passages
from tillwise.llm.tables import read_table
from tillwise.llm.url_filter import RULE_SCHEMA, extract_url_aliases, apply_url_rules
from tillwise.runtime import create_local_dataframe


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents.

    Documents with a null id are in neither the training set nor the holdout set.
    """
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold("doc_id", 4, 2)
    predictions = LanguageModel.fit_identify(docs, ~is_holdout, keep=["doc_id"])
    return predictions.select(
        "doc_id",
        is_holdout.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and report its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    extracted = MainTextExtractor.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = in_fold("doc_id", 5, 0)
    scored = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_holdout)
    ).score(docs)
    predicted = (
        (col("score") >= recipe.MIN_QUALITY_SCORE).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", is_holdout.eqNullSafe(True).alias("held_out"), "score", predicted
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read the files back to build a per-document manifest."""
    return recipe.build_token_manifest(
        recipe.write_tokens(read_table(spark, data_dir, "documents"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mixture, along with its source's size and target."""
    return recipe.plan_default_mixture(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    ).report()


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate a passage of an earlier document, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace("clean_text", r"[ \x09-\x0D](?:[ \x09-\x0D]+|(?<! ))", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc, doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n THEN
        md5(string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING))
    END AS passage FROM words),
judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS is_copy FROM windows),
covered AS (
    SELECT *, coalesce(bool_or(is_copy) OVER (PARTITION BY doc ORDER BY place ROWS 49 PRECEDING), false) AS is_removed
    FROM judged)
SELECT docs.doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM docs LEFT JOIN covered USING (doc) GROUP BY doc, docs.doc_id
"""


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbors by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % recipe.QUERY_STRIDE == 0)
    return (
        MultiIndex.build(vectors)
        .search(queries, recipe.NEIGHBORS)
        .withColumnRenamed("id", "vec_id")
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark text, and hash the ids of the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


DECONTAMINATION_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS line, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0),
words AS (
    SELECT line, is_item, id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
windows AS MATERIALIZED (
    SELECT line, is_item, id, width, place, string_agg(word, ' ') OVER (
        PARTITION BY line, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM words JOIN widths ON NOT is_item OR width = least(n, 10) QUALIFY place + width - 1 <= n),
hits AS (
    SELECT doc.line, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows doc JOIN windows item USING (passage) WHERE item.is_item AND NOT doc.is_item)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (line) WHERE NOT is_item GROUP BY line, id, len(words)
"""


def url_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed by its own rule, falling back to the rules of page-declared aliases."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_dataframe(spark, recipe.URL_RULES, RULE_SCHEMA)
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_url_aliases(pages)
    ).drop("url")
