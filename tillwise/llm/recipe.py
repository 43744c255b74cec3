"""The default recipe: settings and steps shared by the built-in queries and the corpus pipeline."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwise.llm.mixing import Mixture, assign_cyclic_weights
from tillwise.llm.token_files import TokenStore
from tillwise.llm.url_filter import ALLOW, BLOCK
from tillwise.runtime import new_scratch_path

MIN_QUALITY_SCORE = 0.3

SOURCE_WEIGHT_CYCLE = (3, 1, 2)
MIX_BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
TOKEN_STORE_CONF_KEY = "spark.tillwise.tokenStore"

QUERY_STRIDE = 20
NEIGHBORS = 20

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def plan_default_mixture(docs: DataFrame, keep: Sequence[str] | None = None) -> Mixture:
    return Mixture.plan(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE),
        MIX_BUDGET_SHARE,
        MAX_EPOCHS,
        keep=keep,
    )


def write_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> TokenStore:
    """Write a token store, using the tokenizer in ``$TOKENIZER_DIR`` by default.

    The output path is read from the session config ``TOKEN_STORE_CONF_KEY`` and must not exist yet. If unset, a new
    path in the shared scratch directory is used.
    """
    spark = docs.sparkSession
    path = spark.conf.get(TOKEN_STORE_CONF_KEY, None) or new_scratch_path(
        spark, "tokens"
    )
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return TokenStore.write(docs, path, tokenizer_file, END_ID)


def build_token_manifest(store: TokenStore) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its 32-bit token ids."""
    return store.checksums().withColumnRenamed("key", "doc_id")
