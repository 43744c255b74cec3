import random
import re

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import assert_same_rows
from tests.llm.brute_force import connected_components, find_hamming_pairs, simhash
from tests.llm.made_up import documents, read_rows, with_conflicting_columns
from tillwise import runtime
from tillwise.llm import queries
from tillwise.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_clusters,
)
from tillwise.runtime import create_local_dataframe, sql_settings, write_through


def expected_clusters(docs: list[tuple]) -> list[tuple]:
    """Return each document's key and fingerprint, followed by its cluster's minimum key and minimum fingerprint."""
    fingerprints = [simhash(text) for _, text, *_ in docs]
    components = connected_components(fingerprints, find_hamming_pairs(fingerprints, 3))
    min_keys = {}
    for key, fp in sorted(
        (row[0], fp) for row, fp in zip(docs, fingerprints) if row[0] is not None
    ):
        min_keys.setdefault(min(components[fp]), key)
    return [
        (row[0], f"{fp:016x}", min_keys.get(min(components[fp])), min(components[fp]))
        for row, fp in zip(docs, fingerprints)
    ]


def test_clusters_match_brute_force(spark, corpus):
    expected = expected_clusters(read_rows(corpus, "documents", "doc_id", "text"))
    assert_same_rows(
        queries.simhash_dedup(spark, corpus).collect(), [row[:3] for row in expected]
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"), [(3, 2048), (3, 60), (0, 2048), (1, 2), (4, 2048)]
)
def test_skewed_buckets_preserve_connected_components(spark, max_distance, max_bucket):
    rng = random.Random(0)

    def flip_bits(base: int, num_flips: int, positions: range) -> int:
        return base ^ sum(1 << bit for bit in rng.sample(positions, num_flips))

    # A group sharing its low 32 bits, a subgroup sharing its low 48, and a chain with up to five bit flips per step.
    fingerprints = [flip_bits(0, rng.randint(2, 7), range(32, 64)) for _ in range(150)]
    fingerprints += [flip_bits(0, rng.randint(3, 9), range(48, 64)) for _ in range(40)]
    for _ in range(200):
        fingerprints.append(flip_bits(fingerprints[-1], rng.randint(1, 5), range(64)))
    fingerprints = {fp - 2**64 * (fp >> 63) for fp in fingerprints}
    edges = build_fingerprint_edges(
        create_local_dataframe(spark, zip(fingerprints), "bits bigint"),
        max_distance,
        max_bucket,
    ).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_hamming_pairs(fingerprints, max_distance)
    )


def test_identical_rows_do_not_cause_partition_skew(spark, plain_shuffles):
    docs = spark.range(40_000, numPartitions=1).selectExpr(
        "7L AS doc_id", "'one text' AS text"
    )
    partition_counts = (
        find_near_duplicate_clusters(docs)
        .groupBy(spark_partition_id(), "component_id")
        .count()
        .collect()
    )
    sizes = [row["count"] for row in partition_counts if row.component_id == 7]
    assert sum(sizes) == 40_000 and max(sizes) < 20_000


def test_keeps_exactly_one_row_per_cluster(odd_docs):
    docs = with_conflicting_columns(odd_docs, ["fingerprint", "identity"])
    deduplicated_df = drop_near_duplicates(docs.union(docs))
    representatives = {
        root: min_key for _, _, min_key, root in expected_clusters(documents())
    }
    assert (
        deduplicated_df.dtypes == docs.dtypes
        and len(representatives) < len(documents()) - 8
    )
    assert_same_rows(
        [row[:1] for row in deduplicated_df.collect()], zip(representatives.values())
    )


@pytest.mark.parametrize(("max_broadcast_rows", "text_shuffles"), [(1000, 0), (0, 1)])
def test_distinct_rows_are_shuffled_at_most_once(
    spark, monkeypatch, capsys, max_broadcast_rows, text_shuffles
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    representatives = [(1, "a b c"), (2, None), (None, "x y z"), (1, "p q r")]
    duplicates = [(None, "a b c"), (3, "A  b c"), (4, ""), (None, None)]
    docs = write_through(
        create_local_dataframe(
            spark, duplicates + representatives, "doc_id bigint, text string"
        )
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs)
        deduplicated_df.explain("formatted")
        assert_same_rows(deduplicated_df.collect(), representatives)
    exchanges = re.findall(
        r"\) Exchange\nInput.*(?:input_row|text)#", capsys.readouterr().out
    )
    assert len(exchanges) == text_shuffles
