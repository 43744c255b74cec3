import math

import numpy as np
import pytest

from tests.llm.made_up import read_rows, with_conflicting_columns
from tillwise.llm import queries
from tillwise.llm.codebooks import Codebooks
from tillwise.llm.multi_index import MultiIndex
from tillwise.runtime import create_local_dataframe

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def validate_and_compute_recall(
    results: list, vectors: dict[int, list], query_ids: list[int], k: int
) -> float:
    """Validate the ranks, scores and ordering of search results, and return recall@k against brute-force search."""
    hits = []
    assert {row[0] for row in results} == set(query_ids)
    for query_id in query_ids:
        scores = {
            vec_id: math.sumprod(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        true_neighbors = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[
            :k
        ]
        _, ranks, result_ids, result_scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, len(true_neighbors) + 1))
        assert result_scores == pytest.approx(
            [scores[vec_id] for vec_id in result_ids], rel=1e-12
        )
        assert list(result_ids) == sorted(
            set(result_ids), key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        hits += [vec_id in result_ids for vec_id in true_neighbors]
    return np.mean(hits) if hits else 1


def test_recall_against_brute_force(spark, corpus):
    rows = read_rows(corpus, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and len(vector or []) == len(rows[0][1])
    ]
    vectors = {
        vec_id: vector
        for vec_id, vector in rows
        if any(vector) and np.isfinite(np.array(vector, float)).all()
    }
    results = queries.embedding_neighbors(spark, corpus)
    assert results.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        validate_and_compute_recall(
            results.collect(),
            vectors,
            [vec_id for vec_id in vectors if vec_id % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_search_with_many_duplicate_vectors_across_shards_and_query_batches(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(900, 12)) * rng.lognormal(0, 0.5, size=(900, 1))
    matrix[::3] = 2 * matrix[0]
    df = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA),
        ["cell", "score"],
    )
    index = MultiIndex.build(df)
    query_df = df.filter("vec_id % 4 = 0")
    results = index.search(
        query_df, 10, max_trial_queries=60, shard_rows=100, lane_queries=70
    ).collect()
    assert index.cell_sizes.sum() == 900
    assert (
        validate_and_compute_recall(
            results, dict(enumerate(matrix.tolist())), [*range(0, 900, 4)], 10
        )
        >= 0.9
    )
    assert sorted(results) == sorted(
        index.search(query_df, 10, max_trial_queries=60).collect()
    )


def test_prunes_excess_duplicates_before_reranking_without_losing_recall(spark):
    vectors = [[3.0, 4.0]] * 40 + [[1.0, 0.0]] * 4 + [[0.0, -1.0]]
    df = create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    index = MultiIndex.build(df)
    assert sorted(row.id for row in index.contenders(3).entries.collect()) == [
        0,
        1,
        2,
        3,
        *range(40, 45),
    ]
    assert (
        validate_and_compute_recall(
            index.search(df, 3, recall=1).collect(),
            dict(enumerate(vectors)),
            [*range(45)],
            3,
        )
        == 1
    )


def test_duplicate_samples_do_not_reduce_centroid_count():
    sample = np.random.default_rng(0).normal(size=(600, 8))
    sample[::3] = sample[0]
    assert Codebooks.fit(sample, 12).cell_count == 12 * 12


@pytest.mark.parametrize("vectors", [[[2.0]], [[1.0], [-2.0], [3.0], [3.0]]])
def test_returns_all_neighbors_when_index_is_smaller_than_k(spark, vectors):
    df = create_local_dataframe(spark, enumerate(vectors), VECTOR_SCHEMA)
    query_ids = list(range(len(vectors))) if len(vectors) > 1 else []
    assert (
        validate_and_compute_recall(
            MultiIndex.build(df).search(df, 20).collect(),
            dict(enumerate(vectors)),
            query_ids,
            20,
        )
        == 1
    )


def test_traverse_orders_cells_by_summed_distance_and_stops_early():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(7, 3)), rng.normal(size=(5, 2)))
    query = rng.normal(size=5)
    sizes = [cell % 3 and 2 for cell in range(35)]
    expected = [
        cell
        for cell in np.argsort(np.add.outer(*codebooks.distances(query)).ravel())
        if sizes[cell]
    ]
    assert (
        codebooks.traverse(query, sizes, 1000) == expected
        and codebooks.traverse(query, sizes, 9) == expected[:5]
    )
