"""Test the query plan properties and session settings required to run on a large cluster."""

import re
from unittest.mock import Mock

import pytest

from tests.helpers import get_data_dir
from tillwise.queries import baskets, customers, evaluation, ledger, models, segments
from tillwise.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    get_shared_dir,
    compute_num_tasks,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        baskets.basket_suggestions,
        baskets.catalog_pair_rules,
        segments.silhouette_scores,
        evaluation.roc_curves,
        evaluation.bootstrap_r2_intervals,
    ],
)
def test_pairwise_queries_avoid_cross_joins_and_single_partition_stages(
    spark, plan_of, query
):
    # Task count depends on row count, so the input must exceed one task's capacity to verify that work is distributed.
    plan = plan_of(query(spark, get_data_dir("sf0.1")))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython", plan
    )


def test_only_tables_within_row_threshold_are_broadcast(spark, plan_of):
    assert "broadcast" in plan_of(
        broadcast_if_small(spark.range(1), MAX_BROADCAST_ROWS), "extended"
    )
    assert "broadcast" not in plan_of(
        broadcast_if_small(spark.range(1), MAX_BROADCAST_ROWS + 1), "extended"
    )


def test_task_count_scales_with_row_count(spark):
    assert compute_num_tasks(spark, 10, min_rows=100, max_rows=1000) == 1
    assert compute_num_tasks(spark, 10**9, min_rows=100, max_rows=1000) == 10**6


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///scratch"
    get_shared_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")
