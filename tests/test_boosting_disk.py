"""Tests for boosting's checkpoint disk usage and recovery from cache loss."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from tests.test_models import make_friedman1, make_examples
from tillwise.models import boosting
from tillwise.runtime import get_shared_dir


def test_checkpoint_size_does_not_grow_with_stage_count(spark):
    examples = make_examples(spark, *make_friedman1(600), tested=0, folds=2)
    assert examples.shards.tasks == 1
    checkpoint_dir = Path(urlparse(get_shared_dir(spark)).path)
    bytes_written = []
    for stages in (1, 26):
        existing_files = set(checkpoint_dir.glob("rdd-*/part-*"))
        boosting.BoostedTrees.fit(examples, stages=stages, depth=1)
        bytes_written.append(
            sum(
                path.stat().st_size
                for path in set(checkpoint_dir.glob("rdd-*/part-*")) - existing_files
            )
        )
    assert 0 < bytes_written[0] == bytes_written[1]


def test_residuals_are_recomputed_exactly_after_cache_loss(spark, monkeypatch):
    examples = make_examples(spark, *make_friedman1(600), tested=0, folds=2)
    grow_stage = boosting._grow_stage
    expected = boosting.BoostedTrees.fit(examples, stages=14, depth=1).trees

    def grow_stage_uncached(shards, *args):
        return grow_stage(shards.unpersist(blocking=True), *args)

    monkeypatch.setattr(boosting, "_grow_stage", grow_stage_uncached)
    monkeypatch.setattr(boosting, "_STAGES_PER_CHAIN", 8)
    actual = boosting.BoostedTrees.fit(examples, stages=14, depth=1).trees
    assert np.array_equal(expected.cuts, actual.cuts) and np.array_equal(
        expected.values, actual.values
    )
