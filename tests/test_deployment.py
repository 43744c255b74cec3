"""Test model selection, persistence and scoring, and returning-customer prediction."""

import numpy as np
import pandas as pd
import pytest

from tests import made_up
from tests.helpers import to_sorted_pandas, saved
from tillwise.cli import main
from tillwise.models.boosting import BoostedTrees
from tillwise.operators.segments import SegmentCenters
from tillwise.plans.deploy import flag_best_models
from tillwise.queries import customers, stages
from tillwise.queries.segments import ASSIGN_TO_SEGMENTS_SQL
from tillwise.runtime import create_local_dataframe
from tillwise.schemas import PREDICTION_LOG
from tillwise.sources.tables import read_table


def test_model_selection_breaks_ties_by_name_and_ignores_test_set(spark):
    predictions = {"a": (0.0, 1.0), "b": (1.0, 0.0), "c": (1.0, 1.0)}
    log_rows = [
        (1, model, "classification", fold, 1.0, pred, pred)
        for model in predictions
        for fold, pred in zip((0, None), predictions[model])
    ]
    assert to_sorted_pandas(
        flag_best_models(create_local_dataframe(spark, log_rows, PREDICTION_LOG))
    ).is_winner.tolist() == [False, True, False]


@pytest.mark.parametrize("count", [0, 1, 2])
def test_predict_return_job_requires_at_least_two_customers(spark, tmp_path, count):
    lines = [
        (
            str(customer_id),
            "A",
            "",
            1,
            pd.Timestamp("2011-01-05"),
            2.0,
            customer_id,
            "Here",
        )
        for customer_id in range(count)
    ]
    made_up.write_table(tmp_path, "invoice_lines", lines)
    assert stages.predict_return_job(spark, str(tmp_path)).count() == count // 2 * 2
