"""Resumable pipeline that runs the three stages in order, passing data between them only through saved tables."""

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise import defaults
from tillwise.plans.layout import OutputLayout
from tillwise.plans.prepare import prepare_customers
from tillwise.plans.segment import segment_and_mine
from tillwise.plans.train import train_and_evaluate
from tillwise.schemas import PREDICTION_LOG, SEGMENTED_CUSTOMERS
from tillwise.sources.files import is_write_complete, read_marker, write_marker
from tillwise.sources.stage_tables import MissingInputError, read_input

STAGES = ("prepare", "segment", "train")

_log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    source: str,
    layout: OutputLayout,
    cutoff: date = defaults.CUTOFF,
    start_at: str | None = None,
) -> list[str]:
    """Run the stages from ``start_at`` onward and return the names of those that ran.

    Without ``start_at``, an interrupted run with the same settings resumes after its last completed stage.
    Any other run starts from the beginning.
    """
    if start_at not in (None, *STAGES):
        raise ValueError(
            f"There is no stage {start_at!r}; choose one of {', '.join(STAGES)}."
        )
    settings = {
        "source": source,
        "cutoff": cutoff.isoformat(),
        "parquet": layout.parquet,
    }
    inputs = {
        "prepare": [],
        "segment": [layout.customer_matrix, layout.clean_lines],
        "train": [layout.segmented_customers],
    }
    jobs = {
        "prepare": lambda: prepare_customers(spark, source, layout, cutoff),
        "segment": lambda: segment_and_mine(spark, *inputs["segment"], layout),
        "train": lambda: train_and_evaluate(spark, *inputs["train"], layout),
    }

    pending = STAGES[
        STAGES.index(
            start_at or _find_unfinished_stage(spark, layout, settings) or STAGES[0]
        ) :
    ]
    for stage in pending:
        for path in inputs[stage]:
            if not is_write_complete(spark, path):
                raise MissingInputError(
                    f"Stage {stage!r} needs a complete table at {path}; start earlier."
                )
        write_marker(
            spark, layout.progress, json.dumps({"settings": settings, "running": stage})
        )
        _log.info("Running stage %s", stage)
        jobs[stage]()
    write_marker(
        spark, layout.progress, json.dumps({"settings": settings, "running": None})
    )
    return list(pending)


def segmented_predictions(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Join a completed run's saved test predictions with each customer's DBSCAN and Ward cluster labels."""
    predictions = read_input(spark, layout.test_predictions, PREDICTION_LOG)
    customers = read_input(spark, layout.segmented_customers, SEGMENTED_CUSTOMERS)
    columns = (
        "model",
        "customer_id",
        "dbscan_cluster",
        "hier_cluster",
        "label",
        "prediction",
        "score",
    )
    return predictions.join(customers, "customer_id").select(*columns)


def _find_unfinished_stage(
    spark: SparkSession, layout: OutputLayout, settings: dict[str, object]
) -> str | None:
    try:
        progress = json.loads(read_marker(spark, layout.progress))
    except json.JSONDecodeError:
        return None
    return progress["running"] if progress["settings"] == settings else None
