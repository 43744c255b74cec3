"""Exact ROC curves and AUC for the classifiers in a prediction log.

Rows are first counted per distinct score, which handles ties. Each model's thresholds are then range-partitioned
across tasks, without binning.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lead, max_by, struct

from tillwise.operators.metrics import CLASSIFICATION, filter_test_rows
from tillwise.operators.ordering import SLICE, add_running_sums, assign_range_slices


def roc_curves(predictions: DataFrame) -> DataFrame:
    """Compute each model's ROC curve from (0, 0) to (1, 1).

    Intermediate thresholds with the same positive and negative counts as the next one are collinear and dropped.
    """
    thresholds = _count_by_threshold(predictions)
    model_window = Window.partitionBy("model")
    step = struct("positives", "negatives")
    slice_stats = thresholds.groupBy("model", SLICE).agg(
        lead(max_by(step, "threshold"))
        .over(model_window.orderBy(SLICE))
        .alias("step_after_slice"),
        F.max(F.max("threshold")).over(model_window).alias("highest"),
        F.sum(F.sum("positives")).over(model_window).alias("all_positives"),
        F.sum(F.sum("negatives")).over(model_window).alias("all_negatives"),
    )
    order = [desc("threshold")]
    next_step = coalesce(
        lead(step).over(Window.partitionBy("model", SLICE).orderBy(*order)),
        "step_after_slice",
    )
    flagged_df = (
        thresholds.join(slice_stats, ["model", SLICE])
        .filter("all_positives > 0 AND all_negatives > 0")
        .withColumn(
            "is_corner",
            (col("threshold") == col("highest")) | ~step.eqNullSafe(next_step),
        )
    )
    sums = {
        "hits": col("positives"),
        "false_alarms": col("negatives"),
        "point_no": col("is_corner").cast("int"),
    }
    corners = add_running_sums(flagged_df, order, ["model"], **sums).filter("is_corner")
    corner = "struct(point_no, threshold, false_alarms / all_negatives AS fpr, hits / all_positives AS tpr)"
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr)"
    return corners.selectExpr(
        "model", f"inline(IF(point_no = 1, array({origin}, {corner}), array({corner})))"
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute each model's AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    cumulative_df = add_running_sums(
        _count_by_threshold(predictions),
        [desc("threshold")],
        ["model"],
        hits=col("positives"),
    )
    return cumulative_df.groupBy("model").agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        expr(
            "try_divide(sum(negatives * (hits - positives / 2)), double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def _count_by_threshold(predictions: DataFrame) -> DataFrame:
    counts = (
        filter_test_rows(predictions, CLASSIFICATION)
        .filter("score IS NOT NULL")
        .groupBy("model", col("score").alias("threshold"))
        .agg(
            expr("count_if(label = 1) AS positives"),
            expr("count_if(label != 1) AS negatives"),
        )
    )
    return assign_range_slices(counts, ["model", desc("threshold")])
