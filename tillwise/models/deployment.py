"""Persistence for the selected spend and high-value models, plus the preprocessing needed to score new customers.

Parameters are stored in one JSON manifest, so loading never executes serialized code. A nearest-neighbor model's
reference points grow with the training data, so they are stored in a Parquet table next to the manifest. The manifest
is written last, so it never references a partially written table.
"""

import json
import uuid
from dataclasses import dataclass, fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillwise.models.boosting import BoostedTrees
from tillwise.models.forest import Forest
from tillwise.models.holdout import FULL_FIT, Model
from tillwise.models.knn import NearestVoters
from tillwise.models.linear import LinearModel, LinearPredictor
from tillwise.models.mlp import Network
from tillwise.models.svm import CalibratedSvm, KernelSvm
from tillwise.models.trees import Binning, Trees
from tillwise.operators.points import Points
from tillwise.operators.scaling import Scaler
from tillwise.operators.segments import SegmentCenters
from tillwise.runtime import checkpoint
from tillwise.schemas import CUSTOMER_SCORES
from tillwise.sources.files import read_marker, write_marker
from tillwise.sources.stage_tables import MissingInputError

_MANIFEST_FILE = "deployment.json"
_MODEL_CLASSES = (
    LinearPredictor,
    Forest,
    BoostedTrees,
    CalibratedSvm,
    NearestVoters,
    Network,
)
_COMPONENT_CLASSES = (
    SegmentCenters,
    Scaler,
    LinearModel,
    Binning,
    Trees,
    KernelSvm,
    Points,
)


@dataclass(frozen=True)
class Deployment:
    segments: SegmentCenters
    scaler: Scaler
    spend_name: str
    spend_model: Model
    value_name: str
    value_model: Model

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Deployment":
        if not (manifest := read_marker(spark, f"{model_dir}/{_MANIFEST_FILE}")):
            raise MissingInputError(
                f"There are no saved models at {model_dir}. Choose and save them first."
            )
        classes_by_name = {
            class_.__name__: class_
            for class_ in (cls, *_MODEL_CLASSES, *_COMPONENT_CLASSES)
        }

        def decode(payload: dict) -> Any:
            if "table" in payload:
                return spark.read.parquet(f"{model_dir}/{payload['table']}")
            if "dtype" in payload:
                return np.array(payload["array"], payload["dtype"])
            return classes_by_name[payload.pop("kind")](**payload)

        return json.loads(manifest, object_hook=decode)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Overwrite the deployment in ``model_dir``, omitting trees used only for cross-validation."""

        def encode(obj: Any) -> Any:
            if isinstance(obj, DataFrame):
                table_name = f"voters-{uuid.uuid4().hex[:12]}"
                obj.write.parquet(f"{model_dir}/{table_name}")
                return {"table": table_name}
            if isinstance(obj, np.ndarray):
                return {"dtype": obj.dtype.name, "array": obj.tolist()}
            if is_dataclass(obj):
                obj = obj.only(FULL_FIT) if isinstance(obj, Trees) else obj
                return {"kind": type(obj).__name__} | {
                    field.name: getattr(obj, field.name) for field in fields(obj)
                }
            return obj.item()

        write_marker(
            spark, f"{model_dir}/{_MANIFEST_FILE}", json.dumps(self, default=encode)
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Return each customer's segment and both predictions, using only that customer's purchase features."""
        segmented = self.segments.assign(customers).select(
            "customer_id", self.segments.label, self.scaler.point()
        )
        segmented = checkpoint(segmented)
        input_df = segmented.selectExpr(
            "customer_id AS id", "point", "double(NULL) AS label", f"{FULL_FIT} AS fold"
        )
        spend_df = self.spend_model.predictions(input_df).selectExpr(
            "customer_id", "prediction AS predicted_log_spend"
        )
        value_df = self.value_model.predictions(input_df)
        value_df = value_df.selectExpr(
            "customer_id",
            "int(prediction) AS predicted_high_value",
            "score AS probability",
        )
        model_names = {
            "spend_model": lit(self.spend_name),
            "value_model": lit(self.value_name),
        }
        scored = segmented.join(spend_df, "customer_id").join(value_df, "customer_id")
        return scored.withColumns(model_names).select(*CUSTOMER_SCORES.names)
