"""Classification by the vote of the nearest training customers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit

from tillwise.models.holdout import FULL_FIT, TrainTestData, to_prediction_log
from tillwise.operators.neighbors import NeighborSearch
from tillwise.operators.points import Points

NUM_NEIGHBORS = 5


@dataclass(frozen=True)
class NearestVoters:
    train: Points
    has_folds: bool
    voters: int

    @classmethod
    def fit(
        cls, data: TrainTestData, num_neighbors: int = NUM_NEIGHBORS
    ) -> "NearestVoters":
        return cls(data.train, data.folds > 0, num_neighbors)

    def predictions(self, df: DataFrame) -> DataFrame:
        """Return each row's ``score`` (fraction of neighbors in class 1) and strict-majority ``prediction``.

        Neighbors from a row's own fold are excluded, so a single search covers the test rows and all folds.
        """
        search = NeighborSearch(self.voters, apart="fold" if self.has_folds else None)
        neighbors_df = search.join(self.train.saved(df), self.train)
        if self.train.count == 1:
            # A single training customer has no neighbors, so add it back to get the default score of 0.
            neighbors_df = neighbors_df.unionByName(
                df.filter(col("fold") != FULL_FIT), allowMissingColumns=True
            )
        score = coalesce(avg("neighbor_label"), lit(0.0)).alias("score")
        scored_df = neighbors_df.groupBy("id", "fold", "label").agg(score)
        return to_prediction_log(
            scored_df, "score", (col("score") > 0.5).cast("double").alias("prediction")
        )
