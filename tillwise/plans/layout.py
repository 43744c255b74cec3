"""Paths of the stage tables and reports under a single output directory."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.runtime import run_concurrently
from tillwise.sources.stage_tables import write_stage_table


@dataclass(frozen=True)
class OutputLayout:
    """Output paths under ``root``.

    Reports are CSV with a header row. So are tables, unless ``parquet`` is set, which suits large ledgers better.
    """

    root: str
    parquet: bool = False

    @property
    def clean_lines(self) -> str:
        return self._table("clean_lines")

    @property
    def customer_matrix(self) -> str:
        return self._table("customer_matrix")

    @property
    def segmented_customers(self) -> str:
        return self._table("segmented_customers")

    @property
    def test_predictions(self) -> str:
        return self._table("test_predictions")

    @property
    def return_probabilities(self) -> str:
        return self._table("return_probabilities")

    @property
    def customer_scores(self) -> str:
        return self._table("customer_scores")

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress.json"

    def report(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def write_reports(
        self, spark: SparkSession, **reports: Callable[[], DataFrame]
    ) -> None:
        """Build the named reports concurrently and write each as a directory of CSV files with headers."""

        def write_report(name: str) -> None:
            write_stage_table(reports[name](), self.report(name))

        run_concurrently(spark, *[partial(write_report, name) for name in reports])

    def _table(self, name: str) -> str:
        return f"{self.root}/{name}.parquet" if self.parquet else f"{self.root}/{name}"
