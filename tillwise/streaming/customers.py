"""Streaming jobs that update customer features and scores as invoice lines and customer records arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.lines import is_dated
from tillwise.models.forecast import CustomerScorer
from tillwise.operators.cleaning import clean_sales
from tillwise.operators.features import (
    feature_columns,
    distinct_count_aggregates,
    line_aggregates,
    purchase_keys,
)
from tillwise.schemas import CUSTOMER_FEATURES, INVOICE_LINES
from tillwise.sources.versioned import KeyedTable, VersionedTable
from tillwise.streaming.job import StreamJob, deduplicate_stream


class CustomerFeaturesStream(StreamJob):
    """Maintains each customer's purchase features over all lines that have an invoice date.

    Distinct counts are exact. Each of a customer's invoices and products has its own state entry, so entry size
    does not grow with purchase history. Only customers with new lines are written.
    """

    def start(self) -> StreamingQuery:
        sales = clean_sales(self.arrivals(INVOICE_LINES)).filter(is_dated())
        keys = purchase_keys(sales)
        sales_and_keys = sales.unionByName(
            deduplicate_stream(keys, keys.columns), allowMissingColumns=True
        )
        totals = sales_and_keys.groupBy("customer_id").agg(
            *line_aggregates(), *distinct_count_aggregates()
        )
        return self.for_each_batch(
            totals.select("customer_id", *feature_columns()), self._table.upsert
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            VersionedTable(self.spark, self.table_folder, CUSTOMER_FEATURES),
            ("customer_id",),
        )


class CustomerScoresStream(StreamJob):
    """Appends a segment and a spend prediction for each incoming customer, using a saved scorer."""

    def start(self, scorer_path: str) -> StreamingQuery:
        return self.append(
            CustomerScorer.load(self.spark, scorer_path).score(
                self.arrivals(CUSTOMER_FEATURES)
            )
        )

    def read(self) -> DataFrame:
        schema = "customer_id bigint, kmeans_cluster int, predicted_log_spend double"
        return self.spark.read.schema(schema).parquet(self.table_folder)
