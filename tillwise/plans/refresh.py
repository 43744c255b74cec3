"""Incrementally update a saved customer matrix with new and late-arriving lines, without rescanning the ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillwise import defaults
from tillwise.functions.lines import is_before, is_dated
from tillwise.operators import features
from tillwise.operators.cleaning import clean_sales
from tillwise.runtime import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint_and_count,
    run_concurrently,
)
from tillwise.schemas import CUSTOMER_MATRIX
from tillwise.sources.files import read_marker, write_marker
from tillwise.sources.stage_tables import MissingInputError
from tillwise.sources.versioned import KeyedTable, VersionedTable

_PURCHASE_KEYS_SCHEMA = "customer_id bigint, is_invoice boolean, value string"
_TOTALS_SCHEMA = (
    "customer_id bigint, lines bigint, total_quantity bigint, total_spent double, avg_price double, "
    "price_scatter double, min_price double, max_price double, frequency bigint, unique_products bigint, "
    "future_spent double"
)
_INPUT_COLUMNS = (
    "customer_id",
    "invoice",
    "stock_code",
    "invoice_date",
    "quantity",
    "price",
    "line_total",
)


class MatrixStore:
    """Stores the matrix and the state for exact incremental updates: totals, invoice and product keys, and line ids.

    An update writes the next version of all four tables, the matrix last. Until that write completes, readers
    see the previous version, and a retry overwrites any partial output from the interrupted attempt.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._cutoff_path = f"{path}/cutoff.txt"
        self._line_ids = VersionedTable(spark, f"{path}/line_ids", "line_id bigint")
        self._keys = VersionedTable(
            spark, f"{path}/purchase_keys", _PURCHASE_KEYS_SCHEMA
        )
        self._totals = KeyedTable(
            VersionedTable(spark, f"{path}/totals", _TOTALS_SCHEMA), ("customer_id",)
        )
        self._matrix = VersionedTable(spark, f"{path}/matrix", CUSTOMER_MATRIX)

    def create(self, lines: DataFrame, cutoff: date = defaults.CUTOFF) -> None:
        """Build and save the initial matrix from a raw ledger."""
        if self._matrix.versions():
            raise ValueError(f"There already is a matrix at {self._matrix.folder}.")
        write_marker(self._spark, self._cutoff_path, cutoff.isoformat())
        sales = clean_sales(lines).filter(is_dated())
        self._keys.write(
            features.purchase_keys(sales.filter(is_before(cutoff))).distinct(), 0
        )
        self._totals.upsert(self._totals_of(sales, cutoff, 0), 0)
        self._publish(0)

    def apply(self, lines: DataFrame) -> int:
        """Apply the sales whose ``line_id`` has not been processed yet, and return their count."""
        version = self._versions()[-1] + 1
        incoming_sales = (
            clean_sales(lines)
            .filter(is_dated())
            .select("line_id", *_INPUT_COLUMNS)
            .distinct()
        )
        new_sales, line_count = checkpoint_and_count(
            incoming_sales.join(
                self._line_ids.read(before=version), "line_id", "left_anti"
            )
        )
        if line_count:
            run_concurrently(
                self._spark,
                lambda: self._absorb(new_sales, line_count, version),
                lambda: self._line_ids.write(new_sales.select("line_id"), version),
            )
            self._publish(version)
        return line_count

    def read(self) -> DataFrame:
        """Return the current matrix, with ``is_new`` flagging customers absent from the initial version."""
        initial = self._matrix.read_versions(self._versions()[:1]).select(
            "customer_id", "version"
        )
        current = self._matrix.latest().join(initial, "customer_id", "left")
        return current.withColumn("is_new", isnull("version")).drop("version")

    def _versions(self) -> list[int]:
        if not (versions := self._matrix.versions()):
            raise MissingInputError(
                f"There is no matrix at {self._matrix.folder}. Create one first."
            )
        return versions

    def _absorb(self, sales: DataFrame, line_count: int, version: int) -> None:
        """Record new purchase keys and upsert the totals of customers affected by the ``line_count`` new lines."""
        cutoff = date.fromisoformat(read_marker(self._spark, self._cutoff_path))
        affected_customers = broadcast_if_small(
            sales.select("customer_id").distinct(), line_count
        )
        existing_keys = self._keys.read(before=version)
        # Keys can be heavily skewed by customer, so filter them only when a broadcast join avoids the shuffle.
        if line_count <= MAX_BROADCAST_ROWS:
            existing_keys = existing_keys.join(
                affected_customers, "customer_id", "left_semi"
            )
        existing_totals = self._totals.read(before=version).join(
            affected_customers, "customer_id", "left_semi"
        )

        incoming_keys = features.purchase_keys(
            sales.filter(is_before(cutoff))
        ).distinct()
        self._keys.write(
            incoming_keys.join(existing_keys, incoming_keys.columns, "left_anti"),
            version,
        )
        partial_totals = self._totals_of(sales, cutoff, version).unionByName(
            existing_totals
        )
        self._totals.upsert(
            features.merge_totals(partial_totals, ["customer_id"]), version
        )

    def _totals_of(self, sales: DataFrame, cutoff: date, version: int) -> DataFrame:
        """Aggregate ``sales`` per customer, counting only the invoices and products first seen in ``version``."""
        sums = sales.groupBy("customer_id").agg(
            *features.line_aggregates(is_before(cutoff)), features.future_total(cutoff)
        )
        counts = (
            self._keys.read_versions([version])
            .groupBy("customer_id")
            .agg(*features.distinct_count_aggregates())
        )
        return sums.join(counts, "customer_id", "left").fillna(0, counts.columns)

    def _publish(self, version: int) -> None:
        """Write the matrix, relabelling all customers because new lines shift the median for unchanged ones too."""
        customers = features.returning_from_totals(
            self._totals.read(before=version + 1)
        )
        self._matrix.write(features.label_high_value(customers), version)
