"""Streaming jobs that maintain sales lines and revenue from an at-least-once feed or incoming CSV exports.

Both new lines and duplicates can arrive arbitrarily late. These jobs therefore set no watermark and retain
every valid line's ID, which is why they store their state in RocksDB rather than in memory.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.cleaning import clean_sales
from tillwise.operators.exploration import country_revenue, month_totals
from tillwise.runtime import cached
from tillwise.schemas import FEED_SALES_LINES, INVOICE_FEED
from tillwise.sources.exports import (
    accepted_lines,
    parse_exports,
    rejected_records,
    stream_export_lines,
)
from tillwise.sources.versioned import KeyedTable, VersionedTable
from tillwise.streaming.job import StreamJob, deduplicate_stream


class CleanLinesStream(StreamJob):
    """Appends every valid line of the feed to the sales table exactly once."""

    def start(self) -> StreamingQuery:
        return self.append(
            deduplicate_stream(clean_sales(self.arrivals(INVOICE_FEED)), ["line_id"])
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(FEED_SALES_LINES).parquet(self.table_folder)


class MonthlyRevenueStream(StreamJob):
    """Maintains line count and revenue per month. Late-arriving lines update the month of their invoice date."""

    def start(self) -> StreamingQuery:
        sales = clean_sales(self.arrivals(INVOICE_FEED)).select(
            "line_id", "invoice_date", "line_total"
        )
        return self.for_each_batch(
            month_totals(deduplicate_stream(sales, ["line_id"])), self._table.upsert
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        schema = "month_end date, line_count bigint, revenue double"
        return KeyedTable(
            VersionedTable(self.spark, self.table_folder, schema), ("month_end",)
        )


class CountryRevenueStream(StreamJob):
    """Maintains line count and revenue per country from incoming CSV exports, and quarantines invalid records."""

    def start(self) -> StreamingQuery:
        return self.for_each_batch(
            stream_export_lines(self.spark, self.inbox, self.files_per_batch),
            self._save,
        )

    def read(self) -> DataFrame:
        return self._totals.latest()

    @property
    def quarantine(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.output}/quarantine",
            "file string, status string, text string",
        )

    @cached_property
    def _totals(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.table_folder,
            "country string, line_count bigint, revenue double",
        )

    def _save(self, lines: DataFrame, batch_id: int) -> None:
        with cached(
            parse_exports(lines).drop("stock_code", "description", "invoice_date")
        ) as parsed:
            self.quarantine.write(rejected_records(parsed), batch_id)
            subtotals = country_revenue(
                clean_sales(accepted_lines(parsed))
            ).unionByName(self._totals.latest(before=batch_id))
            sum_exprs = [F.sum(name).alias(name) for name in ("line_count", "revenue")]
            self._totals.supersede(
                subtotals.groupBy("country").agg(*sum_exprs), batch_id
            )
