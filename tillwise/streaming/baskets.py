"""Product co-occurrence counts, updated incrementally as invoice lines arrive."""

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.baskets import Assortment
from tillwise.operators.cleaning import clean_sales
from tillwise.schemas import INVOICE_FEED
from tillwise.sources.files import read_marker, write_marker
from tillwise.sources.versioned import VersionedTable
from tillwise.streaming.job import StreamJob, deduplicate_stream


class ProductPairsStream(StreamJob):
    """Counts the invoices that contain each pair of products in an assortment.

    For every invoice in a micro-batch, streaming state provides the cumulative basket and the newly added products.
    Each pair is counted once, in the batch that completes it, regardless of the delay between its lines.
    """

    def start(self, assortment: Assortment) -> StreamingQuery:
        self._pin(assortment)
        sales = assortment.lines(clean_sales(self.arrivals(INVOICE_FEED)))
        lines = sales.select("invoice", assortment.bit().alias("added"))
        baskets = lines.groupBy("invoice").agg(bit_or("added").alias("basket"))
        changes = baskets.unionByName(
            deduplicate_stream(lines, lines.columns), allowMissingColumns=True
        )
        return self.for_each_batch(changes, partial(self._save, assortment))

    def read(self) -> DataFrame:
        return self._counts.latest()

    @cached_property
    def _counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            self.table_folder,
            "product_a string, product_b string, baskets bigint",
        )

    def _pin(self, assortment: Assortment) -> None:
        """Record the assortment on the first run and reject changes, which would invalidate stored basket bitmasks."""
        path = f"{self.output}/assortment.txt"
        codes = repr(assortment.codes)
        if not (stored_codes := read_marker(self.spark, path)):
            write_marker(self.spark, path, codes)
        elif stored_codes != codes:
            raise ValueError(
                f"The stream at {self.output} was started with other products; use a new folder."
            )

    def _save(self, assortment: Assortment, changes: DataFrame, batch_id: int) -> None:
        baskets = changes.groupBy("invoice").agg(
            bit_or("basket").alias("basket"), bit_or("added").alias("added")
        )
        # Pair each new product with all existing ones, but only with lower-bit new ones to avoid double counting.
        partner_mask = expr("(basket & ~added) | (added & (product - 1))")
        codes = assortment.names("pair")
        batch_counts = (
            assortment.each_product(baskets, "added", "product")
            .withColumn("partners", partner_mask)
            .groupBy("product")
            .agg(assortment.tally("partners").alias("tally"))
            .selectExpr("product", "posexplode(tally) AS (place, baskets)")
            .filter("baskets > 0")
            .withColumn("pair", expr("product | shiftleft(1L, place)"))
            .select(codes[0].alias("product_a"), codes[1].alias("product_b"), "baskets")
        )
        counts = batch_counts.unionByName(self._counts.latest(before=batch_id))
        self._counts.supersede(
            counts.groupBy("product_a", "product_b").agg(
                F.sum("baskets").alias("baskets")
            ),
            batch_id,
        )
