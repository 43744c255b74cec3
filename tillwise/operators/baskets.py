"""Top-product rankings and per-invoice baskets of those products.

A basket is a 64-bit bitmask with one bit per product. It is built with ``bit_or``, which supports map-side
partial aggregation, so an invoice takes eight bytes regardless of its number of lines.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
)

from tillwise import defaults
from tillwise.functions.lines import is_before
from tillwise.operators.ordering import top_ranked
from tillwise.runtime import create_local_dataframe

MAX_PRODUCTS = 63

# Tracking this many codes bounds the sketch's count error at 0.022% of all lines.
_SKETCHED_CODES = 10_000

_log = logging.getLogger(__name__)


def top_products(sales: DataFrame, limit: int = defaults.TOP_PRODUCTS) -> DataFrame:
    """Return the top stock codes by line count (not units or invoices), breaking ties by ascending code."""
    counts = (
        _drop_null_products(sales)
        .groupBy("stock_code")
        .agg(count("*").alias("line_count"))
    )
    return top_ranked(counts, [desc("line_count"), "stock_code"], limit).select(
        "stock_code", "rank", "line_count"
    )


def estimated_top_products(
    sales: DataFrame, limit: int = defaults.TOP_PRODUCTS
) -> DataFrame:
    """Approximate ``top_products`` with a fixed-size sketch, avoiding a per-product shuffle.

    Falls back to exact counts if sales are too evenly distributed for the sketch to return enough products.
    """
    sketch = expr(f"approx_top_k(stock_code, {limit}, {max(limit, _SKETCHED_CODES)})")
    top_items = _drop_null_products(sales).agg(sketch).first()[0]
    if len(top_items) < limit:
        _log.warning(
            "The sketch singled out only %d of %d products; counting all exactly",
            len(top_items),
            limit,
        )
        return top_products(sales, limit).select(
            "rank", "stock_code", col("line_count").alias("estimated_lines")
        )
    ranked = enumerate(
        sorted(top_items, key=lambda product: (-product["count"], product["item"])),
        start=1,
    )
    rows = [(rank, *product) for rank, product in ranked]
    return create_local_dataframe(
        sales.sparkSession, rows, "rank int, stock_code string, estimated_lines bigint"
    )


def top_products_by_label(
    sales: DataFrame,
    customers: DataFrame,
    label: str = "high_value",
    cutoff: date = defaults.CUTOFF,
    limit: int = defaults.TOP_PRODUCTS,
) -> DataFrame:
    """Return the top products by line count before the cutoff, for each value of a customer label.

    Lines are pre-aggregated by customer and product before the join to reduce skew from very large customers.
    """
    purchases = (
        _drop_null_products(sales.filter(is_before(cutoff)))
        .groupBy("customer_id", "stock_code")
        .agg(count("*").alias("lines"), F.sum("line_total").alias("spent"))
    )
    products = (
        purchases.join(customers.select("customer_id", label), "customer_id")
        .groupBy(label, "stock_code")
        .agg(
            F.sum("lines").alias("line_count"),
            count("*").alias("buyers"),
            F.sum("spent").alias("revenue"),
        )
    )
    ranked = top_ranked(products, [desc("line_count"), "stock_code"], limit, by=[label])
    return ranked.select(label, "stock_code", "rank", "line_count", "buyers", "revenue")


@dataclass(frozen=True)
class Assortment:
    """The stock codes that baskets are restricted to, in ascending order. Product ``i`` is bit ``i`` of a bitmask."""

    codes: tuple[str, ...]

    @classmethod
    def most_popular(
        cls, sales: DataFrame, size: int = defaults.TOP_PRODUCTS
    ) -> "Assortment":
        if size > MAX_PRODUCTS:
            raise ValueError(
                f"Itemsets are mined over at most {MAX_PRODUCTS} products; pair_rules has no limit."
            )
        return cls(
            tuple(
                sorted(
                    row.stock_code
                    for row in top_products(sales, size).select("stock_code").collect()
                )
            )
        )

    def lines(self, sales: DataFrame) -> DataFrame:
        """Filter sales to these products. The codes are literals, which enables predicate pushdown."""
        return sales.filter(col("stock_code").isin(*self.codes))

    def quantities(self, sales: DataFrame) -> DataFrame:
        """Return the total quantity per invoice and product."""
        return (
            self.lines(sales)
            .groupBy("invoice", "stock_code")
            .agg(F.sum("quantity").alias("quantity"))
        )

    def baskets(self, sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Build a ``basket`` bitmask for each invoice (and ``by`` group) that contains any of these products."""
        return (
            self.lines(sales)
            .groupBy(*by, "invoice")
            .agg(bit_or(self.bit()).alias("basket"))
        )

    def bit(self) -> Column:
        """Return the single-bit mask for a line's stock code."""
        position = array_position(self._code_array, col("stock_code")).cast("int") - 1
        return call_function("shiftleft", lit(1).cast("long"), position)

    def names(self, mask_col: str) -> Column:
        """Decode a bitmask column into an ascending array of stock codes."""
        return F.filter(self._code_array, lambda _, i: bit_get(mask_col, i) == 1)

    def flags(self, mask_col: str) -> Column:
        """Decode a bitmask column into an array with a 0/1 flag per product."""
        flags = ", ".join(f"bit_get({mask_col}, {i})" for i in range(len(self.codes)))
        return expr(f"array({flags})").cast("array<int>")

    def tally(self, mask_col: str, weight: str = "1") -> Column:
        """Return an aggregate that, for each product, sums ``weight`` over the rows whose bitmask contains it."""
        sum_exprs = ", ".join(
            f"sum({weight} * bit_get({mask_col}, {i}))" for i in range(len(self.codes))
        )
        return expr(f"array({sum_exprs})").cast("array<bigint>")

    def each_product(self, df: DataFrame, mask_col: str, output_col: str) -> DataFrame:
        """Explode a bitmask column into one row per product, with its single-bit mask in ``output_col``."""
        bits = expr(f"array({', '.join(f'{1 << i}L' for i in range(len(self.codes)))})")
        return df.withColumn(output_col, explode(bits.cast("array<bigint>"))).filter(
            f"{mask_col} & {output_col} != 0"
        )

    @cached_property
    def _code_array(self) -> Column:
        return lit(list(self.codes)).cast("array<string>")


def basket_matrix(sales: DataFrame, assortment: Assortment) -> DataFrame:
    """Return each basket as an array of stock codes (``items``) and as a multi-hot vector (``flags``)."""
    items = assortment.names("basket").alias("items")
    flags = assortment.flags("basket").alias("flags")
    return assortment.baskets(sales).select("invoice", items, flags)


def _drop_null_products(sales: DataFrame) -> DataFrame:
    return sales.filter(col("stock_code").isNotNull())
