"""Frequent itemset and association rule mining, with any number of products on either side of a rule.

Mining is level-wise (Apriori): baskets are joined to the frequent itemsets they contain, and only extensions
that can still be frequent are counted. Identical baskets are merged first and all counts are pre-aggregated,
so unlike FP-growth, no task has to hold all baskets of a product or market.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    struct,
    try_divide,
    xxhash64,
)

from tillwise import defaults
from tillwise.functions.exact import (
    as_fraction,
    ratio_at_least,
    ratio_sort_key,
    wide_product,
)
from tillwise.functions.lines import is_before
from tillwise.operators.baskets import Assortment
from tillwise.operators.ordering import top_ranked
from tillwise.operators.skew import spread_join
from tillwise.runtime import checkpoint, checkpoint_and_count, run_concurrently

_RULE_SIDES = ("antecedent", "consequent")
_RULE_MEASURES = ("support", "confidence", "lift")

# Power set of the ``itemset`` bitmask: each set bit doubles the list of subsets.
_SUBSETS_EXPR = """
    aggregate(
        filter(sequence(0, 62), place -> bit_get(itemset, place) = 1),
        array(0L),
        (sets, place) -> concat(sets, transform(sets, members -> members | shiftleft(1L, place)))
    )
"""


def rule_measures(prefix: str = "") -> dict[str, Column]:
    """Build support, confidence and lift columns from a rule's four counts. Division by zero yields null."""
    joint_count = col("baskets").cast("double")
    marginal_product = col("antecedent_baskets").cast("double") * col(
        "consequent_baskets"
    )
    return {
        f"{prefix}support": try_divide(joint_count, "all_baskets"),
        f"{prefix}confidence": try_divide(joint_count, "antecedent_baskets"),
        f"{prefix}lift": try_divide(joint_count * col("all_baskets"), marginal_product),
    }


def exact_lift() -> tuple[Column, Column]:
    """Return the numerator and denominator of a rule's lift."""
    return wide_product("baskets", "all_baskets"), wide_product(
        "antecedent_baskets", "consequent_baskets"
    )


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets per group: each ``itemset`` with its ``baskets`` count and the group's ``all_baskets``."""

    assortment: Assortment
    counts: DataFrame
    by: tuple[str, ...]

    @classmethod
    def mine(
        cls,
        baskets: DataFrame,
        assortment: Assortment,
        min_support: float = defaults.MIN_SUPPORT,
        by: Sequence[str] = (),
        min_baskets: int = 1,
    ) -> "Itemsets":
        """Mine the itemsets that meet ``min_support`` in each group with at least ``min_baskets`` baskets."""
        weighted_baskets = checkpoint(_count_identical_baskets(baskets, by))
        # Start from the empty prefix (``stem``), which every basket contains and any product can extend.
        matches = weighted_baskets.selectExpr(
            *by, "0L AS stem", "basket AS extensions", "weight", "0L AS all_baskets"
        )
        levels = []
        while True:
            extended = _frequent_extensions(
                matches, by, assortment, min_support, min_baskets
            )
            level, num_extendable = checkpoint_and_count(extended, col("open") != 0)
            levels.append(level)
            if not num_extendable:
                break
            prefixes = level.filter("open != 0").withColumnRenamed("itemset", "stem")
            matches = _join_containing_baskets(
                weighted_baskets, prefixes, num_extendable, "stem", assortment, by
            )
            matches = matches.selectExpr("*", "basket & open AS extensions")
        counts = reduce(DataFrame.unionByName, levels).select(
            *by, "itemset", "baskets", "all_baskets"
        )
        return cls(assortment, counts, tuple(by))

    def table(self) -> DataFrame:
        """Return the frequent itemsets as arrays of stock codes, with their support."""
        items = self.assortment.names("itemset").alias("items")
        return self.counts.select(
            *self.by, items, "baskets", expr("baskets / all_baskets AS support")
        )

    def rule_counts(self, min_lift: float = defaults.MIN_LIFT) -> DataFrame:
        """Return each antecedent/consequent split of an itemset that meets ``min_lift``, with its four counts."""
        candidates = (
            self.counts.withColumn("antecedent", explode(expr(_SUBSETS_EXPR)))
            .filter("antecedent NOT IN (0, itemset)")
            .withColumn("consequent", expr("itemset ^ antecedent"))
        )
        for side in _RULE_SIDES:
            side_counts = self.counts.selectExpr(
                *self.by, f"itemset AS {side}", f"baskets AS {side}_baskets"
            )
            candidates = candidates.join(side_counts, [*self.by, side])
        return candidates.filter(ratio_at_least(*exact_lift(), min_lift))

    def rules(self, min_lift: float = defaults.MIN_LIFT) -> DataFrame:
        """Return rules as arrays of stock codes with support, confidence and lift. No minimum confidence applies."""
        rules = self.rule_counts(min_lift).withColumns(
            self.named_sides() | rule_measures()
        )
        return rules.select(*self.by, *_RULE_SIDES, "baskets", *_RULE_MEASURES)

    def sizes(self, min_lift: float = defaults.MIN_LIFT) -> DataFrame:
        """Return a single row with the itemset and rule counts."""
        flags = self.counts.selectExpr("false AS is_rule").union(
            self.rule_counts(min_lift).selectExpr("true")
        )
        return flags.selectExpr(
            "count_if(NOT is_rule) AS itemset_count", "count_if(is_rule) AS rule_count"
        )

    def top_rules(
        self, limit: int = defaults.TOP_RULES, min_lift: float = defaults.MIN_LIFT
    ) -> DataFrame:
        """Return the top rules by lift, with the total itemset and rule counts on each row."""
        totals = self.sizes(min_lift).first().asDict()
        sort_key = {"strength": ratio_sort_key(*exact_lift())}
        rules = self.rule_counts(min_lift).withColumns(
            self.named_sides() | rule_measures() | sort_key
        )
        return top_ranked(
            rules, [desc("strength"), *_RULE_SIDES, *self.by], limit
        ).select(
            "rank",
            *self.by,
            *_RULE_SIDES,
            *_RULE_MEASURES,
            *[lit(count).cast("long").alias(name) for name, count in totals.items()],
        )

    def named_sides(self) -> dict[str, Column]:
        return {side: self.assortment.names(side) for side in _RULE_SIDES}


def mine_top_products(
    sales: DataFrame,
    products: int = defaults.TOP_PRODUCTS,
    min_support: float = defaults.MIN_SUPPORT,
) -> Itemsets:
    """Mine itemsets of the most popular products. Support is relative to the invoices containing any of them."""
    assortment = Assortment.most_popular(sales, products)
    return Itemsets.mine(assortment.baskets(sales), assortment, min_support)


def mine_by_market(
    sales: DataFrame,
    market_col: str = "country",
    min_baskets: int = defaults.MIN_MARKET_BASKETS,
    products: int = defaults.TOP_PRODUCTS,
    min_support: float = defaults.MIN_SUPPORT,
) -> Itemsets:
    """Mine itemsets of the overall most popular products in every market with at least ``min_baskets`` baskets."""
    assortment = Assortment.most_popular(sales, products)
    baskets = assortment.baskets(
        sales.filter(col(market_col).isNotNull()), [market_col]
    )
    return Itemsets.mine(baskets, assortment, min_support, [market_col], min_baskets)


def rule_stability(
    sales: DataFrame,
    cutoff: date = defaults.CUTOFF,
    products: int = defaults.TOP_PRODUCTS,
    min_support: float = defaults.MIN_SUPPORT,
    min_lift: float = defaults.MIN_LIFT,
) -> DataFrame:
    """Mine rules from sales before the cutoff and re-evaluate them, without thresholds, on the later baskets."""
    itemsets = mine_top_products(sales.filter(is_before(cutoff)), products, min_support)
    assortment = itemsets.assortment
    (itemsets_df, num_itemsets), future_baskets = run_concurrently(
        sales.sparkSession,
        lambda: checkpoint_and_count(itemsets.counts.select("itemset")),
        lambda: checkpoint(
            _count_identical_baskets(
                assortment.baskets(sales.filter(~is_before(cutoff)))
            )
        ),
    )
    matches = _join_containing_baskets(
        future_baskets, itemsets_df, num_itemsets, "itemset", assortment
    )
    future_counts, num_future_baskets = run_concurrently(
        sales.sparkSession,
        lambda: checkpoint(matches.groupBy("itemset").agg(F.sum("weight"))),
        lambda: future_baskets.agg(F.sum("weight")).first()[0] or 0,
    )

    rules = itemsets.rule_counts(min_lift).withColumns(rule_measures("history_"))
    count_cols = {
        "itemset": "baskets",
        "antecedent": "antecedent_baskets",
        "consequent": "consequent_baskets",
    }
    for key, count_col in count_cols.items():
        rules = (
            rules.drop(count_col)
            .join(future_counts.toDF(key, count_col), key, "left")
            .fillna(0, count_col)
        )
    evaluated = rules.withColumn("all_baskets", lit(num_future_baskets)).withColumns(
        itemsets.named_sides()
        | rule_measures("future_")
        | {"future_baskets": col("baskets")}
    )
    future_columns = [f"future_{name}" for name in ("baskets", *_RULE_MEASURES)]
    return evaluated.select(
        *_RULE_SIDES, "history_support", "history_lift", *future_columns
    )


def suggest_products(
    baskets: DataFrame, itemsets: Itemsets, min_lift: float = defaults.MIN_LIFT
) -> DataFrame:
    """For each basket, recommend the missing product with the highest lift among the matching rules."""
    assortment = itemsets.assortment
    rules = itemsets.rule_counts(min_lift).select(
        *itemsets.by,
        "antecedent",
        "consequent",
        ratio_sort_key(*exact_lift()).alias("strength"),
        rule_measures()["lift"].alias("lift"),
    )
    matches = _join_containing_baskets(
        baskets, *checkpoint_and_count(rules), "antecedent", assortment, itemsets.by
    )
    candidates = matches.withColumn("lacks", expr("consequent & ~basket")).filter(
        "lacks != 0"
    )
    # The lowest set bit is the lowest stock code; negating it lets one ``max`` pick highest lift, then lowest code.
    best = F.max(
        struct("strength", expr("-(lacks & -lacks) AS negated"), "lift")
    ).alias("best")
    selected = (
        candidates.groupBy(*itemsets.by, "invoice")
        .agg(best)
        .withColumn("product", -col("best.negated"))
    )
    return selected.select(
        *itemsets.by,
        "invoice",
        assortment.names("product")[0].alias("stock_code"),
        "best.lift",
    )


def _frequent_extensions(
    matches: DataFrame,
    by: Sequence[str],
    assortment: Assortment,
    min_support: float,
    min_baskets: int,
) -> DataFrame:
    """Return each frequent ``itemset`` formed by adding one product from ``extensions`` to a prefix (``stem``).

    Each prefix keeps one counter per product, which avoids exploding baskets into product pairs. ``open`` is the
    bitmask of later products that are frequent with the same prefix; only these can yield a frequent extension.
    """
    product_counts = matches.groupBy(*by, "stem").agg(
        assortment.tally("extensions", "weight").alias("tally"),
        # The empty prefix matches every basket, giving the total; longer prefixes inherit it.
        greatest(F.max("all_baskets"), F.sum("weight")).alias("all_baskets"),
    )
    support = as_fraction(min_support)
    is_frequent = f"baskets > 0 AND baskets * {support.denominator}BD >= all_baskets * {support.numerator}BD"
    frequent_bits = f"transform(tally, (baskets, place) -> IF({is_frequent}, shiftleft(1L, place), 0L))"
    return (
        product_counts.filter(col("all_baskets") >= min_baskets)
        .withColumn(
            "frequent",
            expr(f"aggregate({frequent_bits}, 0L, (members, bit) -> members | bit)"),
        )
        .selectExpr("*", "posexplode(tally) AS (place, baskets)")
        .filter(is_frequent)
        .selectExpr(
            *by,
            "stem | shiftleft(1L, place) AS itemset",
            "frequent & shiftleft(-2L, place) AS open",
            "baskets",
            "all_baskets",
        )
    )


def _count_identical_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return baskets.groupBy(*by, "basket").agg(F.count("*").alias("weight"))


def _join_containing_baskets(
    baskets: DataFrame,
    itemsets: DataFrame,
    num_sets: int,
    column: str,
    assortment: Assortment,
    by: Sequence[str] = (),
) -> DataFrame:
    """Join each basket to the itemsets it contains, using each itemset's lowest product as the equi-join key."""
    keyed = itemsets.withColumn("product", expr(f"{column} & -{column}"))
    exploded = assortment.each_product(baskets, "basket", "product")
    joined = spread_join(
        exploded,
        keyed,
        [*by, "product"],
        xxhash64(*exploded.columns),
        table_rows=num_sets,
    )
    return joined.filter(f"basket & {column} = {column}")
