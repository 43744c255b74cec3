"""Market basket analysis queries: top products, frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators import baskets, pairs, rules
from tillwise.queries.ledger import SALES_SQL, read_sales
from tillwise.runtime import checkpoint

# CTEs that mine frequent itemsets and association rules from {sales}, separately for each value of {market}.
MINING_SQL_TEMPLATE = """
    WITH RECURSIVE sales AS ({sales}),
    popular AS (
        SELECT stock_code FROM sales WHERE stock_code IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 50
    ),
    holdings AS (SELECT DISTINCT {market} AS market, invoice, stock_code FROM sales JOIN popular USING (stock_code)),
    markets AS (SELECT market, count(DISTINCT invoice) AS n FROM holdings GROUP BY 1 HAVING n >= {min_baskets}),
    held AS (
        SELECT market, invoice, n, [stock_code] AS items FROM holdings JOIN markets USING (market)
        QUALIFY 100 * count(*) OVER (PARTITION BY market, stock_code) >= 3 * n
        UNION ALL
        SELECT market, invoice, n, list_append(held.items, stock_code)
        FROM held JOIN holdings USING (market, invoice) WHERE stock_code > held.items[-1]
        QUALIFY 100 * count(*) OVER (PARTITION BY market, held.items, stock_code) >= 3 * n
    ),
    itemsets AS (SELECT market, n, items, count(*) AS baskets FROM held GROUP BY ALL),
    rules AS (
        SELECT whole.market, a.items AS antecedent, c.items AS consequent, whole.baskets,
               whole.baskets / whole.n AS support, whole.baskets / a.baskets AS confidence,
               whole.baskets * whole.n / (a.baskets * c.baskets) AS lift
        FROM itemsets whole
        JOIN itemsets a ON a.market = whole.market AND list_has_all(whole.items, a.items)
        JOIN itemsets c ON c.market = whole.market
                       AND c.items = list_filter(whole.items, lambda code: NOT list_contains(a.items, code))
        WHERE 2 * whole.baskets * whole.n >= 3 * a.baskets * c.baskets
    )
"""
_MINING_SQL = MINING_SQL_TEMPLATE.format(sales=SALES_SQL, market="'all'", min_baskets=1)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by sales line count."""
    return baskets.top_products(read_sales(spark, data_dir))


TOP_PRODUCTS_SQL = f"""
    SELECT stock_code, row_number() OVER (ORDER BY count(*) DESC, stock_code)::INT AS rank, count(*) AS line_count
    FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL GROUP BY stock_code QUALIFY rank <= 50
"""


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top 50 products and their line counts using a sketch."""
    return baskets.estimated_top_products(read_sales(spark, data_dir))


def top_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales lines to the top products used to build baskets."""
    sales = read_sales(spark, data_dir)
    return baskets.Assortment.most_popular(sales).lines(sales)


TOP_PRODUCT_LINES_SQL = (
    f"SELECT * FROM ({SALES_SQL}) SEMI JOIN ({TOP_PRODUCTS_SQL}) USING (stock_code)"
)


def basket_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the quantity of each top product per invoice."""
    sales = read_sales(spark, data_dir)
    return baskets.Assortment.most_popular(sales).quantities(sales)


BASKET_QUANTITIES_SQL = f"""
    SELECT invoice, stock_code, sum(quantity)::BIGINT AS quantity
    FROM ({SALES_SQL}) JOIN ({TOP_PRODUCTS_SQL}) USING (stock_code) GROUP BY invoice, stock_code
"""


def basket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the binary invoice-by-product matrix for the top products."""
    sales = read_sales(spark, data_dir)
    return baskets.basket_matrix(sales, baskets.Assortment.most_popular(sales))


BASKET_MATRIX_SQL = f"""
    SELECT invoice, items, list_transform(codes, lambda code: list_contains(items, code)::INT) AS flags
    FROM (
        SELECT invoice, list(stock_code ORDER BY stock_code) AS items,
               (SELECT list(stock_code ORDER BY stock_code) FROM ({TOP_PRODUCTS_SQL})) AS codes
        FROM ({BASKET_QUANTITIES_SQL}) GROUP BY invoice
    )
"""


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all itemsets of top products with at least 3% support."""
    return rules.mine_top_products(read_sales(spark, data_dir)).table()


FREQUENT_ITEMSETS_SQL = (
    f"{_MINING_SQL} SELECT items, baskets, baskets / n AS support FROM itemsets"
)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all association rules among the top products with support >= 3% and lift >= 1.5."""
    return rules.mine_top_products(read_sales(spark, data_dir)).rules()


ASSOCIATION_RULES_SQL = f"{_MINING_SQL} SELECT * EXCLUDE (market) FROM rules"


def rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent itemsets and association rules, returning a row even if there are no rules."""
    return rules.mine_top_products(read_sales(spark, data_dir)).sizes()


RULE_COUNTS_SQL = f"""
    {_MINING_SQL} SELECT (SELECT count(*) FROM itemsets) AS itemset_count, count(*) AS rule_count FROM rules
"""


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten rules by lift, with the total itemset and rule counts."""
    return rules.mine_top_products(read_sales(spark, data_dir)).top_rules()


TOP_RULES_SQL = f"""
    {_MINING_SQL}
    SELECT row_number() OVER (ORDER BY lift DESC, antecedent, consequent)::INT AS rank,
           antecedent, consequent, support, confidence, lift,
           (SELECT count(*) FROM itemsets) AS itemset_count, count(*) OVER () AS rule_count
    FROM rules QUALIFY rank <= 10
"""


def rules_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for each country with at least 100 baskets."""
    return rules.mine_by_market(read_sales(spark, data_dir)).rules()


RULES_BY_COUNTRY_SQL = f"""
    {MINING_SQL_TEMPLATE.format(sales=SALES_SQL, market="country", min_baskets=100)}
    SELECT market AS country, * EXCLUDE (market) FROM rules
"""


def rule_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate rules mined before the cutoff against baskets on or after it."""
    return rules.rule_stability(read_sales(spark, data_dir))


_HISTORY_SQL = f"{SALES_SQL} AND invoice_date < '2011-06-01'"
RULE_STABILITY_SQL = f"""
    {MINING_SQL_TEMPLATE.format(sales=_HISTORY_SQL, market="'all'", min_baskets=1)},
    future AS (
        SELECT list(stock_code) AS items FROM ({SALES_SQL}) JOIN popular USING (stock_code)
        WHERE invoice_date >= '2011-06-01' GROUP BY invoice
    ),
    recounted AS (
        SELECT *, (SELECT count(*) FROM future) AS n,
               (SELECT count(*) FROM future WHERE list_has_all(items, antecedent)) AS a,
               (SELECT count(*) FROM future WHERE list_has_all(items, consequent)) AS c,
               (SELECT count(*) FROM future WHERE list_has_all(items, antecedent || consequent)) AS together
        FROM rules
    )
    SELECT antecedent, consequent, support AS history_support, lift AS history_lift, together AS future_baskets,
           together / nullif(n, 0) AS future_support, together / nullif(a, 0) AS future_confidence,
           together * n / nullif(a * c, 0) AS future_lift
    FROM recounted
"""


def basket_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use association rules to recommend the highest-lift product not already in each basket."""
    sales = read_sales(spark, data_dir)
    assortment = baskets.Assortment.most_popular(sales)
    baskets_df = checkpoint(assortment.baskets(sales))
    return rules.suggest_products(
        baskets_df, rules.Itemsets.mine(baskets_df, assortment)
    )


BASKET_SUGGESTIONS_SQL = f"""
    {_MINING_SQL},
    contents AS (SELECT invoice, list(stock_code) AS items FROM holdings GROUP BY invoice),
    offers AS (SELECT antecedent, unnest(consequent) AS stock_code, lift FROM rules)
    SELECT invoice, stock_code, lift
    FROM contents JOIN offers ON list_has_all(items, antecedent) AND NOT list_contains(items, stock_code)
    QUALIFY row_number() OVER (PARTITION BY invoice ORDER BY lift DESC, stock_code) = 1
"""


def catalog_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine pairwise association rules across the full product catalog."""
    return pairs.pair_rules(read_sales(spark, data_dir))


CATALOG_PAIR_RULES_SQL = f"""
    WITH holdings AS (
        SELECT *, count(*) OVER (PARTITION BY stock_code) AS held, count(DISTINCT invoice) OVER () AS n
        FROM (SELECT DISTINCT invoice, stock_code FROM ({SALES_SQL}) WHERE stock_code IS NOT NULL)
    )
    SELECT a.stock_code AS antecedent, c.stock_code AS consequent, count(*) AS baskets, baskets / a.n AS support,
           baskets / a.held AS confidence, baskets * a.n / (a.held * c.held) AS lift
    FROM holdings a JOIN holdings c ON a.invoice = c.invoice AND a.stock_code != c.stock_code
    GROUP BY a.stock_code, c.stock_code, a.held, c.held, a.n
    HAVING 1000 * baskets >= a.n AND 2 * baskets * a.n >= 3 * a.held * c.held
"""
