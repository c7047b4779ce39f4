"""Products bought together: frequent product sets and pairs for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.baskets import baskets, frequent_itemsets, frequent_pairs
from patronage.sources import tables

ITEMSET_SUPPORT = 0.01
PAIR_SUPPORT = 0.005


def frequent_stock_itemsets(spark: SparkSession, root: str, min_support: float = ITEMSET_SUPPORT) -> DataFrame:
    """Every product set, of any size, bought together in at least ``min_support`` of invoices."""
    return frequent_itemsets(baskets(tables.purchases(spark, root)), min_support)


def basket_pair_counts(spark: SparkSession, root: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """Pairs of different products bought together in at least ``min_support`` of invoices."""
    return frequent_pairs(baskets(tables.purchases(spark, root)), min_support)


BASKET_PAIR_COUNTS_SQL = """
WITH b AS (
  SELECT DISTINCT InvoiceNo, upper(trim(StockCode)) AS p FROM purchase_lines
  WHERE NOT coalesce(starts_with(InvoiceNo, 'C'), false) AND StockCode IS NOT NULL
), n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM b)
SELECT x.p AS code_a, y.p AS code_b, count(*) AS invoices, count(*) / any_value(n.n) AS support
FROM b x JOIN b y ON x.InvoiceNo = y.InvoiceNo AND x.p < y.p, n
GROUP BY 1, 2 HAVING count(*) >= 0.005 * any_value(n.n)
"""
