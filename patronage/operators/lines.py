"""Purchase lines under the exact rules: signed quantities, exact decimal prices.

``exact_lines`` derives, per delivered purchase line, every normalised value the
revenue reports need.  Catalyst prunes the derived columns a report does not
use, so reports can share this one definition at no cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.dates import parse_invoice_time
from patronage.functions.numbers import customer_number, exact_decimal, exact_product, signed_integer


def product_code(stock_code: Column | str = "StockCode") -> Column:
    """Product identity: the stock code trimmed and upper-cased."""
    c = F.col(stock_code) if isinstance(stock_code, str) else stock_code
    return F.upper(F.trim(c))


def country_name(country: Column | str = "Country") -> Column:
    """Country identity: trimmed and upper-cased; null stays null."""
    c = F.col(country) if isinstance(country, str) else country
    return F.upper(F.trim(c))


def is_cancellation(invoice: Column | str = "InvoiceNo") -> Column:
    """Cancellation invoices have numbers starting with ``C``."""
    c = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(c.startswith("C"), F.lit(False))


def exact_lines(purchases: DataFrame) -> DataFrame:
    """Add ``qty``, ``price``, ``amount``, ``customer_id``, ``invoice_time``,
    ``cancelled``, ``product`` and ``country`` to every purchase line."""
    parsed = purchases.select(
        "*",
        signed_integer("Quantity").alias("qty"),
        exact_decimal("UnitPrice").alias("price"),
        customer_number("CustomerID").alias("customer_id"),
        parse_invoice_time("InvoiceDate").alias("invoice_time"),
        is_cancellation("InvoiceNo").alias("cancelled"),
        product_code("StockCode").alias("product"),
        country_name("Country").alias("country_key"),
    )
    # A separate projection, so the parsed quantity and price are reused rather
    # than parsed again for the amount.
    return parsed.withColumn("amount", exact_product("qty", "price"))


# The same derivation in DuckDB SQL, used as the first step of the reports'
# SQL statements.
EXACT_LINES_SQL = r"""
exact AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(Quantity) AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+([.][0-9]+)?|[.][0-9]+)')
         THEN TRY_CAST(trim(UnitPrice) AS DECIMAL(28,10)) END AS price,
    CASE WHEN regexp_full_match(trim(CustomerID), '[0-9]+([.]0+)?')
         THEN TRY_CAST(regexp_extract(trim(CustomerID), '^([0-9]+)', 1) AS BIGINT) END AS customer_id,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') END AS invoice_time,
    coalesce(starts_with(InvoiceNo, 'C'), false) AS cancelled,
    upper(trim(StockCode)) AS product,
    upper(trim(Country)) AS country_key
  FROM purchase_lines
), exact_lines AS (
  SELECT *, CAST(qty AS DECIMAL(20,0)) * price AS amount FROM exact
)"""
