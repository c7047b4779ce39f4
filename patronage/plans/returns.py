"""Returned products and the purchases that they reverse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.operators.lines import EXACT_LINES_SQL, exact_lines
from patronage.sources import tables


def match_returns_to_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The latest purchase of the same customer and product before each return, or at its time.

    One row for each cancellation invoice, product and customer.  Purchases at
    the same time count as the one with the greatest invoice number, so before
    anything is sorted a customer's lines of a product shrink to one for each
    minute and one for each return.
    """
    returned = F.col("cancelled")
    events = (
        exact_lines(tables.purchases(spark, root))
        .where(F.col("customer_id").isNotNull() & F.col("invoice_time").isNotNull())
        .groupBy(
            "customer_id",
            "product",
            "cancelled",
            F.when(returned, F.col("InvoiceNo")).alias("return_invoice"),
            F.when(~returned, F.col("invoice_time")).alias("purchased_at"),
        )
        .agg(F.min("invoice_time").alias("time"), F.max("InvoiceNo").alias("invoice"))
    )
    # purchases come before returns of the same time
    so_far = Window.partitionBy("customer_id", "product").orderBy("time", "cancelled")
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchase = F.when(~returned, F.struct("invoice", "time"))
    matched = events.withColumn("purchase", F.last(purchase, ignorenulls=True).over(so_far)).where(returned)
    return matched.select(
        "return_invoice",
        F.col("product").alias("stock_code"),
        "customer_id",
        F.col("time").alias("returned_at"),
        F.col("purchase.invoice").alias("purchase_invoice"),
        F.col("purchase.time").alias("purchased_at"),
    )


MATCH_RETURNS_TO_PURCHASES_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, known AS (
  SELECT * FROM exact_lines WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL
), returned AS (
  SELECT InvoiceNo AS return_invoice, product, customer_id, min(invoice_time) AS returned_at
  FROM known WHERE cancelled GROUP BY ALL
), ranked AS (
  SELECT r.*, p.InvoiceNo AS purchase_invoice, p.invoice_time AS purchased_at,
         row_number() OVER (PARTITION BY return_invoice, r.product, r.customer_id
                            ORDER BY p.invoice_time DESC NULLS LAST, p.InvoiceNo DESC) AS place
  FROM returned r LEFT JOIN known p
    ON NOT p.cancelled AND p.product = r.product AND p.customer_id = r.customer_id AND p.invoice_time <= returned_at
)
SELECT return_invoice, product AS stock_code, customer_id, returned_at, purchase_invoice, purchased_at
FROM ranked WHERE place = 1
"""
)
