"""Revenue and customer reports over purchase lines under the exact money rules.

All reports aggregate with Spark's two-phase hash aggregation: partial sums are
combined inside each task before the shuffle, so a customer or country holding
a large share of all lines adds one row per task to the shuffle, not one per
line.  Distinct counts are planned by Catalyst as an aggregation on
``(group, value)`` first, which also pre-aggregates before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.functions.numbers import money
from patronage.operators.lines import EXACT_LINES_SQL, exact_lines, product_code
from patronage.operators.sketches import heavy_hitters, quantiles
from patronage.sources import tables

# Reference date from which customer recency is counted.
RECENCY_REFERENCE_DATE = "2022-01-01"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return exact_lines(tables.purchases(spark, root))


def customer_spend_exact(spark: SparkSession, root: str) -> DataFrame:
    """Signed, exact spend per customer number, returns subtracted."""
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("amount").alias("priced_lines"),
            money("amount").alias("spend"),
        )
    )


CUSTOMER_SPEND_EXACT_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT customer_id, count(*) AS lines, count(amount) AS priced_lines,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend
FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice: customer, time, line count, exact total, cancellation flag."""
    return (
        _lines(spark, root)
        .groupBy("InvoiceNo")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("invoice_time").alias("invoice_time"),
            F.count(F.lit(1)).alias("lines"),
            money("amount").alias("total"),
        )
        .withColumn("cancelled", F.coalesce(F.col("InvoiceNo").startswith("C"), F.lit(False)))
    )


INVOICE_TOTALS_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT InvoiceNo, min(customer_id) AS customer_id, min(invoice_time) AS invoice_time,
       count(*) AS lines, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS total,
       coalesce(starts_with(InvoiceNo, 'C'), false) AS cancelled
FROM exact_lines GROUP BY InvoiceNo
"""
)


def daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, lines, invoices and customers per invoice day; cancellations net off.

    Lines are added up per invoice and customer first, so that counting distinct
    ones works on a row for each invoice instead of each line.
    """
    invoices = (
        _lines(spark, root)
        .where(F.col("invoice_time").isNotNull())
        .groupBy(F.to_date("invoice_time").alias("invoice_date"), "InvoiceNo", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.try_sum("amount").alias("amount"))
    )
    return invoices.groupBy("invoice_date").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("InvoiceNo").alias("invoices"),
        money("amount").alias("revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )


DAILY_REVENUE_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT CAST(invoice_time AS DATE) AS invoice_date, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM exact_lines WHERE invoice_time IS NOT NULL GROUP BY 1
"""
)


def monthly_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Exact spend per customer and calendar month of invoice time."""
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull() & F.col("invoice_time").isNotNull())
        .groupBy("customer_id", F.date_format("invoice_time", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("lines"), money("amount").alias("spend"))
    )


MONTHLY_CUSTOMER_SPEND_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT customer_id, strftime(invoice_time, '%Y-%m') AS month, count(*) AS lines,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend
FROM exact_lines WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL GROUP BY 1, 2
"""
)


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Exact revenue, lines and distinct customers per normalised country."""
    return (
        _lines(spark, root)
        .groupBy(F.col("country_key").alias("country"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money("amount").alias("revenue"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


COUNTRY_REVENUE_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT country_key AS country, count(*) AS lines,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT customer_id) AS customers
FROM exact_lines GROUP BY 1
"""
)


def country_customer_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct customers, and their lines, per normalised country."""
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.col("country_key").alias("country"))
        .agg(F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"))
    )


COUNTRY_CUSTOMER_COUNTS_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT country_key AS country, count(DISTINCT customer_id) AS customers, count(*) AS lines
FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY 1
"""
)


def approx_distinct_customers_by_country(spark: SparkSession, root: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per country from mergeable HLL sketches.

    ``lg_k=14`` gives a relative standard error of about 0.8%; below a few
    thousand distinct values the sketch keeps exact coupons, so small counts
    come out exact.  Per-day sketches of this kind can be stored and unioned
    with ``hll_union_agg`` for dashboards over the whole history.
    """
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy(F.col("country_key").alias("country"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_estimate"))
    )


def top_customers_by_spend(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest exact spend; ties go to the smaller id.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps its
    best ``n`` rows and only those reach the final merge.
    """
    spend = customer_spend_exact(spark, root).where(F.col("spend").isNotNull())
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "spend")


TOP_CUSTOMERS_BY_SPEND_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, spend AS (
  SELECT customer_id, CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS spend
  FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend
FROM spend WHERE spend IS NOT NULL ORDER BY spend DESC, customer_id LIMIT 10
"""
)


def top_stock_codes_by_quantity(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest net quantity sold (returns subtract)."""
    agg = (
        _lines(spark, root)
        .where(F.col("qty").isNotNull())
        .groupBy(F.col("product").alias("stock_code"))
        .agg(F.try_sum("qty").alias("net_quantity"), F.count(F.lit(1)).alias("lines"))
    )
    order = [F.col("net_quantity").desc(), F.col("stock_code").asc()]
    top = agg.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "stock_code", "net_quantity", "lines")


TOP_STOCK_CODES_BY_QUANTITY_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, agg AS (
  SELECT product AS stock_code, CAST(sum(qty) AS BIGINT) AS net_quantity, count(*) AS lines
  FROM exact_lines WHERE qty IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY net_quantity DESC, stock_code) AS INTEGER) AS rank,
       stock_code, net_quantity, lines
FROM agg ORDER BY net_quantity DESC, stock_code LIMIT 10
"""
)


def customer_returns(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: lines, cancellation lines, units and value returned, cancel share."""
    cancelled = F.col("cancelled")
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.when(cancelled, 1).otherwise(0)).cast("bigint").alias("cancel_lines"),
            F.coalesce(-F.sum(F.when(cancelled & (F.col("qty") < 0), F.col("qty"))), F.lit(0)).cast("bigint").alias("returned_units"),
            money(F.when(cancelled, -F.col("amount"))).alias("returned_value"),
        )
        .withColumn("cancel_share", F.col("cancel_lines") / F.col("lines"))
    )


CUSTOMER_RETURNS_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT customer_id, count(*) AS lines,
       CAST(sum(CASE WHEN cancelled THEN 1 ELSE 0 END) AS BIGINT) AS cancel_lines,
       CAST(coalesce(-sum(CASE WHEN cancelled AND qty < 0 THEN qty END), 0) AS BIGINT) AS returned_units,
       CAST(round(-sum(CASE WHEN cancelled THEN amount END), 2) AS DECIMAL(38,2)) AS returned_value,
       sum(CASE WHEN cancelled THEN 1 ELSE 0 END) / count(*) AS cancel_share
FROM exact_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
)


def rfm_scores(spark: SparkSession, root: str, reference_date: str = RECENCY_REFERENCE_DATE) -> DataFrame:
    """Recency (days), frequency (non-cancelled invoices) and monetary value per customer."""
    return (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull() & F.col("invoice_time").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(reference_date).cast("date"), F.to_date(F.max("invoice_time"))).cast("int").alias("recency_days"),
            F.countDistinct(F.when(~F.col("cancelled"), F.col("InvoiceNo"))).alias("frequency"),
            money("amount").alias("monetary"),
        )
    )


RFM_SCORES_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_time) AS DATE), DATE '"""
    + RECENCY_REFERENCE_DATE
    + """') AS INTEGER) AS recency_days,
       count(DISTINCT CASE WHEN NOT cancelled THEN InvoiceNo END) AS frequency,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS monetary
FROM exact_lines WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL GROUP BY customer_id
"""
)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers first buying in a month, and how many of them buy again each later month.

    Lines are first reduced to the set of months of each customer, so later steps
    work on at most one row per customer and month whatever the line volume.
    """
    active = (
        _lines(spark, root)
        .where(F.col("customer_id").isNotNull() & F.col("invoice_time").isNotNull() & ~F.col("cancelled"))
        .groupBy("customer_id")
        .agg(F.collect_set(F.trunc(F.to_date("invoice_time"), "month")).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    counts = active.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    ).agg(F.count(F.lit(1)).alias("active"))
    # everyone is active in the first month of their cohort
    cohort = Window.partitionBy("cohort_month")
    sizes = counts.withColumn("cohort_size", F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(cohort))
    return sizes.select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        "month_offset",
        "active",
        "cohort_size",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


CUSTOMER_COHORT_RETENTION_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, active AS (
  SELECT DISTINCT customer_id, date_trunc('month', invoice_time) AS month
  FROM exact_lines
  WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL AND NOT cancelled
), first AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1
)
SELECT strftime(f.cohort_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS month_offset,
       count(*) AS active, any_value(s.cohort_size) AS cohort_size,
       count(*) / any_value(s.cohort_size) AS retention
FROM active a JOIN first f USING (customer_id) JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, month_offset
"""
)


# Probabilities reported by the line-amount quantile summary.
AMOUNT_QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_line_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of exact line amounts, one row per probability."""
    amounts = _lines(spark, root).where(F.col("amount").isNotNull()).select(F.col("amount").cast("double").alias("a"))
    qs = F.array(*[F.lit(q) for q in AMOUNT_QUANTILES])
    return amounts.agg(quantiles(F.col("a"), AMOUNT_QUANTILES, accuracy).alias("v")).select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("amount")))
    )


def approx_heavy_stock_codes(spark: SparkSession, root: str, fraction: float = 0.01, error: float = 0.001) -> DataFrame:
    """Products making up at least ``fraction`` of all purchase lines, found in one pass."""
    found = heavy_hitters(tables.purchases(spark, root), product_code("StockCode"), fraction, error)
    return found.select(F.col("key").alias("stock_code"), F.col("estimate").cast("double").alias("lines_estimate"))


def revenue_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Lines, customers and revenue for every subset of country, month and product, from one scan.

    Lines are added up by customer first, so the eight groupings start from
    fewer rows and no grouping depends on how many lines a customer has.  Each of
    these rows takes part in all eight, so they are dealt out to more tasks first.
    """
    levels = {"country": F.col("country_key"), "month": F.date_format("invoice_time", "yyyy-MM"), "stock_code": F.col("product")}
    keys = [column.alias(name) for name, column in levels.items()]
    sums = _lines(spark, root).groupBy(*keys, "customer_id").agg(F.count("*").alias("lines"), F.try_sum("amount").alias("amount"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    totals = sums.repartition(tasks, "customer_id", *levels).cube(*levels).agg(
        F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in levels)).alias("grouped_by"),
        F.sum("lines").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        money("amount").alias("revenue"),
    )
    grouped_by = F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")).alias("grouped_by")
    return totals.select(grouped_by, *levels, "lines", "customers", "revenue")


REVENUE_SUBTOTALS_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, keyed AS (
  SELECT country_key AS country, strftime(invoice_time, '%Y-%m') AS month, product AS stock_code, customer_id, amount
  FROM exact_lines
)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END,
         CASE WHEN grouping(month) = 0 THEN 'month' END,
         CASE WHEN grouping(stock_code) = 0 THEN 'stock_code' END), ''), 'total') AS grouped_by,
       country, month, stock_code, count(*) AS lines, count(DISTINCT customer_id) AS customers,
       CAST(round(sum(amount), 2) AS DECIMAL(38,2)) AS revenue
FROM keyed GROUP BY CUBE (country, month, stock_code)
"""
)
