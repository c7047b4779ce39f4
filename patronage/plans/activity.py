"""How many different customers buy, from summaries that are kept for each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lines import EXACT_LINES_SQL, exact_lines
from patronage.sources import files, tables

#: Binary logarithm of the registers of a sketch; 2^13 give a standard error of 1.2 percent.
REGISTERS = 13


def add_purchases(purchases: DataFrame, summaries: str) -> None:
    """Add a sketch of the customers of each purchase date to the ``summaries`` folder.

    Give only purchases that are new.  A day may get several sketches, which
    are merged when they are read, so nothing stored is read or changed.
    Purchases given twice change no number.
    """
    bought = exact_lines(purchases).where("customer_id IS NOT NULL AND invoice_time IS NOT NULL AND NOT cancelled")
    days = bought.groupBy(F.to_date("invoice_time").alias("purchase_date"))
    days.agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("customers")).write.mode("append").parquet(summaries)


def customers_between(spark: SparkSession, summaries: str, first: date, last: date) -> int:
    """About how many different customers bought from ``first`` to ``last``, both included."""
    days = spark.read.parquet(summaries).where(F.col("purchase_date").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0))).first()[0]


def customers_by_day(spark: SparkSession, summaries: str, windows: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """For each date from the first to the last about how many customers bought in the days that end with it.

    A day's sketch goes to each date whose windows it is in; the sketches of a
    date are few and small, however many customers there are.
    """
    days = spark.read.parquet(summaries).groupBy("purchase_date").agg(F.hll_union_agg("customers").alias("customers"))
    span = days.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last"))
    dates = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("purchase_date"))
    seen = days.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))))
    seen = seen.select(F.date_add("purchase_date", F.col("age")).alias("purchase_date"), "age", "customers")

    def estimate(window: int) -> Column:
        merged = F.hll_union_agg(F.when(F.col("age") < window, F.col("customers")))
        return F.coalesce(F.hll_sketch_estimate(merged), F.lit(0)).alias(f"customers_{window}")

    return dates.join(seen, "purchase_date", "left").groupBy("purchase_date").agg(*map(estimate, windows))


def active_customers_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Customers of each day, week and month, from summaries that each month's landed purchases were added to."""
    summaries = files.scratch_path(spark, "daily-customers")
    purchases = tables.purchases(spark, root)
    newest = F.date_trunc("month", F.lit(purchases.agg(F.max("landed_at")).first()[0]).cast("timestamp_ntz"))
    add_purchases(purchases.where(F.col("landed_at") < newest), summaries)
    add_purchases(purchases.where(F.col("landed_at") >= newest), summaries)
    return customers_by_day(spark, summaries)


#: The exact numbers.
ACTIVE_CUSTOMERS_BY_DAY_SQL = (
    "WITH "
    + EXACT_LINES_SQL
    + """, bought AS (
  SELECT DISTINCT customer_id, CAST(invoice_time AS DATE) AS day FROM exact_lines
  WHERE customer_id IS NOT NULL AND invoice_time IS NOT NULL AND NOT cancelled
), dates AS (
  SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS purchase_date FROM bought
)
SELECT purchase_date, count(DISTINCT CASE WHEN day = purchase_date THEN customer_id END) AS customers_1,
       count(DISTINCT CASE WHEN day > purchase_date - 7 THEN customer_id END) AS customers_7,
       count(DISTINCT customer_id) AS customers_30
FROM dates LEFT JOIN bought ON day > purchase_date - 30 AND day <= purchase_date
GROUP BY purchase_date
"""
)
