"""Rebuilding earlier snapshots of the customer metric."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.numbers import price_whole, quantity_whole, to_long_truncating
from patronage.functions.text import positive_flag
from patronage.sources import tables


def month_ends(year: int) -> list[date]:
    """The last days of a year's months."""
    return [date(year + month // 12, month % 12 + 1, 1) - timedelta(days=1) for month in range(1, 13)]


def metric_as_of(purchases: DataFrame, reviews: DataFrame, run_dates: list[date]) -> DataFrame:
    """The customer metric as runs on each of ``run_dates`` would have given it.

    A run counts the rows of both inputs that landed on or before its day.  Each
    row is counted once, for the first run that sees it; the much smaller sums
    by key and run then go on to the later runs.
    """
    run_dates = sorted(run_dates)
    days = F.array(*map(F.lit, run_dates))

    def first_run() -> Column:
        landed = F.to_date("landed_at")
        return F.size(F.filter(days, lambda day: day < landed)).alias("run")

    amount = F.try_multiply(quantity_whole("Quantity"), price_whole("UnitPrice"))
    lines = purchases.select(F.col("CustomerID").alias("key"), first_run(), amount.alias("amount"), F.lit(1).alias("line"))
    scored = reviews.select(F.col("cid").alias("key"), first_run(), positive_flag("review_str").alias("flag"))
    rows = lines.unionByName(scored, allowMissingColumns=True)
    rows = rows.where(F.col("key").isNotNull() & (F.col("run") < len(run_dates)))
    sums = rows.groupBy("key", "run").agg(
        F.try_sum("amount").alias("amount_spent"),
        F.count("line").alias("lines"),
        F.count("flag").alias("review_count"),
        F.coalesce(F.sum("flag"), F.lit(0)).alias("review_score"),
    )
    seen = sums.withColumn("run", F.explode(F.sequence("run", F.lit(len(run_dates) - 1))))
    total = seen.groupBy("key", "run").agg(
        *(F.try_sum(c).alias(c) for c in ("amount_spent", "lines", "review_count", "review_score"))
    )
    return total.where((F.col("lines") > 0) & (F.col("review_count") > 0)).select(
        to_long_truncating("key").alias("customer_id"),
        "amount_spent",
        "review_count",
        "review_score",
        F.get(days, F.col("run")).cast("string").alias("insert_date"),
    )


def metric_backfill(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Snapshots of the customer metric for the end of every month of ``year``."""
    return metric_as_of(tables.purchases(spark, root), tables.reviews(spark, root), month_ends(year))


METRIC_BACKFILL_SQL = r"""
WITH runs AS (
  SELECT CAST(last_day(make_date(2021, CAST(m AS INT), 1)) AS DATE) AS run FROM range(1, 13) t(m)
), spend AS (
  SELECT run, CustomerID AS key, CAST(sum(
    CASE WHEN regexp_matches(UnitPrice, '[0-9]') AND regexp_full_match(trim(UnitPrice), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]*)')
         THEN TRY_CAST(regexp_replace(Quantity, '[^A-Za-z0-9_]', '', 'g') AS BIGINT)
              * CAST(trunc(TRY_CAST(trim(UnitPrice) AS DECIMAL(24,6))) AS BIGINT) END) AS BIGINT) AS amount_spent
  FROM purchase_lines, runs WHERE CustomerID IS NOT NULL AND CAST(landed_at AS DATE) <= run GROUP BY ALL
), stats AS (
  SELECT run, cid AS key, count(*) AS review_count,
         count(*) FILTER (WHERE regexp_matches(lower(review_str), '(^|[ \t\n\x0B\f\r])good([ \t\n\x0B\f\r]|$)')) AS review_score
  FROM movie_reviews, runs WHERE cid IS NOT NULL AND CAST(landed_at AS DATE) <= run GROUP BY ALL
)
SELECT CAST(trunc(TRY_CAST(trim(key) AS DECIMAL(24,6))) AS BIGINT) AS customer_id, amount_spent, review_count, review_score,
       strftime(run, '%Y-%m-%d') AS insert_date
FROM spend JOIN stats USING (run, key)
"""
