"""The customer behaviour metric: spend per customer joined to review activity.

Both measures are aggregated per raw key text *before* the join, so the join
sees at most one row per key on each side: a customer holding a large share of
all purchase lines costs no more in the join than any other, and the partial
(map-side) aggregation absorbs hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.numbers import price_whole, quantity_whole, to_long_truncating
from patronage.functions.text import positive_flag

METRIC_COLUMNS = ["customer_id", "amount_spent", "review_count", "review_score"]


def line_amounts(purchases: DataFrame) -> DataFrame:
    """Per purchase line, the whole-number quantity, price and amount the metric adds up."""
    parsed = purchases.select(
        "InvoiceNo",
        "StockCode",
        "CustomerID",
        quantity_whole("Quantity").alias("qty"),
        price_whole("UnitPrice").alias("price"),
    )
    return parsed.withColumn("amount", F.try_multiply("qty", "price"))


def customer_spend(purchases: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Whole-number spend per raw customer key text.

    Null keys form one group; the spend is null when no line of the key has an
    amount.  Amounts that don't fit a long don't count, and a sum that doesn't
    fit one is null, so no delivered value can stop the job.
    """
    amount = F.try_multiply(quantity_whole("Quantity"), price_whole("UnitPrice"))
    return purchases.groupBy(key).agg(F.try_sum(amount).alias("amount_spent"))


def classify(reviews: DataFrame, text: str = "review_str", keyword: str = "good") -> DataFrame:
    """Replace the review text with the 0/1 ``positive_review`` flag, keeping other columns."""
    keep = [c for c in reviews.columns if c != text]
    return reviews.select(*keep, positive_flag(text, keyword).alias("positive_review"))


def review_stats(reviews: DataFrame, key: str = "cid", text: str = "review_str", keyword: str = "good") -> DataFrame:
    """Per raw reviewer key text: number of reviews and of positive reviews."""
    flag = positive_flag(text, keyword)
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum(flag).cast("bigint").alias("review_score"),
    )


def join_metrics(spend: DataFrame, stats: DataFrame, spend_key: str = "CustomerID", stats_key: str = "cid") -> DataFrame:
    """Inner join of spend and review stats on the exact key text.

    The key is converted to a number only after the join, so ``4.0`` and ``4``
    stay different customers, exactly as the metric has always matched them.
    No broadcast hint: both sides grow with the number of customers, and the
    adaptive planner broadcasts a side only once its measured size is small.
    """
    joined = spend.join(stats, spend[spend_key] == stats[stats_key], "inner")
    return joined.select(
        to_long_truncating(spend[spend_key]).alias("customer_id"),
        "amount_spent",
        "review_count",
        "review_score",
    )


def user_behavior(purchases: DataFrame, reviews: DataFrame, keyword: str = "good") -> DataFrame:
    """Per customer key present in both inputs: whole-number spend, review count and score."""
    return join_metrics(customer_spend(purchases), review_stats(reviews, keyword=keyword))


def with_run_date(df: DataFrame, run_date: str, column: str = "insert_date") -> DataFrame:
    """Stamp every row with the run date, kept as the exact text given."""
    return df.withColumn(column, F.lit(run_date).cast("string"))
