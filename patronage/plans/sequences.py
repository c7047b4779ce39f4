"""The order in which customers take up products."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.lines import exact_lines
from patronage.sources import tables


def frequent_sequences(firsts: DataFrame, one_in: int = 10) -> DataFrame:
    """Sequences of products that at least one in ``one_in`` customers first bought in that order.

    ``firsts`` has one row for each ``customer_id`` and ``product`` with the
    ``time`` of the first purchase.  Products bought at the same time don't
    follow each other.  Only products that are frequent by themselves can be
    part of a frequent sequence, so each customer's list is cut to those before
    it is searched.
    """
    firsts = firsts.checkpoint()
    customers = firsts.select("customer_id").distinct().count()
    least = max(1, -(-customers // one_in))
    frequent = firsts.groupBy("product").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    steps = firsts.join(frequent, "product").groupBy("customer_id", "time").agg(F.collect_list("product").alias("products"))
    orders = steps.groupBy("customer_id").agg(F.array_sort(F.collect_list(F.struct("time", "products"))).alias("steps"))
    orders = orders.select(F.col("steps.products").alias("sequence")).checkpoint()
    # support is a share of the sequences searched; half a customer less keeps rounding from losing any
    support = max(0.0, (least - 0.5) / max(orders.count(), 1))
    search = PrefixSpan(minSupport=min(support, 1.0), maxPatternLength=max(frequent.count(), 1), sequenceCol="sequence")
    found = search.findFrequentSequentialPatterns(orders)
    found = found.where(F.forall("sequence", lambda step: F.size(step) == 1) & (F.col("freq") >= least))
    return found.select(
        F.flatten("sequence").alias("products"),
        F.size("sequence").alias("size"),
        F.col("freq").alias("customers"),
        (F.col("freq") / customers).alias("share"),
    )


def frequent_purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of first purchases that at least a tenth of all customers share."""
    bought = exact_lines(tables.purchases(spark, root)).where("customer_id IS NOT NULL AND invoice_time IS NOT NULL AND NOT cancelled")
    return frequent_sequences(bought.groupBy("customer_id", "product").agg(F.min("invoice_time").alias("time")))
